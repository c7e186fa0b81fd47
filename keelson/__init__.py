"""keelson: text and keyed-event analytics on Spark tables and streams.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's public DataFrame API, so Catalyst plans it, Tungsten runs it and
Spark's scheduler handles scale-out and recovery.

Packages:

- ``keelson.functions``: column expressions (UTF-8 decoding, word rules,
  line statistics, UTC time formatting).
- ``keelson.sources``: line splitting of stored files, binary records,
  text sinks, audit taps and table replay as a finite stream.
- ``keelson.operators``: keyed aggregates, match rates, record filters,
  scale-safe global numbering, ordering, top-k and event-time windows.
- ``keelson.live``: Stream jobs (running totals,
  leaderboards, stream numbering, stateful record filters).
- ``keelson.plans``: the named jobs over the web-operations tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "live"]
