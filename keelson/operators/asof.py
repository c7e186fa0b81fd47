"""As-of join: the latest sample at the moment of each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.numbering import with_buckets


def latest_samples(
    events: DataFrame, samples: DataFrame, at: Column, sampled_at: Column, keys: Sequence[str], series: str
) -> DataFrame:
    """Each event with the latest sample of every ``series`` of its ``keys`` taken at or before it.

    ``at`` and ``sampled_at`` are times in one unit (long).  ``samples`` has at most one row
    for each series and time.  Returns one row per event and series, with ``event`` and
    ``sample`` as structs; an event without any earlier sample gives one row with a null
    ``series`` and ``sample``.  Keys and series are never null in ``samples``.

    Events and samples are put in one order and split into ranges, so a busy key spans many
    tasks; a range's first events take the last sample of the ranges before it.
    """
    keys, each = list(keys), [*keys, series]
    sampled = samples.select(*each, sampled_at.alias("_at"), F.lit(0).alias("_kind"), F.struct(*samples.columns).alias("sample"))
    known = sampled.groupBy(*each).agg(F.min("_at").alias("since")).groupBy(*keys)
    known = known.agg(F.collect_list(F.struct(series, "since")).alias("_known"))
    asked = events.select(*keys, at.alias("_at"), F.struct(*events.columns).alias("event")).join(known, keys, "left")
    begun = F.transform(F.filter("_known", lambda x: x.since <= F.col("_at")), lambda x: x[series])
    asked = asked.select(*keys, F.explode_outer(begun).alias(series), "_at", F.lit(1).alias("_kind"), "event")

    # Samples come before events of the same time; the hash spreads events that share one.
    rows = asked.unionByName(sampled, allowMissingColumns=True).withColumn("_mix", F.xxhash64("event"))
    rows = with_buckets(rows, ["_at", "_kind", "_mix"])
    so_far = Window.partitionBy(*each, "_bucket").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_own", F.last("sample", ignorenulls=True).over(so_far))
    last = rows.where("_kind = 0").groupBy(*each, "_bucket").agg(F.max_by("sample", "_at").alias("_last"))
    slots = rows.select(*each, "_bucket").distinct().join(last, [*each, "_bucket"], "left")
    earlier = Window.partitionBy(*each).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(*each, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = rows.where("_kind = 1").join(slots, [*each, "_bucket"], "left")
    return found.select("event", series, F.coalesce("_own", "_carried").alias("sample"))
