"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def event_time_from_millis(epoch_ms: Column | str) -> Column:
    """Instant ``epoch_ms`` milliseconds after 1970-01-01 00:00:00 UTC."""
    c = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.timestamp_millis(c)


def utc_iso_millis(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` of a timestamp in UTC, sub-milliseconds dropped.

    Built from the epoch microseconds, so the session time zone never applies.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    millis_of_day = F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(1000)).cast("long")
    hh = F.floor(millis_of_day / F.lit(3_600_000))
    mm = F.floor(F.pmod(millis_of_day, F.lit(3_600_000)) / F.lit(60_000))
    ss = F.floor(F.pmod(millis_of_day, F.lit(60_000)) / F.lit(1000))
    ms = F.pmod(millis_of_day, F.lit(1000))

    def pad(x: Column, n: int) -> Column:
        return F.lpad(x.cast("string"), n, "0")

    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("T"),
        pad(hh, 2),
        F.lit(":"),
        pad(mm, 2),
        F.lit(":"),
        pad(ss, 2),
        F.lit("."),
        pad(ms, 3),
    )
