"""Thin out time series so that straight lines between the kept samples stay close to the dropped ones."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf


class Thinned:
    """Table function over one series in order of time: the samples to keep.

    A door swings open from the last kept sample: the slopes of all lines that pass every later
    sample within the tolerance.  A sample outside it ends the stretch at the one before.  Only
    two samples and the door are held, however long the series is.
    """

    def __init__(self) -> None:
        self.kept = self.last = None
        self.low, self.high = -math.inf, math.inf

    def eval(self, row) -> Iterator[tuple]:
        at, value, tolerance = row["at"], row["value"], row["tolerance"]
        if self.kept is None:
            self.kept = at, value
            yield at, value
        elif not self.low <= (value - self.kept[1]) / (at - self.kept[0]) <= self.high:
            self.kept, self.low, self.high = self.last, -math.inf, math.inf
            yield self.kept
        if at != self.kept[0]:
            passed = at - self.kept[0]
            self.low = max(self.low, (value - tolerance - self.kept[1]) / passed)
            self.high = min(self.high, (value + tolerance - self.kept[1]) / passed)
        self.last = at, value

    def terminate(self) -> Iterator[tuple]:
        if self.last and self.last != self.kept:
            yield self.last


def thinned(samples: DataFrame, series: Sequence[str], at: str, value: str, tolerance: str) -> DataFrame:
    """The samples of each series that straight lines need to pass all others within ``tolerance``.

    ``at`` (whole numbers) is unique within a series, and ``tolerance`` the same for all of it.
    Each series is read by one task, in order; put a period into ``series`` to split long ones.
    """
    rows = samples.select(*series, F.col(at).cast("long").alias("at"), F.col(value).alias("value"), F.col(tolerance).alias("tolerance"))
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.select(*series).schema)

    class Named(Thinned):
        """Adds the series to each sample."""

        def eval(self, row) -> Iterator[tuple]:
            self.series = tuple(row[name] for name in series)
            for kept in super().eval(row):
                yield *self.series, *kept

        def terminate(self) -> Iterator[tuple]:
            for kept in super().terminate():
                yield *self.series, *kept

    keep = udtf(Named, returnType=f"{kinds}, `{at}` long, `{value}` double")
    return keep(rows.asTable().partitionBy(*series).orderBy("at"))
