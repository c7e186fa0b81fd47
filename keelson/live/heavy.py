"""Most frequent values of a stream, with saved state of a fixed size.

At most ``k`` values have a counter.  When a batch brings more, the next largest counter is
taken off all of them, and those that reach zero go.  That many values share each amount
taken off, so all of them together are at most one part in ``k + 1`` of the rows: no
counter is further off, and no value above that share is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.live.runner import BatchFn, latest_batch_before


def heavy_batches(value: str, k: int, path: str) -> BatchFn:
    """``foreachBatch`` function that keeps counters of the ``k`` most frequent values; null is no value.

    Counters go to ``<path>/batch_id=<n>`` with overwrite: ``value``, ``counter``, and ``taken``, what
    was taken off any counter so far.  A row without a value keeps ``taken`` when no counter is left.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("counter"))
        before = latest_batch_before(batch.sparkSession, path, batch_id)
        taken = 0
        if before is not None:
            taken = before.agg(F.max("taken")).first()[0]
            kept = before.where(F.col(value).isNotNull()).select(value, "counter")
            counts = counts.unionByName(kept).groupBy(value).agg(F.sum("counter").alias("counter"))
        largest = counts.orderBy(F.desc("counter"), value).limit(k + 1).toArrow()  # k + 1 rows
        numbers = largest["counter"].to_pylist()
        off = numbers[k] if len(numbers) > k else 0
        rows = [(name, number - off, taken + off) for name, number in zip(largest[value].to_pylist(), numbers, strict=True) if number > off]
        schema = f"`{value}` {batch.schema[value].dataType.simpleString()}, counter long, taken long"
        saved = batch.sparkSession.createDataFrame([*rows, (None, 0, taken + off)], schema)
        saved.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return run


def heavy_values(counters: DataFrame, value: str, count: str, error: str = "max_error") -> DataFrame:
    """The list that one batch's counters stand for: the most that each value can have, and by how much that may be too high."""
    known = counters.where(F.col(value).isNotNull())
    return known.select(value, (F.col("counter") + F.col("taken")).alias(count), F.col("taken").alias(error))
