"""Running stream queries to completion and reading their update logs.

Jobs whose output changes per key (running totals, leaderboards) write each
micro-batch's rows under ``<log>/batch_id=<n>`` with overwrite, so a retried
batch replaces its own output and nothing else: the sink is idempotent and
the query survives lost executors and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchFn = Callable[[DataFrame, int], None]


def run_available(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    sink_path: str | None = None,
    batch_fn: BatchFn | None = None,
    timeout_s: float | None = None,
) -> None:
    """Process everything available now, then stop.

    Writes to a Parquet sink at ``sink_path`` (append mode) or calls
    ``batch_fn(batch_df, batch_id)`` per micro-batch.  Progress is kept under
    ``checkpoint``; running again with the same checkpoint resumes.  Waits until
    the query ends unless ``timeout_s`` is given.
    """
    writer = (
        df.writeStream.option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    elif sink_path is not None:
        writer = writer.format("parquet").option("path", sink_path)
    else:
        raise ValueError("give sink_path or batch_fn")
    query = writer.start()
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    finally:
        if query.isActive:
            query.stop()
    if not finished:
        raise TimeoutError(f"stream query did not finish within {timeout_s} s")


def batch_log_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None) -> BatchFn:
    """``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """All logged updates with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_per_key(log: DataFrame, keys: Sequence[str], batch: str = "batch_id") -> DataFrame:
    """The last logged update of each key (its final value)."""
    values = [c for c in log.columns if c not in (*keys, batch)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(batch)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def latest_batch(log: DataFrame, batch: str = "batch_id") -> DataFrame:
    """The rows of the last logged batch (for results replaced as a whole per batch)."""
    last = log.agg(F.max(batch).alias("_b"))
    return log.join(F.broadcast(last), log[batch] == last["_b"]).drop("_b", batch)


def latest_batch_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the newest logged batch older than ``batch_id``, or None before the first batch."""
    if batch_id == 0:
        return None
    log = spark.read.parquet(path)
    older = log.where(F.col("batch_id") < batch_id)
    newest = older.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return older.where(F.col("batch_id") == newest).drop("batch_id")


def with_pane_index(log: DataFrame, keys: Sequence[str], batch: str = "batch_id") -> DataFrame:
    """Number each key's logged updates from 0 in batch order: which firing produced each row."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(batch)
    return log.withColumn("pane_index", (F.row_number().over(w) - 1).cast("long"))
