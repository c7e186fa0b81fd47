"""Replay a stored table as a finite stream in arrival order.

The table is written as a few Parquet slices, each holding a contiguous range of
the arrival column.  :class:`Replay` writes one slice, lets the stream query take
all of it as one micro-batch, and goes on with the next, so batches follow arrival
order however many files a slice has.  The slices' edges are kept beside them, and the
file source logs what each batch read, so a run that was stopped goes on where it was.

A replay may end with an *end marker*: one row whose time columns lie far in
the future and whose other columns are null.  It plays the role of the final
watermark of a finite input: every event-time window of real rows closes,
while the marker's own windows never do, so it never appears in results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import path_exists, publish
from keelson.live.runner import run_available

# Event time of the end marker.
END_OF_INPUT = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)


def slice_edges(df: DataFrame, order_col: str, n_slices: int) -> list[int]:
    """Increasing epoch microseconds that split ``df`` into about equal slices, from one mergeable aggregate."""
    shares = [i / n_slices for i in range(1, n_slices)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(F.unix_micros(order_col), shares, 1000)).first()[0]
    return sorted(set(found or []))


def slice_predicates(order_col: str, edges: Sequence[int]) -> list[Column]:
    """Range predicates on ``order_col`` between ``edges``; Parquet answers them from row-group statistics."""
    at = [F.timestamp_micros(F.lit(edge)) for edge in edges]
    col = F.col(order_col)
    if not at:
        return [F.lit(True)]
    inner = [(col >= lo) & (col < hi) for lo, hi in zip(at, at[1:])]
    return [(col < at[0]) | col.isNull(), *inner, col >= at[-1]]


def stage_replay(
    df: DataFrame,
    order_col: str,
    folder: str,
    n_slices: int = 4,
    slices: Sequence[int] | None = None,
) -> int:
    """Write ``df`` as arrival-ordered slices under ``folder``; return the most files in a slice.

    ``slices`` selects which slice indexes to write now (all by default), so a
    replay can be staged in parts, for example around a restart.
    """
    preds = slice_predicates(order_col, slice_edges(df, order_col, n_slices))
    most = 1
    spark = df.sparkSession
    for i, pred in enumerate(preds):
        if slices is not None and i not in slices:
            continue
        path = f"{folder}/slice-{i:05d}"
        df.where(pred).write.mode("errorifexists").parquet(path)
        most = max(most, len(spark.read.parquet(path).inputFiles()))
    return most


def stage_end_marker(df: DataFrame, time_cols: Sequence[str], folder: str) -> None:
    """Write the end marker as the final slice (see module doc)."""
    spark = df.sparkSession
    cols = []
    for f in df.schema.fields:
        if f.name in time_cols:
            cols.append(F.lit(END_OF_INPUT).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    publish(spark.range(1).select(*cols), f"{folder}/slice-zz-end")


def replay_stream(
    spark: SparkSession, schema: T.StructType, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream over the staged slices; without a limit, a batch takes all that is there."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/slice-*")


class Replay:
    """A table that arrives slice by slice at stream queries built on :attr:`stream`."""

    def __init__(
        self, table: DataFrame, arrival: str, folder: str, n_slices: int = 4, end_marker: Sequence[str] = ()
    ):
        self.table, self.arrival, self.folder, self.n_slices = table, arrival, folder, n_slices
        self.end_marker = end_marker
        self.spark = table.sparkSession
        self.stream = replay_stream(self.spark, table.schema, f"{folder}/slices")

    def _edges(self) -> list[int]:
        kept = f"{self.folder}/edges"
        if not path_exists(self.spark, kept):
            edges = slice_edges(self.table, self.arrival, self.n_slices)
            publish(self.spark.createDataFrame([(edges,)], "edges array<long>"), kept)
        return list(self.spark.read.parquet(kept).first()["edges"])

    def run(self, query: DataFrame, checkpoint: str, output_mode: str = "append", **sink) -> None:
        """Feed all slices that have not arrived yet to ``query``, one micro-batch each.

        Takes what :func:`run_available` takes.  Calling it again with the same folder and
        checkpoint goes on after a stop.
        """
        slices = slice_predicates(self.arrival, self._edges())
        for i, part in enumerate(slices):
            path = f"{self.folder}/slices/slice-{i:05d}"
            staged = path_exists(self.spark, path)
            if not staged:
                publish(self.table.where(part), path)
            is_last = i == len(slices) - 1
            if is_last and self.end_marker and not path_exists(self.spark, f"{self.folder}/slices/slice-zz-end"):
                stage_end_marker(self.table, self.end_marker, f"{self.folder}/slices")
            if is_last or not staged:
                run_available(query, checkpoint, output_mode, **sink)


def is_end_marker(time_col: str) -> F.Column:
    """True for the end-marker row of a replay."""
    return F.col(time_col) >= F.lit(END_OF_INPUT)
