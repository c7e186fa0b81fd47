"""Document lengths from flat token files that have no index.

A flat file is document after document of fixed-width token ids, each document closed
by an end-of-document id.  Files are scanned in blocks with vectorised searches for that
id; documents that cross blocks are stitched by a prefix scan over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.session import written
from keelson.sources.growing import listed_files, read_range

#: Bytes of a block; a multiple of every id width.
BLOCK_BYTES = 4 << 20


def document_lengths(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document of the flat token files under ``path``.

    Ids are little-endian unsigned integers of ``id_bytes`` (1, 2, 4 or 8) bytes.
    Returns ``file``, ``document`` (its number in the file, from 0), ``start`` (tokens of
    the file before it), ``n_tokens`` (without the end id) and ``ended``: false for tokens
    behind a file's last end id, which form a document of their own.  Empty files have no
    documents; bytes behind the last whole id are ignored.

    Files may have any size: each task reads its own blocks of ``block_bytes``, a multiple
    of ``id_bytes``.  Only one row a block goes through the prefix scan.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["block"] * block_bytes
                end = min(start + block_bytes, row["tokens"] * id_bytes)
                store, name = FileSystem.from_uri(row["file"])
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(read_range(file, start, end), f"<u{id_bytes}")
                found = np.flatnonzero(ids == end_id) + start // id_bytes
                last = int(found[-1]) if len(found) else None
                columns = [[row["file"]], [row["block"]], [row["tokens"]], pa.array([found], pa.list_(pa.int64())), pa.array([last], pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["file", "block", "tokens", "ends", "last"])

    tokens = F.floor(F.col("length") / id_bytes).alias("tokens")
    files = listed_files(spark, path).select("file", tokens).where("tokens > 0")
    last_block = F.floor((F.col("tokens") * id_bytes - 1) / block_bytes)
    blocks = files.select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = blocks.repartition(tasks)
    scanned = written(spread.mapInArrow(ends, "file string, block long, tokens long, ends array<long>, last long"), "token-ends")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = scanned.select("file", "block", F.size("ends").alias("n"), "last").select(
        "file",
        "block",
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_at"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    is_last = F.col("block") == F.floor((F.col("tokens") * id_bytes - 1) / block_bytes)
    # Blocks are small but give many rows, so they stay spread over all tasks.
    stitched = scanned.repartition(tasks, "file", "block").join(earlier, ["file", "block"]).withColumn("is_last", is_last)
    last_end = F.coalesce(F.col("last") + 1, "open_at")
    closed = F.when(F.col("is_last") & (last_end < F.col("tokens")), F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open_at"), F.transform("ends", lambda at: at + 1))
    each = stitched.select("file", "tokens", "earlier", starts.alias("starts"), F.posexplode(closed).alias("at", "end"))
    start = F.element_at("starts", F.col("at") + 1)
    return each.select(
        "file",
        (F.col("earlier") + F.col("at")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("tokens")).alias("ended"),
    )
