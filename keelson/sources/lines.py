"""Stored text files as lines, and stored blobs as opaque records.

Lines are split at byte 0x0A only: carriage returns, byte-order marks and
invalid UTF-8 stay in the line.  A final piece after the last 0x0A is a line
only when it is non-empty, so an empty file has no line.

Splitting works on the body decoded as ISO-8859-1, which maps every byte to
exactly one character; splitting that string at ``\\n`` and encoding each
piece back gives the raw bytes of each line without any Python in the path.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.numbering import number_rows, prefix_sums
from keelson.session import written

_BYTE_CHARSET = "ISO-8859-1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Columns of Spark's whole-file binary source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def _pieces(body: Column) -> Column:
    parts = F.split(F.decode(body, _BYTE_CHARSET), "\n", -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _start_offsets(lengths: pd.Series) -> pd.Series:
    """Byte offset of each line: 0, then running sums of (line length + 1)."""
    out = []
    for arr in lengths:
        a = np.asarray(arr, dtype=np.int64) + 1
        starts = np.zeros(len(a), dtype=np.int64)
        if len(a) > 1:
            np.cumsum(a[:-1], out=starts[1:])
        out.append(starts)
    return pd.Series(out)


def split_lines(
    files: DataFrame,
    body: str = "body",
    keep: Sequence[str] = ("file_id",),
    with_offsets: bool = False,
) -> DataFrame:
    """One row per line of each file body: ``*keep, line_pos, [byte_offset,] line``.

    ``line`` is binary and excludes its 0x0A.  Lines of one file are produced
    by the task that read the file, so no shuffle is involved.  The outer
    generator plus a null filter keeps Spark from inferring a ``size > 0``
    filter that would split every body a second time.  The optional
    ``byte_offset`` is a running sum over the line lengths of the file; Spark
    has no array scan, so it is computed by an Arrow-batched pandas UDF that
    receives only the integer lengths, never the text.
    """
    pieces = files.select(*keep, _pieces(F.col(body)).alias("_pieces"))
    if with_offsets:
        lengths = F.transform("_pieces", lambda p: F.length(p))
        pieces = pieces.withColumn(
            "_zipped", F.arrays_zip(F.col("_pieces").alias("p"), _start_offsets(lengths).alias("o"))
        )
        return pieces.select(
            *keep,
            F.posexplode_outer("_zipped").alias("line_pos", "_z"),
        ).where(F.col("line_pos").isNotNull()).select(
            *keep,
            F.col("line_pos").cast("long").alias("line_pos"),
            F.col("_z.o").alias("byte_offset"),
            F.encode(F.col("_z.p"), _BYTE_CHARSET).alias("line"),
        )
    return pieces.select(*keep, F.posexplode_outer("_pieces").alias("line_pos", "_p")).where(
        F.col("line_pos").isNotNull()
    ).select(
        *keep,
        F.col("line_pos").cast("long").alias("line_pos"),
        F.encode(F.col("_p"), _BYTE_CHARSET).alias("line"),
    )


def line_count(body: Column | str) -> Column:
    """Number of lines :func:`split_lines` gives for a body, without splitting it."""
    text = F.decode(F.col(body) if isinstance(body, str) else body, _BYTE_CHARSET)
    newlines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    unterminated = (F.length(text) > 0) & ~text.endswith(F.lit("\n"))
    return (newlines + F.when(unterminated, 1).otherwise(0)).cast("long")


def number_file_lines(files: DataFrame, id_col: str = "file_id", body: str = "body", name: str = "n") -> DataFrame:
    """Every line numbered from 1 in (file id, position) order: ``id, line_pos, n, line``.

    The number of a line is the line count of all earlier files plus its
    position, so only one narrow row per file (its id and line count) goes
    through the distributed prefix sum.  Lines are split where their file was
    read and joined to that small per-file table, which Spark broadcasts when
    its measured size allows; the lines themselves are never sorted.
    """
    per_file = files.select(F.col(id_col), line_count(body).alias("_nl_lines"))
    starts = prefix_sums(per_file, [id_col], "_nl_lines", name="_nl_start").select(id_col, "_nl_start")
    lines = split_lines(files, body=body, keep=(id_col,))
    numbered = lines.join(starts, id_col)
    return numbered.select(
        id_col, "line_pos", (F.col("_nl_start") + F.col("line_pos") + F.lit(1)).alias(name), "line"
    )


def read_text_files(spark: SparkSession, paths: str | Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Lines of uncompressed text files on disk: ``path, modified_at, *keep, line_pos, line``.

    Files of any size are read in splits.  The lines are written once with their order in
    their split; the line counts of a file's earlier splits then give their positions.
    ``keep`` names partition columns of the folder (``name=value`` in its paths).

    Spark's text source drops a byte-order mark at the start of a file.  Files whose bytes
    do not add up without one get it back, so lines keep their exact bytes.
    """
    split = ["path", "_split"]
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        *keep,
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").cast("binary").alias("line"),
    )
    lines = written(lines, "lines")
    splits = lines.groupBy(*split, "_size").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum(F.length("line") + 1).alias("_bytes")
    )
    whole = Window.partitionBy("path")
    before = whole.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        *split,
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        # A missing final newline accounts for one byte less, a dropped mark for three more.
        (F.col("_size") - F.sum("_bytes").over(whole) >= 2).alias("_marked"),
    )
    pos = F.col("_at") + F.col("_shift")
    line = F.when(F.col("_marked") & (pos == 0), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    placed = lines.join(splits, split).select("path", "modified_at", *keep, pos.alias("line_pos"), line.alias("line"))

    # A file that is nothing but a mark gives no row above.
    marks = spark.read.format("binaryFile").load(paths).where((F.col("length") == 3) & (F.col("content") == BYTE_ORDER_MARK))
    marks = marks.select("path", F.col("modificationTime").alias("modified_at"), *keep, F.lit(0).cast("long"), "content")
    return placed.union(marks)


def binary_records(files: DataFrame, body: str = "body", keep: Sequence[str] = ("file_id", "path")) -> DataFrame:
    """Each blob unchanged, with its length in bytes."""
    return files.select(
        *keep, F.col(body), F.octet_length(F.col(body)).cast("long").alias("n_bytes")
    )


def stride_sample(
    lines: DataFrame, order: Sequence[str], start: int = 0, skip: int = 1
) -> DataFrame:
    """Rows at 0-based positions ``start, start + skip, ...`` of ``order``.

    Positions come from :func:`number_rows`, so the sample does not depend on
    how the input is split and no single task numbers the whole input.
    """
    if skip < 1 or start < 0:
        raise ValueError("start must be >= 0 and skip >= 1")
    numbered = number_rows(lines, order, name="pos", start=0)
    pos = F.col("pos")
    return numbered.where((pos >= start) & (((pos - F.lit(start)) % F.lit(skip)) == 0))


def read_text_files_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder``: ``path, arrived_at, line_pos, line``.

    Each new file is read whole, once, as bytes; its modification time is the
    lines' arrival time.  The file source logs the files of every batch in the
    query checkpoint, so a restarted query does not read a file twice.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(folder)
    files = raw.select(F.col("path"), F.col("modificationTime").alias("arrived_at"), F.col("content"))
    return split_lines(files, body="content", keep=("path", "arrived_at"))
