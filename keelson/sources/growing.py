"""Lines of files that are still being written, each passed on once it is complete.

What a file gained is a *notice*: the file, the bytes ``start`` to ``end``, when they came, and
whether the file is ``closed``, so that no more will follow.  Notices are small and make up the
stream; tasks then read the bytes themselves in ranges, so a file may have any size and several
tasks share a large gain.

A line belongs to the range that holds its line feed, and the task that finds it there looks back
for the line's beginning.  So unfinished lines need no state: they come out whole with whichever
later gain ends them, however the notices are cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import path_exists, publish

#: Bytes that a task reads at once.
RANGE_BYTES = 8 << 20
#: Lines that a task passes on at once.
BATCH_LINES = 1 << 16

NOTICE = "file string, start long, end long, modified_at timestamp, closed boolean"
_FEED = ord("\n")


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` without reading them: ``file`` (URI), ``length`` and ``modified_at``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    uri = F.regexp_replace("path", "^file:/+", "file:///").alias("file")
    return files.select(uri, "length", F.col("modificationTime").alias("modified_at"))


def read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Bytes ``start`` to ``end``, all of which must be there."""
    data = file.read_at(end - start, start)
    if len(data) < end - start:
        raise OSError(f"a file ends at byte {start + len(data)}, before byte {end}")
    return data


def _unfinished(file: pa.NativeFile, end: int) -> bytes:
    """The bytes between the last line feed before ``end`` and ``end``."""
    parts, size = [], 1 << 12
    while end > 0:
        start = max(0, end - size)
        part = read_range(file, start, end)
        at = part.rfind(b"\n")
        parts.append(part[at + 1 :])
        if at >= 0:
            break
        end, size = start, min(2 * size, RANGE_BYTES)
    return b"".join(reversed(parts))


def lines_ended_in(file: pa.NativeFile, start: int, end: int, closed: bool) -> tuple[np.ndarray, pa.BinaryArray]:
    """Offsets and bytes of the lines whose line feed lies in ``start`` to ``end``; ``closed`` ends a last one without it."""
    data = np.frombuffer(read_range(file, start, end), np.uint8)
    feeds = np.flatnonzero(data == _FEED)
    if not len(feeds) and not closed:
        return feeds, pa.array([], pa.binary())
    head = np.frombuffer(_unfinished(file, start), np.uint8)
    data = np.concatenate([head, data])
    ends = feeds + len(head)
    if closed and len(data) > (ends[-1] + 1 if len(ends) else 0):
        ends = np.append(ends, len(data))
    data = data[: ends[-1]] if len(ends) else data[:0]
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    # Without line feeds the lines lie end to end, as Arrow keeps them.
    borders = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
    text = np.ascontiguousarray(data[data != _FEED])
    lines = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(borders), pa.py_buffer(text)])
    return starts + start - len(head), lines


def _ended_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, (uri, start, end, closed) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True)):
            store, path = FileSystem.from_uri(uri)
            with store.open_input_file(path) as file:
                offsets, lines = lines_ended_in(file, start, end, closed)
            for at in range(0, len(lines), BATCH_LINES):
                part = lines[at : at + BATCH_LINES]
                same = [pa.repeat(column[i], len(part)) for column in batch.columns[4:]]
                found = [*same, pa.array(offsets[at : at + BATCH_LINES], pa.int64()), part]
                yield pa.RecordBatch.from_arrays(found, [*batch.schema.names[4:], "byte_offset", "line"])


def ended_lines(notices: DataFrame, keep: tuple[str, ...] = ("file",), range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Lines that the gains in ``notices`` complete: ``*keep, completed_at, byte_offset, line``.

    ``notices`` (a table or a stream) has the columns of ``NOTICE``; each byte of a file must be in
    one notice.  ``file`` is a URI such as ``file:///logs/a`` or ``hdfs://…``.  Lines are cut at
    byte 0x0A only and keep all other bytes.  One line must stay below 2 GB; files need not.
    """
    last = F.greatest("start", F.col("end") - 1)
    ranges = notices.where("end > start or closed").withColumn("_at", F.explode(F.sequence("start", last, F.lit(range_bytes))))
    stop = F.least(F.col("_at") + range_bytes, "end")
    kept = [F.col(name) for name in keep]
    ranges = ranges.select(
        F.col("file").alias("_file"),
        F.col("_at").alias("_start"),
        stop.alias("_end"),
        (F.col("closed") & (stop == F.col("end"))).alias("_closed"),
        *kept,
        F.col("modified_at").alias("completed_at"),
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranges.schema.fields[4:])
    spread = ranges.repartition(int(notices.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(_ended_lines, f"{schema}, byte_offset long, line binary")


def watch(spark: SparkSession, folder: str, log: str, poll: int, closing: bool = False) -> None:
    """Note under ``log`` what the files in ``folder`` gained since the poll before.

    Polls are numbered from 0.  Each lists the files, without reading them, and is compared with
    the last one only.  A poll that is repeated after a stop changes nothing.  ``closing`` says
    that nobody writes to the files any more.
    """
    target = f"{log}/poll-{poll:09d}"
    if path_exists(spark, target):
        return
    files = listed_files(spark, folder).withColumnRenamed("length", "end")
    if poll:
        seen = spark.read.parquet(f"{log}/poll-{poll - 1:09d}").select("file", F.col("end").alias("start"))
        files = files.join(seen, "file", "left")
    else:
        files = files.withColumn("start", F.lit(None).cast("long"))
    start = F.coalesce("start", F.lit(0).cast("long")).alias("start")
    publish(files.select("file", start, "end", "modified_at", F.lit(closing).alias("closed")), target)


def notice_stream(spark: SparkSession, log: str) -> DataFrame:
    """The notices of :func:`watch` as a stream."""
    return spark.readStream.schema(NOTICE).parquet(f"{log}/poll-*")
