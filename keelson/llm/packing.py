"""Documents packed into token sequences of fixed length by bounded-space best fit.

Texts become token ids where they are read; only a narrow row for each piece is
shuffled.  Each packing task keeps a fixed number of sequences open, filed by their
free space with one bit for each value, so the tightest fit is found by bit operations.
When all are open, the fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keelson.llm.tokens import encode, read_vocabulary
from keelson.session import written

#: Pieces that one task packs; its last sequences stay partly empty, so fewer would waste space.
TASK_PIECES = 200_000
OPEN_SEQUENCES = 4096
#: Pieces sorted by length together, about as many as the open sequences can take.
WAVE_PIECES = 8192

_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def cut(ids: np.ndarray, most: int) -> list[dict]:
    """Pieces of at most ``most`` ids; all but the first are full."""
    edges = [0, *range(len(ids) % most or most, len(ids) + 1, most)] if len(ids) else []
    return [
        {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].astype("<u4").tobytes())}
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]


class OpenSequences:
    """Best fit over a bounded set of open sequences."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free_bits = 0
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.n_open = self.n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``size`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.n_sequences
            self.n_sequences += 1
            if self.n_open == self.most_open and length < free:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.n_open -= 1
        return sequence


def _pack(batches: Iterator[pa.RecordBatch], size: int, most_open: int) -> Iterator[pa.RecordBatch]:
    sequences = OpenSequences(size, most_open)
    for batch in batches:
        places = [sequences.place(length) for length in batch["length"].to_pylist()]
        placed = np.array(places, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"]
        )


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = 2048,
    end_id: int = 0,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Where each document's tokens go in as few sequences as best fit can make.

    A document is its text's ids and then ``end_id``; a null or empty text is ``end_id``
    alone.  Longer documents than a sequence are cut into full pieces behind a shorter
    first one.  Returns for each piece ``id_col``, ``piece`` (from 0), ``start`` (ids of
    its document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset`` (place in that sequence, without
    gaps).  Repeated rows are packed as often as they occur.
    """
    vocabulary = read_vocabulary(vocabulary_dir)

    def pieces(texts: pa.Array) -> pa.Array:
        ids = (np.append(encode(vocabulary, text), np.uint32(end_id)) for text in texts.to_pylist())
        return pa.array([cut(x, sequence_tokens) for x in ids], pa.list_(_PIECE))

    cutter = F.arrow_udf(pieces, "array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    narrow = docs.select(F.col(id_col), F.inline(cutter(F.col(text_col))))
    narrow = written(narrow, "pieces")
    rows = narrow.count()
    tasks, waves = 1 + rows // TASK_PIECES, 1 + min(rows, TASK_PIECES) // WAVE_PIECES
    # Each wave comes longest first, so short pieces fill the gaps; the order is the same at every attempt.
    mixed = narrow.withColumn("mix", F.xxhash64(id_col, "piece", "ids_crc32"))
    mixed = mixed.withColumn("wave", F.pmod(F.shiftrightunsigned("mix", 32), F.lit(waves)))
    packed = mixed.repartition(tasks, "mix").sortWithinPartitions("wave", F.desc("length"), "mix", id_col, "piece")
    packed = packed.drop("mix", "wave")
    schema = StructType([*packed.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    packed = packed.mapInArrow(partial(_pack, size=sequence_tokens, most_open=OPEN_SEQUENCES), schema)
    own = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence_id")
    return packed.withColumn("sequence_id", own)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The documents table packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
