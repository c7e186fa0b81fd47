"""Counts of 64-bit keys, moved between tasks as sorted blocks of keys instead of single rows.

A block holds the keys of one *part*, a share of the key space that a hash of their
leading bits picks, so that frequent keys do not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

#: Parts of the key space; the sum of one part's keys must fit into a task.
PARTS = 256
#: Keys that a task gathers before it adds up their counts.
GATHERED = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

KINDS = {"part": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}


class WordKeys(dict):
    """64-bit hashes of words, kept for words seen before."""

    def __init__(self, seed: int = 0):
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        key = xxh64_intdigest(word, self.seed)
        if len(self) > 500_000:
            self.clear()
        if len(word) <= 64:
            self[word] = key
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their first bytes together, then their second ones and so on."""
    return ZstdCompressor(1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def packed_keys(keys: np.ndarray) -> bytes:
    """Keys in order, as their distances."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts (of ones, if none are given)."""
    if not len(keys):
        return keys, np.empty(0, np.int64)
    order = None if counts is None else np.argsort(keys, kind="stable")
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.diff(first, append=len(keys)) if order is None else np.add.reduceat(counts[order], first)


def parted(keys: np.ndarray, ignored_bits: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Each part's number and the places of its keys; keys that agree above ``ignored_bits`` share a part."""
    yield from dealt(((keys >> np.uint64(ignored_bits)) * _SPREAD >> np.uint64(40)) % np.uint64(PARTS), PARTS)


def dealt(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part's number and the places, in order, where ``part`` names it."""
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for number in np.flatnonzero(np.diff(edges)):
        yield int(number), order[edges[number] : edges[number + 1]]


def table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows as one batch, also if there are none."""
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)], list(kinds))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def runs(batches: Iterator[pa.RecordBatch], *by: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Rows one by one, in runs of equal ``by``."""
    return groupby(rows_of(batches), key=lambda row: tuple(row[name] for name in by))


def gathered(rows: Iterator[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of all blocks of one part, added up whenever ``GATHERED`` keys have come."""
    keys, counts, held = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for row in rows:
        keys.append(unpacked_keys(row["keys"]))
        counts.append(unpacked(row["counts"]))
        held += len(keys[-1])
        if held > max(GATHERED, 2 * len(keys[0])):
            total = summed(np.concatenate(keys), np.concatenate(counts))
            keys, counts, held = [total[0]], [total[1]], 0
    return summed(np.concatenate(keys), np.concatenate(counts))


def total_rows(blocks: DataFrame, least: int = 1) -> DataFrame:
    """The sum of all blocks (``part``, ``keys``, ``counts``) as rows (``key``, ``n``), of keys counted at least ``least`` times.

    Keys above 2^63 become negative.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, "part"):
            keys, counts = gathered(rows)
            kept = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(counts[kept])], ["key", "n"])

    dealt = blocks.select(*KINDS).repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(total, "key long, n long")


def counted_blocks(texts: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """Blocks with the counts of all keys that ``keys_of`` finds in batches of ``texts``, summed within each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                if sum(map(len, held)) > GATHERED:
                    yield blocks(*summed(np.concatenate(held)))
                    held = []
        if held:
            yield blocks(*summed(np.concatenate(held)))

    def blocks(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return table([(part, packed_keys(keys[at]), packed(counts[at])) for part, at in parted(keys)], KINDS)

    return texts.mapInArrow(count, "part int, keys binary, counts binary")
