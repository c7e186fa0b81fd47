"""User-written aggregates whose partial results can be merged, kept and merged again.

An :class:`Aggregate` turns values into a small summary and several summaries into one.
:func:`summaries` runs it like a built-in aggregate: each task sums up its own rows first,
and only summaries are shuffled.  Summaries are bytes, so they can be stored in a table and
merged later, over any range, without reading the rows again.

:class:`Ranks` is such an aggregate, for quantiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Values that a task gathers before it sums them up, and summaries that are merged at once.
GATHERED, MERGED = 1_000_000, 64


class Aggregate(NamedTuple):
    """``create`` sums up an array of values, ``merge`` a list of summaries."""

    create: Callable[[np.ndarray], bytes]
    merge: Callable[[list[bytes]], bytes]


def _created(batches: Iterator[pa.RecordBatch], keys: Sequence[str], create: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: dict[tuple, list[np.ndarray]] = {}
    size = 0

    def summed_up() -> pa.RecordBatch:
        rows = [dict(zip(keys, key, strict=True)) | {"summary": create(np.concatenate(parts))} for key, parts in held.items()]
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        for row in table.group_by(keys).aggregate([("value", "list")]).to_batches():
            lists = row["value_list"]
            for at, key in enumerate(zip(*(row[name].to_pylist() for name in keys), strict=True)):
                held.setdefault(key, []).append(lists[at].values.to_numpy(zero_copy_only=False))
        size += batch.num_rows
        if size >= GATHERED:
            yield summed_up()
            held, size = {}, 0
    yield summed_up()


def merged(parts: Iterator[bytes], merge: Callable[[list[bytes]], bytes]) -> bytes:
    """One summary of all parts.  At most ``MERGED`` of each level wait, and each part is merged once a level."""
    levels: list[list[bytes]] = [[]]
    for part in parts:
        levels[0].append(part)
        for at, level in enumerate(levels):
            if len(level) < MERGED:
                break
            if at + 1 == len(levels):
                levels.append([])
            levels[at + 1].append(merge(level))
            level.clear()
    rest = [part for level in levels for part in level]
    return merge(rest) if len(rest) > 1 else rest[0]


def _merged_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str], merge: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, own in groupby(rows, key=lambda row: tuple(row[name] for name in keys)):
        whole = merged((row["summary"] for row in own), merge)
        yield pa.RecordBatch.from_pylist([dict(zip(keys, key, strict=True)) | {"summary": whole}], schema)


def summaries(df: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate) -> DataFrame:
    """One row for each combination of ``keys`` with the ``summary`` of its ``value``."""
    rows = df.select(*keys, df[value].alias("value"))
    schema = T.StructType([*(rows.schema[name] for name in keys), T.StructField("summary", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    parts = rows.mapInArrow(partial(_created, keys=list(keys), create=aggregate.create, schema=arrow), schema)
    return merged_summaries(parts, keys, aggregate)


def merged_summaries(parts: DataFrame, keys: Sequence[str], aggregate: Aggregate) -> DataFrame:
    """Stored summaries merged to one for each combination of ``keys``."""
    parts = parts.select(*keys, "summary")
    dealt = parts.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(partial(_merged_runs, keys=list(keys), merge=aggregate.merge, schema=to_arrow_schema(parts.schema)), parts.schema)


class Ranks(NamedTuple):
    """Values in order, each with the number of values that it stands for: itself and smaller ones down to the one before it.

    With ``size`` values or fewer nothing is lost.  Beyond that, each summing up or merging moves a
    rank by less than a ``size``-th of all values, whatever their order or distribution.
    """

    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def aggregate(cls, size: int = 8000) -> Aggregate:
        """The aggregate that keeps at most about ``size`` values."""
        create = lambda values: cls(values.astype(np.float64), np.ones(len(values), np.int64)).shortened(size).packed()
        return Aggregate(create, lambda parts: cls.of(parts).shortened(size).packed())

    @classmethod
    def of(cls, parts: list[bytes]) -> Ranks:
        """All values of several summaries, in order."""
        halves = [np.frombuffer(part, np.int64).reshape(2, -1) for part in parts]
        values = np.concatenate([half[0].view(np.float64) for half in halves])
        order = np.argsort(values, kind="stable")
        return cls(values[order], np.concatenate([half[1] for half in halves])[order])

    def shortened(self, size: int) -> Ranks:
        order = np.argsort(self.values, kind="stable")
        values, upto = self.values[order], np.cumsum(self.weights[order])
        last = np.ones(len(values), bool)
        if len(values) > size:
            share = (upto - 1) // -(-int(upto[-1]) // size)
            last[:-1] = share[1:] != share[:-1]
        return Ranks(values[last], np.diff(upto[last], prepend=0))

    def packed(self) -> bytes:
        return self.values.view(np.int64).tobytes() + self.weights.tobytes()

    def count(self) -> int:
        return int(self.weights.sum())

    def quantile(self, share: float) -> float:
        """The smallest value with at least this share of all values at or below it."""
        upto = np.cumsum(self.weights)
        return float(self.values[min(np.searchsorted(upto, share * upto[-1]), len(upto) - 1)])
