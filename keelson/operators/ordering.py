"""Sorting, per-key ordering and top-k.

Global positions use :func:`keelson.operators.numbering.number_rows`, which
range-splits the order instead of numbering everything in one task.  Top-k
uses Spark's ``TakeOrderedAndProject`` (each task keeps its own k best) and,
per group, ``row_number() <= k``, which Spark runs with a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.numbering import OrderKey, number_rows, sort_columns


def sort_with_positions(
    df: DataFrame, order: Sequence[OrderKey | str], name: str = "pos", start: int = 1
) -> DataFrame:
    """All rows with their 1-based position in ``order`` (a distributed sort)."""
    return number_rows(df, order, name=name, start=start)


def order_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderKey | str],
    name: str = "pos",
    start: int = 1,
) -> DataFrame:
    """Number each key's rows in ``order`` (secondary sort), hot keys split across tasks."""
    return number_rows(df, order, partition_by=keys, name=name, start=start)


def top_k(
    df: DataFrame, order: Sequence[OrderKey | str], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of ``order`` with their rank (1..k).

    Include a unique tie-breaker in ``order`` for a deterministic result.
    """
    best = df.orderBy(*sort_columns(order)).limit(k)
    # At most k rows remain, so a single-partition window is bounded.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*sort_columns(order))).cast("int"))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str | Column],
    order: Sequence[OrderKey | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group with their rank."""
    w = Window.partitionBy(*groups).orderBy(*sort_columns(order))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def top_k_by_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Column,
    k: int,
    largest: bool = True,
    name: str = "value",
    rank: str = "rank",
) -> DataFrame:
    """Aggregate per key, then keep the ``k`` largest (or smallest) keys.

    Ties on the aggregate are broken by the keys, ascending.
    """
    agg = df.groupBy(*keys).agg(aggregate.alias(name))
    first = OrderKey(name, descending=largest, nulls_last=True)
    return top_k(agg, [first, *keys], k, rank=rank)


def top_k_as_list(ranked: DataFrame, rank: str = "rank", name: str = "top") -> DataFrame:
    """The one-row list form of a top-k result; empty input gives one empty list."""
    cols = [c for c in ranked.columns if c != rank]
    return ranked.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(rank), *cols))),
            lambda s: F.struct(*[s[c].alias(c) for c in cols]),
        ).alias(name)
    )
