"""Range buckets: order-preserving splits that keep hot keys and global order parallel.

A global row number (``row_number()`` with no partition) or a per-key running
value (a window partitioned by a key that holds a third of the rows) puts a
huge share of the data into one task.  Instead, the operators here

1. range-partition the rows by the order and write them once, with the number
   of their partition as their bucket,
2. compute what they need per (key, bucket) with ordinary windows, which
   spreads a hot key over many tasks, and
3. carry in the totals or extremes of earlier buckets from a small
   per-(key, bucket) summary table.

Rows that tie in the whole order share a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import default_buckets, written

@dataclass(frozen=True)
class OrderKey:
    """One component of an ordering."""

    col: str
    descending: bool = False
    nulls_last: bool = False


def asc(col: str, nulls_last: bool = False) -> OrderKey:
    return OrderKey(col, False, nulls_last)


def desc(col: str, nulls_last: bool = True) -> OrderKey:
    return OrderKey(col, True, nulls_last)


def _as_keys(order: Sequence[OrderKey | str]) -> list[OrderKey]:
    return [k if isinstance(k, OrderKey) else OrderKey(k) for k in order]


def sort_columns(order: Sequence[OrderKey | str]) -> list[Column]:
    """Spark sort expressions for an ordering."""
    out = []
    for k in _as_keys(order):
        c = F.col(k.col)
        if k.descending:
            out.append(c.desc_nulls_last() if k.nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if k.nulls_last else c.asc_nulls_first())
    return out


def with_buckets(
    df: DataFrame,
    order: Sequence[OrderKey | str],
    name: str = "_bucket",
    n_buckets: int | None = None,
) -> DataFrame:
    """Write ``df`` range-partitioned by ``order``; the partition's number is its order-preserving bucket.

    Writing fixes the buckets: everything computed from them later sees the same ones,
    also when a lost executor's tasks run again.
    """
    n = n_buckets or default_buckets(df.sparkSession)
    ranged = df.repartitionByRange(n, *sort_columns(order))
    return written(ranged.withColumn(name, F.spark_partition_id()), "buckets")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[
        c for c in right.columns if c not in keys
    ])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def number_rows(
    df: DataFrame,
    order: Sequence[OrderKey | str],
    partition_by: Sequence[str] = (),
    name: str = "n",
    start: int = 1,
    n_buckets: int | None = None,
) -> DataFrame:
    """Gap-free row numbers from ``start`` in ``order``, per ``partition_by`` group.

    Equivalent to ``row_number() over (partition by .. order by ..)`` but no
    group, not even the whole table, is numbered in a single task.  Rows tied
    in the whole order get consecutive numbers in either order; add a unique
    tie-breaker column to ``order`` to split a hot tied value across tasks.
    """
    keys = list(partition_by)
    b = "_nr_bucket"
    d = with_buckets(df, order, b, n_buckets)
    w = Window.partitionBy(*keys, b).orderBy(*sort_columns(order))
    numbered = d.withColumn("_nr_in", F.row_number().over(w))
    counts = d.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_nr_c"))
    prior = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, b, F.coalesce(F.sum("_nr_c").over(prior), F.lit(0)).alias("_nr_off")
    )
    if not keys:
        # One row per bucket: its size is bounded by the bucket count.
        offsets = F.broadcast(offsets)
        joined = numbered.join(offsets, [b])
    else:
        joined = _null_safe_join(numbered, offsets, keys + [b])
    return joined.withColumn(
        name, (F.col("_nr_off") + F.col("_nr_in") - F.lit(1) + F.lit(start)).cast("long")
    ).drop(b, "_nr_in", "_nr_off")


def prefix_sums(
    df: DataFrame,
    order: Sequence[OrderKey | str],
    value: str,
    name: str = "prefix",
    partition_by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows in ``order`` (0 for the first).

    Built like :func:`number_rows`: a running sum inside each range bucket
    plus the totals of the group's earlier buckets, so no group is summed in
    a single task.  Rows tied in the whole order are summed in either order.
    """
    keys = list(partition_by)
    b = "_ps_bucket"
    d = with_buckets(df, order, b, n_buckets)
    before = (
        Window.partitionBy(*keys, b)
        .orderBy(*sort_columns(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = d.withColumn("_ps_in", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = d.groupBy(*keys, b).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_ps_total"))
    prior = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, F.coalesce(F.sum("_ps_total").over(prior), F.lit(0)).alias("_ps_off"))
    if not keys:
        # One row per bucket: its size is bounded by the bucket count.
        joined = inner.join(F.broadcast(offsets), [b])
    else:
        joined = _null_safe_join(inner, offsets, keys + [b])
    return joined.withColumn(name, (F.col("_ps_off") + F.col("_ps_in")).cast("long")).drop(
        b, "_ps_in", "_ps_off"
    )


_RECORD_MODES = {
    "strictly_increasing": (True, True),
    "weakly_increasing": (True, False),
    "strictly_decreasing": (False, True),
    "weakly_decreasing": (False, False),
}


def record_filter(
    df: DataFrame,
    value: str,
    order: Sequence[OrderKey | str],
    partition_by: Sequence[str] = (),
    mode: str = "strictly_increasing",
    n_buckets: int | None = None,
) -> DataFrame:
    """Keep each group's first row and every row that sets (or ties) a new record.

    A row is compared with the running extreme of all earlier rows of its
    group (the last *kept* value), never with the previous row, so for
    ``5, 1, 3, 5, 1, 7, 0`` the strictly increasing filter keeps ``5, 7``.
    Rows with a null ``value`` are dropped.  NaN is larger than every number
    and equal to itself, as in Spark's ordering.

    Each group is split into order-range buckets: the running extreme inside a
    bucket comes from a window, and the extreme of the group's earlier buckets
    from a small per-(group, bucket) summary, so a hot group spans many tasks.
    """
    if mode not in _RECORD_MODES:
        raise ValueError(f"mode must be one of {sorted(_RECORD_MODES)}")
    increasing, strict = _RECORD_MODES[mode]
    extreme = F.max if increasing else F.min
    keys = list(partition_by)
    b = "_rf_bucket"
    d = with_buckets(df.where(F.col(value).isNotNull()), order, b, n_buckets)
    before = (
        Window.partitionBy(*keys, b)
        .orderBy(*sort_columns(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = d.withColumn("_rf_in", extreme(value).over(before))
    summary = d.groupBy(*keys, b).agg(extreme(value).alias("_rf_e"))
    prior = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, b, extreme("_rf_e").over(prior).alias("_rf_prior"))
    if not keys:
        joined = inner.join(F.broadcast(carried), [b])
    else:
        joined = _null_safe_join(inner, carried, keys + [b])
    combine = F.greatest if increasing else F.least
    record = combine(F.col("_rf_in"), F.col("_rf_prior"))
    v = F.col(value)
    if increasing:
        beats = (v > record) if strict else (v >= record)
    else:
        beats = (v < record) if strict else (v <= record)
    return (
        joined.withColumn("_rf_record", record)
        .where(F.col("_rf_record").isNull() | beats)
        .drop(b, "_rf_in", "_rf_prior", "_rf_record")
    )
