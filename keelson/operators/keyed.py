"""Keyed records: keying, unnesting, match rates and per-key aggregates.

Keys are ordinary columns.  Every aggregate here is a built-in Spark
aggregate, so it runs with a map-side partial step before the shuffle: a key
holding a third of all rows costs one partial row per task, not a third of
the data in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.numbering import with_buckets


def key_by_self(df: DataFrame, col: str) -> DataFrame:
    """Each value becomes its own key: ``key, value``, both of the value's type."""
    return df.select(F.col(col).alias("key"), F.col(col).alias("value"))


def key_by(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Attach a constant or computed key column."""
    return df.withColumn(name, key)


def keys_values(df: DataFrame, key: str, value: str, side: str = "key") -> DataFrame:
    """Keep one side of ``(key, value)`` pairs; the other side becomes null."""
    if side not in ("key", "value"):
        raise ValueError("side must be 'key' or 'value'")
    ktype = df.schema[key].dataType
    vtype = df.schema[value].dataType
    k = F.col(key) if side == "key" else F.lit(None).cast(ktype)
    v = F.col(value) if side == "value" else F.lit(None).cast(vtype)
    return df.select(k.alias("key"), v.alias("value"))


def flatten_kv(df: DataFrame, keys: Sequence[str], values: str, item: str = "item") -> DataFrame:
    """One row per list item, keeping the key columns; null or empty lists give none."""
    return df.select(*keys, F.explode(values).alias(item))


def flatten_kv_map(
    df: DataFrame,
    keys: Sequence[str],
    values: str,
    mapper: Callable[[Column, Column], Column],
    keep: Sequence[str] = (),
    name: str = "mapped",
) -> DataFrame:
    """Unnest as :func:`flatten_kv`, then map each (key, item) pair to a column."""
    flat = df.select(*keep, *[k for k in keys if k not in keep], F.explode(values).alias("_item"))
    key_col = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    return flat.select(*keep, mapper(key_col, F.col("_item")).alias(name))


def flatten_values(df: DataFrame, values: str, item: str = "item", pos: str = "pos") -> DataFrame:
    """Unnest lists without keys, keeping each item's 0-based list position."""
    return df.select(F.posexplode(values).alias(pos, item))


def count_per_element(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Frequency of each distinct value (nulls form their own group)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def combine_per_key(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Any mergeable aggregate per key."""
    return df.groupBy(*keys).agg(*aggs)


def combine_globally(
    df: DataFrame, identities: dict[str, object], *aggs: Column, without_defaults: bool = False
) -> DataFrame:
    """One aggregate row for the whole input.

    Empty input still gives one row, with ``identities`` filling null results;
    with ``without_defaults`` it gives no row instead.
    """
    if without_defaults:
        counted = df.agg(*aggs, F.count(F.lit(1)).alias("_cg_rows"))
        return counted.where(F.col("_cg_rows") > 0).drop("_cg_rows")
    out = df.agg(*aggs)
    return out.select(
        *[
            F.coalesce(F.col(c), F.lit(identities[c])).alias(c) if c in identities else F.col(c)
            for c in out.columns
        ]
    )


def percent_of(matching: Column, total: Column) -> Column:
    """Percentage in double precision, multiplied before dividing."""
    return (F.lit(100.0) * matching.cast("double")) / total.cast("double")


def match_counts(predicate: Column) -> list[Column]:
    """Aggregates of matching and total rows; a null predicate is a non-match."""
    return [
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("_matching"),
        F.count(F.lit(1)).alias("_total"),
    ]


def percent_match(
    df: DataFrame, predicate: Column, keys: Sequence[str | Column] = (), name: str = "percent",
    with_count: str | None = None,
) -> DataFrame:
    """Percentage (0-100) of rows that match, overall or per key.

    Empty input gives no row; a group with no match gives 0.0.
    """
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    agg = grouped.agg(*match_counts(predicate)).where(F.col("_total") > 0)
    key_cols = [c for c in agg.columns if c not in ("_matching", "_total")]
    extra = [F.col("_total").cast("long").alias(with_count)] if with_count else []
    return agg.select(*key_cols, *extra, percent_of(F.col("_matching"), F.col("_total")).alias(name))


def mean_and_variance(value: str) -> list[Column]:
    """Mergeable count, mean and population variance of a column.

    Spark's central-moment aggregates merge partial (count, mean, M2) states,
    so the result does not depend on how rows are split across tasks.
    """
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("var"),
    ]


def group_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "values",
    n_buckets: int | None = None,
) -> DataFrame:
    """Collect each key's values into one ascending list.

    The values are first range-bucketed on ``value``; each (key, bucket) list
    is collected and sorted in parallel, and a key's final list only
    concatenates its bucket lists in bucket order, so a hot key is sorted
    across many tasks and merged in linear time.
    """
    b = "_gv_bucket"
    d = with_buckets(df.select(*keys, value), [value], b, n_buckets)
    parts = d.groupBy(*keys, b).agg(F.sort_array(F.collect_list(value)).alias("_gv_part"))
    merged = parts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(b), F.col("_gv_part")))).alias("_gv_parts")
    )
    return merged.select(
        *keys, F.flatten(F.transform("_gv_parts", lambda p: p["_gv_part"])).alias(name)
    )


def chain(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Compose ``DataFrame -> DataFrame`` steps into one step."""

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run
