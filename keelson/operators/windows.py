"""Event-time windows on tables: tumbling, sliding and window metadata as columns.

Windows are epoch-aligned ``[start, end)`` intervals of fixed length computed
from the epoch microseconds, so they do not depend on the session time zone.
The same expressions work on stream DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.keyed import match_counts, percent_match, percent_of


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_column(ts: Column | str, size: str, slide: str | None = None) -> Column:
    """``struct<start, end>`` of the window(s) holding ``ts`` (sliding windows explode)."""
    return F.window(_c(ts), size, slide) if slide else F.window(_c(ts), size)


def step_of(size: str, slide: str) -> str:
    """The longest step that windows of ``size`` sliding by ``slide`` are all made of."""
    return f"{math.gcd(pd.Timedelta(size).value, pd.Timedelta(slide).value) // 1000} microseconds"


def assign_windows(
    df: DataFrame, ts: Column | str, size: str, slide: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per row and covering window: ``*keep, window_start, window_end``.

    ``keep`` defaults to every column of ``df``.
    """
    cols = list(keep) or df.columns
    return df.select(*cols, window_column(ts, size, slide).alias("_w")).select(
        *cols,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )


def reify_window(
    df: DataFrame,
    ts: str,
    size: str | None = None,
    slide: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Timestamp, window bounds and pane as data: one row per row and window.

    Without ``size`` the row is in the global window and the bounds are null.
    Rows that no aggregation has fired for carry a null ``pane_index``.
    """
    base = df.select(*keep, F.col(ts).alias("ts"))
    if size is None:
        out = base.select(
            "*",
            F.lit(None).cast("timestamp").alias("window_start"),
            F.lit(None).cast("timestamp").alias("window_end"),
        )
    else:
        out = assign_windows(base, "ts", size, slide, keep=[*keep, "ts"])
    return out.withColumn("pane_index", F.lit(None).cast("long"))


def distinct_per_window(
    df: DataFrame, ts: str, size: str, cols: Sequence[str], slide: str | None = None
) -> DataFrame:
    """Distinct values of ``cols`` within each window, keeping the window bounds."""
    w = df.select(window_column(ts, size, slide).alias("_w"), *cols)
    return w.dropDuplicates(["_w", *cols]).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *cols
    )


def windowed_percent_match(
    df: DataFrame,
    ts: str,
    size: str,
    predicate: Column,
    keys: Sequence[str] = (),
    slide: str | None = None,
    with_count: str | None = None,
) -> DataFrame:
    """Match rate per window (and key): for example a log's hourly error rate.

    For sliding windows, rows are counted per step that all windows are made of, and only
    those counts are copied into the windows that cover them.
    """
    if slide:
        steps = df.groupBy(window_column(ts, step_of(size, slide)).alias("_s"), *keys).agg(*match_counts(predicate))
        steps = steps.select(F.col("_s.start").alias("_at"), *keys, "_matching", "_total")
        sums = assign_windows(steps, "_at", size, slide).groupBy("window_start", "window_end", *keys)
        sums = sums.agg(F.sum("_matching").alias("_matching"), F.sum("_total").alias("_total"))
        count = [F.col("_total").alias(with_count)] if with_count else []
        return sums.select(
            "window_start", "window_end", *keys, *count, percent_of(F.col("_matching"), F.col("_total")).alias("percent")
        )
    w = df.withColumn("_w", window_column(ts, size, slide))
    out = percent_match(w, predicate, keys=["_w", *keys], with_count=with_count)
    rest = [c for c in out.columns if c != "_w"]
    return out.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest
    )
