"""Jobs over host metric samples (``host_metrics``): record filters and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.time import event_time_from_millis
from keelson.operators.numbering import record_filter
from keelson.operators.thinning import thinned
from keelson.operators.windows import assign_windows
from keelson.session import read_table

SERIES = ["host", "metric"]
# Event order within a series; rows equal in all three are identical.
SERIES_ORDER = ["epoch_ms", "received_at", "value"]
COLUMNS = ["host", "metric", "epoch_ms", "value", "received_at"]


def host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_metrics")


def series_records(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    """Per (host, metric) series, the first sample and every new record.

    ``mode`` is ``strictly_increasing`` (new highs), ``weakly_increasing``
    (highs and ties), ``strictly_decreasing`` or ``weakly_decreasing``.
    """
    df = host_metrics(spark, data_dir).select(*COLUMNS)
    return record_filter(df, "value", SERIES_ORDER, SERIES, mode).select(*COLUMNS)


def _records_sql(extreme: str, cmp: str) -> str:
    return f"""
SELECT host, metric, epoch_ms, value, received_at FROM (
  SELECT *, {extreme}(value) OVER (PARTITION BY host, metric ORDER BY epoch_ms, received_at, value
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM host_metrics WHERE value IS NOT NULL)
WHERE m IS NULL OR value {cmp} m
"""


RECORD_HIGHS_SQL = _records_sql("max", ">")
RECORD_LOWS_SQL = _records_sql("min", "<")
RECORD_HIGHS_OR_TIES_SQL = _records_sql("max", ">=")
RECORD_LOWS_OR_TIES_SQL = _records_sql("min", "<=")


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that set a new record high of their series."""
    return series_records(spark, data_dir, "strictly_increasing")


def record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that set a new record low of their series."""
    return series_records(spark, data_dir, "strictly_decreasing")


def record_highs_or_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that set or tie the record high of their series."""
    return series_records(spark, data_dir, "weakly_increasing")


def record_lows_or_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that set or tie the record low of their series."""
    return series_records(spark, data_dir, "weakly_decreasing")


def samples_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample with the instant its epoch milliseconds denote."""
    df = host_metrics(spark, data_dir)
    return df.select("host", "metric", "epoch_ms", event_time_from_millis("epoch_ms").alias("event_time"))


SAMPLES_WITH_EVENT_TIME_SQL = """
SELECT host, metric, epoch_ms, to_timestamp(0) + to_microseconds(epoch_ms * 1000) AS event_time FROM host_metrics
"""


def sliding_sample_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample in every 10-minute window, sliding by 5 minutes, that covers it."""
    df = host_metrics(spark, data_dir).select(
        "host", "metric", "epoch_ms", event_time_from_millis("epoch_ms").alias("_t")
    )
    return assign_windows(df, "_t", "10 minutes", "5 minutes", keep=["host", "metric", "epoch_ms"])


SLIDING_SAMPLE_WINDOWS_SQL = """
SELECT host, metric, epoch_ms,
       to_timestamp(0) + to_microseconds(s * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((s + 600000) * 1000) AS window_end
FROM (SELECT host, metric, epoch_ms, (epoch_ms // 300000 - k) * 300000 AS s
      FROM host_metrics, (SELECT unnest([0, 1]) AS k))
"""


def record_high_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (host, metric) series: samples, new record highs among them, and the highest value.

    A series that keeps setting records is trending up; one with few records
    after its start is stable.
    """
    df = host_metrics(spark, data_dir).select(*COLUMNS)
    highs = record_filter(df, "value", SERIES_ORDER, SERIES, "strictly_increasing")
    n_highs = highs.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_record_highs"))
    totals = df.where(F.col("value").isNotNull()).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_samples"), F.max("value").alias("max_value")
    )
    return totals.join(n_highs, SERIES).select(*SERIES, "n_samples", "n_record_highs", "max_value")


RECORD_HIGH_COUNTS_SQL = f"""
SELECT t.host, t.metric, t.n_samples, h.n_record_highs, t.max_value
FROM (SELECT host, metric, CAST(count(*) AS BIGINT) AS n_samples, max(value) AS max_value
      FROM host_metrics WHERE value IS NOT NULL GROUP BY host, metric) t
JOIN (SELECT host, metric, CAST(count(*) AS BIGINT) AS n_record_highs FROM ({RECORD_HIGHS_SQL}) GROUP BY host, metric) h
  ON t.host = h.host AND t.metric = h.metric
"""


def compressed_samples(spark: SparkSession, data_dir: str, percent: float = 5.0) -> DataFrame:
    """The samples to store for good: lines between them pass all others within 5% of the series' range in that week."""
    usable = host_metrics(spark, data_dir).where("value is not null and not isnan(value) and abs(value) < double('infinity')")
    latest = F.max(F.struct("received_at", "value")).getField("value").alias("value")
    samples = usable.groupBy(*SERIES, "epoch_ms").agg(latest)
    # Weeks begin on Monday; day 0 of the epoch was a Thursday.
    week = F.floor((F.col("epoch_ms") - 4 * 86_400_000) / (7 * 86_400_000)).alias("week")
    samples = samples.select(*SERIES, week, "epoch_ms", "value")
    whole = Window.partitionBy(*SERIES, "week")
    samples = samples.withColumn("tolerance", (F.max("value").over(whole) - F.min("value").over(whole)) * (percent / 100))
    return thinned(samples, [*SERIES, "week"], "epoch_ms", "value", "tolerance").drop("week")
