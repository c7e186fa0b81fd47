"""Jobs that put requests and host metrics side by side, to find what went wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.asof import latest_samples
from keelson.plans.access_log import access_log
from keelson.plans.metrics import host_metrics


def server_errors_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request that failed with a server error, with its server's latest sample of every metric.

    Of samples taken in the same millisecond the last to arrive counts, then the highest.
    """
    failed = access_log(spark, data_dir).where(F.col("status").between(500, 599)).select("request_id", "host", "ts", "status")
    samples = host_metrics(spark, data_dir).where(F.col("value").isNotNull() & ~F.isnan("value"))
    samples = samples.groupBy("host", "metric", "epoch_ms").agg(F.max(F.struct("received_at", "value"))["value"].alias("value"))
    found = latest_samples(failed, samples, F.unix_micros("ts"), F.col("epoch_ms") * 1000, ["host"], "metric")
    return found.select("event.*", "metric", "sample.epoch_ms", "sample.value")


SERVER_ERRORS_WITH_METRICS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (host, metric, epoch_ms) host, metric, epoch_ms, value FROM host_metrics
  WHERE value IS NOT NULL AND NOT isnan(value) ORDER BY received_at DESC, value DESC
), f AS (
  SELECT row_number() OVER () AS n, request_id, host, ts, status FROM access_log WHERE status BETWEEN 500 AND 599
), m AS (
  SELECT f.*, s.metric, s.epoch_ms, s.value
  FROM (SELECT f.*, k.metric FROM f JOIN (SELECT DISTINCT host, metric FROM s) k USING (host)) f
  ASOF JOIN s ON f.host = s.host AND f.metric = s.metric AND epoch_us(f.ts) >= s.epoch_ms * 1000
)
SELECT request_id, host, ts, status, metric, epoch_ms, value FROM m
UNION ALL
SELECT request_id, host, ts, status, NULL, NULL, NULL FROM f WHERE n NOT IN (SELECT n FROM m)
"""
