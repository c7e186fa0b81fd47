"""Jobs over the web-server access log.

Each job takes ``(spark, data_dir)``, reads ``access_log`` (and lookups) from
``data_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their names; the test suite
runs them in DuckDB as an independent check.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators import keyed, ordering, windows
from keelson.operators.numbering import desc, number_rows, record_filter
from keelson.operators.mergeable import Ranks, summaries
from keelson.session import new_work_dir, read_table, written
from keelson.sources import sinks

HOUR = "1 hour"


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def is_error(status: Column | None = None) -> Column:
    """A request failed when its status is a client or server error (400-599)."""
    s = F.col("status") if status is None else status
    return s.between(400, 599)


def route(path: Column | None = None) -> Column:
    """The path before its first '?', exactly as logged; null stays null."""
    p = F.col("path") if path is None else path
    return F.substring_index(p, "?", 1)


# Hour window start in DuckDB, aligned to whole UTC hours since the epoch.
HOUR_START_SQL = "to_timestamp((epoch_us(ts) // 3600000000 * 3600)::DOUBLE)"
HOUR_END_SQL = "to_timestamp((epoch_us(ts) // 3600000000 * 3600 + 3600)::DOUBLE)"
ERROR_PERCENT_SQL = (
    "100.0::DOUBLE * CAST(count_if(coalesce(status BETWEEN 400 AND 599, false)) AS DOUBLE)"
    " / CAST(count(*) AS DOUBLE)"
)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall percentage of requests that ended in a client or server error."""
    return keyed.percent_match(access_log(spark, data_dir).select("status"), is_error())


ERROR_RATE_SQL = f"SELECT {ERROR_PERCENT_SQL} AS percent FROM access_log HAVING count(*) > 0"


def error_rate_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error percentage per client IP (the predicate sees only the status)."""
    return keyed.percent_match(access_log(spark, data_dir), is_error(), keys=["client_ip"])


ERROR_RATE_BY_CLIENT_SQL = f"SELECT client_ip, {ERROR_PERCENT_SQL} AS percent FROM access_log GROUP BY client_ip"


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error percentage per whole UTC hour of event time."""
    return windows.windowed_percent_match(access_log(spark, data_dir), "ts", HOUR, is_error())


HOURLY_ERROR_RATE_SQL = f"""
SELECT {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end, {ERROR_PERCENT_SQL} AS percent
FROM access_log GROUP BY 1, 2
"""


def hourly_error_rate_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error percentage and request count per server and hour, for incident triage."""
    out = windows.windowed_percent_match(
        access_log(spark, data_dir), "ts", HOUR, is_error(), keys=["host"], with_count="n_requests"
    )
    return out.select("window_start", "window_end", "host", "n_requests", "percent")


HOURLY_ERROR_RATE_BY_HOST_SQL = f"""
SELECT {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end, host,
       CAST(count(*) AS BIGINT) AS n_requests, {ERROR_PERCENT_SQL} AS percent
FROM access_log GROUP BY 1, 2, 3
"""


def sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error percentage over one-hour windows sliding every 15 minutes."""
    out = windows.windowed_percent_match(
        access_log(spark, data_dir), "ts", HOUR, is_error(), slide="15 minutes", with_count="n_requests"
    )
    return out.select("window_start", "window_end", "n_requests", "percent")


SLIDING_ERROR_RATE_SQL = f"""
WITH w AS (
  SELECT status, (epoch_us(ts) // 900000000 - k) * 900 AS s
  FROM access_log, (SELECT unnest([0, 1, 2, 3]) AS k)
)
SELECT to_timestamp(s::DOUBLE) AS window_start, to_timestamp((s + 3600)::DOUBLE) AS window_end,
       CAST(count(*) AS BIGINT) AS n_requests, {ERROR_PERCENT_SQL} AS percent
FROM w GROUP BY s
"""


def distinct_clients_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct client IPs (exact strings) per hour."""
    w = access_log(spark, data_dir).select(windows.window_column("ts", HOUR).alias("_w"), "client_ip")
    return w.groupBy("_w").agg(F.count_distinct("client_ip").alias("n_clients")).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n_clients"
    )


DISTINCT_CLIENTS_PER_HOUR_SQL = f"""
SELECT {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end,
       CAST(count(DISTINCT client_ip) AS BIGINT) AS n_clients
FROM access_log GROUP BY 1, 2
"""


def clients_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (hour window, client IP) pairs, keeping the window bounds."""
    return windows.distinct_per_window(access_log(spark, data_dir), "ts", HOUR, ["client_ip"])


CLIENTS_PER_HOUR_SQL = f"""
SELECT DISTINCT {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end, client_ip FROM access_log
"""


def top_clients_per_hour(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most active client IPs of each hour."""
    counts = (
        access_log(spark, data_dir)
        .groupBy(windows.window_column("ts", HOUR).alias("_w"), "client_ip")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    ranked = ordering.top_k_per_group(
        counts, ["_w"], [desc("n_requests"), "client_ip"], k
    )
    return ranked.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "rank",
        "client_ip",
        "n_requests",
    )


TOP_CLIENTS_PER_HOUR_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, client_ip, n_requests FROM (
  SELECT window_start, window_end, client_ip, n_requests,
         row_number() OVER (PARTITION BY window_start ORDER BY n_requests DESC, client_ip) AS rank
  FROM (SELECT {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end, client_ip,
               CAST(count(*) AS BIGINT) AS n_requests
        FROM access_log GROUP BY 1, 2, 3))
WHERE rank <= 3
"""


def top_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k client IPs with the most requests, ties by IP."""
    out = ordering.top_k_by_aggregate(
        access_log(spark, data_dir).select("client_ip"),
        ["client_ip"],
        F.count(F.lit(1)),
        k,
        name="n_requests",
    )
    return out.select("rank", "client_ip", "n_requests")


TOP_CLIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, client_ip) AS INTEGER) AS rank, client_ip, n_requests
FROM (SELECT client_ip, CAST(count(*) AS BIGINT) AS n_requests FROM access_log GROUP BY client_ip)
ORDER BY n_requests DESC, client_ip LIMIT 10
"""


def bottom_routes_by_bytes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k routes with the fewest total bytes sent."""
    df = access_log(spark, data_dir).where(F.col("path").isNotNull())
    totals = (
        df.groupBy(route().alias("route"))
        .agg(F.sum("bytes_sent").alias("total_bytes"))
        .where(F.col("total_bytes").isNotNull())
    )
    return ordering.top_k(totals, ["total_bytes", "route"], k).select("rank", "route", "total_bytes")


BOTTOM_ROUTES_BY_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes, route) AS INTEGER) AS rank, route, total_bytes
FROM (SELECT split_part(path, '?', 1) AS route, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes
      FROM access_log WHERE path IS NOT NULL GROUP BY 1)
WHERE total_bytes IS NOT NULL
ORDER BY total_bytes, route LIMIT 5
"""


def requests_by_status_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request count and share per status category from the status-code lookup."""
    log = access_log(spark, data_dir).select("status")
    codes = read_table(spark, data_dir, "status_codes").select("code", "category")
    by_status = log.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    joined = by_status.join(codes, by_status["status"] == codes["code"], "left")
    counts = joined.groupBy("category").agg(F.sum("n").alias("n_requests"))
    # One row per category: the total is a window over a handful of rows.
    total = F.sum("n_requests").over(Window.partitionBy())
    return counts.select(
        "category",
        "n_requests",
        (F.lit(100.0) * F.col("n_requests").cast("double") / total.cast("double")).alias("percent"),
    )


REQUESTS_BY_STATUS_CATEGORY_SQL = """
SELECT category, n_requests, 100.0::DOUBLE * n_requests / sum(n_requests) OVER () AS percent
FROM (SELECT c.category, CAST(count(*) AS BIGINT) AS n_requests
      FROM access_log a LEFT JOIN status_codes c ON a.status = c.code GROUP BY 1)
"""


def status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request keyed by its status class (404 gives 4)."""
    df = access_log(spark, data_dir).select("request_id", "status")
    return keyed.key_by(df, F.floor(F.col("status") / 100).cast("int"))


STATUS_CLASS_SQL = "SELECT request_id, status, CAST(floor(status / 100) AS INTEGER) AS key FROM access_log"


def requests_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each distinct requested path (exact strings; null is its own)."""
    return keyed.count_per_element(access_log(spark, data_dir), ["path"])


REQUESTS_PER_PATH_SQL = "SELECT path, CAST(count(*) AS BIGINT) AS n FROM access_log GROUP BY path"


def server_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: requests, total bytes sent, highest and mean latency."""
    return keyed.combine_per_key(
        access_log(spark, data_dir),
        ["host"],
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("bytes_sent").cast("long").alias("total_bytes"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


SERVER_SUMMARY_SQL = """
SELECT host, CAST(count(*) AS BIGINT) AS n_requests, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes,
       max(latency_ms) AS max_latency_ms, avg(latency_ms) AS mean_latency_ms
FROM access_log GROUP BY host
"""


def log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows and total bytes sent, 0 for empty input."""
    return keyed.combine_globally(
        access_log(spark, data_dir),
        {"n_rows": 0, "total_bytes": 0},
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("bytes_sent").cast("long").alias("total_bytes"),
    )


LOG_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS total_bytes
FROM access_log
"""


def requests_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client IP, the ascending list of all its request ids and its length."""
    out = keyed.group_values(access_log(spark, data_dir), ["client_ip"], "request_id", name="request_ids")
    return out.select("client_ip", "request_ids", F.size("request_ids").cast("long").alias("n"))


REQUESTS_BY_CLIENT_SQL = """
SELECT client_ip, list_sort(list(request_id)) AS request_ids, CAST(count(*) AS BIGINT) AS n
FROM access_log GROUP BY client_ip
"""

_CLIENT_ORDER = ["ts", "request_id", "received_at"]


def client_request_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's requests numbered from 1 in time order."""
    df = access_log(spark, data_dir).select("client_ip", "request_id", "ts", "received_at")
    out = ordering.order_within_key(df, ["client_ip"], _CLIENT_ORDER, name="pos")
    return out.select("client_ip", "pos", "request_id", "ts")


CLIENT_REQUEST_SEQUENCE_SQL = """
SELECT client_ip, row_number() OVER (PARTITION BY client_ip ORDER BY ts, request_id, received_at) AS pos,
       request_id, ts
FROM access_log
"""


def requests_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request tagged with how many earlier requests its client made."""
    df = access_log(spark, data_dir).select("client_ip", "request_id", "ts", "received_at")
    out = ordering.order_within_key(df, ["client_ip"], _CLIENT_ORDER, name="n_before", start=0)
    return out.select("client_ip", "request_id", "ts", "n_before")


REQUESTS_BEFORE_SQL = """
SELECT client_ip, request_id, ts,
       row_number() OVER (PARTITION BY client_ip ORDER BY ts, request_id, received_at) - 1 AS n_before
FROM access_log
"""


def hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the one-hour event-time window that holds it."""
    df = access_log(spark, data_dir).select("request_id", "ts")
    return windows.assign_windows(df, "ts", HOUR, keep=["request_id", "ts"])


HOURLY_WINDOWS_SQL = f"SELECT request_id, ts, {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end FROM access_log"


def request_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's route: its path without the query string."""
    return access_log(spark, data_dir).select("request_id", route().alias("route"))


REQUEST_ROUTES_SQL = "SELECT request_id, split_part(path, '?', 1) AS route FROM access_log"


def path_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty '/'-separated segment of each request's route."""
    df = access_log(spark, data_dir).select("request_id", F.regexp_extract_all(route(), F.lit("[^/]+"), F.lit(0)).alias("_s"))
    return df.select("request_id", F.posexplode("_s").alias("_p", "segment")).select(
        "request_id", (F.col("_p") + 1).cast("int").alias("seg_pos"), "segment"
    )


PATH_SEGMENTS_SQL = """
WITH r AS (
  SELECT request_id, list_filter(string_split(split_part(path, '?', 1), '/'), lambda x: x <> '') AS segs
  FROM access_log WHERE path IS NOT NULL
)
SELECT request_id, CAST(i AS INTEGER) AS seg_pos, segs[i] AS segment
FROM (SELECT request_id, segs, unnest(generate_series(1, len(segs))) AS i FROM r)
"""


def latency_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, each request that set a new record latency, in time order."""
    df = access_log(spark, data_dir).select("client_ip", "request_id", "ts", "received_at", "latency_ms")
    kept = record_filter(
        df, "latency_ms", [*_CLIENT_ORDER, "latency_ms"], ["client_ip"], "strictly_increasing"
    )
    return kept.select("client_ip", "request_id", "ts", "latency_ms")


LATENCY_RECORD_HIGHS_SQL = """
SELECT client_ip, request_id, ts, latency_ms FROM (
  SELECT client_ip, request_id, ts, latency_ms,
         max(latency_ms) OVER (PARTITION BY client_ip ORDER BY ts, request_id, received_at, latency_ms
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM access_log WHERE latency_ms IS NOT NULL)
WHERE m IS NULL OR latency_ms > m
"""


def count_and_discard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every access-log row, write nothing, and report how many passed."""
    n = sinks.discard(access_log(spark, data_dir))
    return sinks.lit_row(spark, n_rows=F.lit(n).cast("long"))


COUNT_AND_DISCARD_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM access_log"


def audited_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one audit message per request and return the audit table.

    The rows themselves pass through unchanged to the next step (here
    evaluated and discarded); the audit messages are written as a table.
    """
    path = new_work_dir(spark, "audit")
    passed = sinks.log_tap(access_log(spark, data_dir), "ts", "request_id", path)
    sinks.discard(passed)
    return spark.read.parquet(path)


AUDITED_REQUESTS_SQL = """
SELECT request_id, 'INFO' AS level,
       '<' || strftime(to_timestamp((epoch_us(ts) // 1000000)::DOUBLE) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
       || '.' || lpad(CAST((epoch_us(ts) // 1000) % 1000 AS VARCHAR), 3, '0') || 'Z> ' || CAST(request_id AS VARCHAR) AS message
FROM access_log
"""


def stale_update_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop running per-server totals that arrive after a newer total.

    The update log holds, for every request, the running request count of its
    (server, event-hour) window at that request's position in event order,
    delivered when the request reached the collector.  Late requests deliver
    older totals after newer ones; an update is kept only if its pane index is
    higher than every update of its window delivered before it.
    """
    df = access_log(spark, data_dir).select("host", "request_id", "ts", "received_at")
    df = df.withColumn("_w", windows.window_column("ts", HOUR)).select(
        "host",
        "request_id",
        "ts",
        "received_at",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )
    keys = ["host", "window_start"]
    log = number_rows(df, _CLIENT_ORDER, partition_by=keys, name="pane_index", start=0)
    log = log.withColumn("n_requests", F.col("pane_index") + 1)
    kept = record_filter(
        log, "pane_index", ["received_at", "pane_index"], keys, "strictly_increasing"
    )
    return kept.select(
        "host", "window_start", "window_end", "pane_index", "n_requests", "received_at"
    )


def late_arrivals_per_hour(spark: SparkSession, data_dir: str, delay_minutes: int = 30) -> DataFrame:
    """Per event hour, the share of requests that reached the collector more than ``delay_minutes`` late.

    A stream job with a watermark of that delay would drop about these rows,
    so the figure helps choose the delay.
    """
    df = access_log(spark, data_dir).select("ts", "received_at")
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(delay_minutes * 60_000_000)
    out = windows.windowed_percent_match(df, "ts", HOUR, late, with_count="n_requests")
    return out.select("window_start", "window_end", "n_requests", F.col("percent").alias("percent_late"))


LATE_ARRIVALS_PER_HOUR_SQL = f"""
SELECT {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end, CAST(count(*) AS BIGINT) AS n_requests,
       100.0::DOUBLE * CAST(count_if(epoch_us(received_at) - epoch_us(ts) > 1800000000) AS DOUBLE)
       / CAST(count(*) AS DOUBLE) AS percent_late
FROM access_log GROUP BY 1, 2
"""


def latency_percentiles(spark: SparkSession, data_dir: str, window: str = "15 minutes") -> DataFrame:
    """Exact p50 and p99 latency per server and window (nearest rank), for incident review.

    The p-th percentile of n values is the value at rank ceil(p * n) in
    ascending order.  Ranks come from the range-bucketed numbering and counts
    from a partial aggregate, so no server's latencies are gathered into one
    task, as an exact ``percentile`` aggregate would do.
    """
    df = access_log(spark, data_dir).where(F.col("latency_ms").isNotNull())
    df = df.select(
        "host",
        "latency_ms",
        "request_id",
        "received_at",
        windows.window_column("ts", window).alias("_w"),
    ).select(
        "host",
        "latency_ms",
        "request_id",
        "received_at",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )
    keys = ["host", "window_start"]
    ranked = number_rows(df, ["latency_ms", "request_id", "received_at"], partition_by=keys, name="_rank")
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_requests"))
    joined = ranked.join(counts, keys)

    def at_rank(p: float):
        target = F.ceil(F.lit(p) * F.col("n_requests"))
        return F.max(F.when(F.col("_rank") == target, F.col("latency_ms")))

    return joined.groupBy("window_start", "window_end", "host", "n_requests").agg(
        at_rank(0.5).alias("p50_latency_ms"), at_rank(0.99).alias("p99_latency_ms")
    )


LATENCY_PERCENTILES_SQL = """
WITH r AS (
  SELECT host, latency_ms,
         to_timestamp((epoch_us(ts) // 900000000 * 900)::DOUBLE) AS window_start,
         to_timestamp((epoch_us(ts) // 900000000 * 900 + 900)::DOUBLE) AS window_end,
         row_number() OVER (PARTITION BY host, epoch_us(ts) // 900000000
                            ORDER BY latency_ms, request_id, received_at) AS rk,
         count(*) OVER (PARTITION BY host, epoch_us(ts) // 900000000) AS n
  FROM access_log WHERE latency_ms IS NOT NULL
)
SELECT window_start, window_end, host, CAST(n AS BIGINT) AS n_requests,
       max(CASE WHEN rk = ceil(0.5 * n) THEN latency_ms END) AS p50_latency_ms,
       max(CASE WHEN rk = ceil(0.99 * n) THEN latency_ms END) AS p99_latency_ms
FROM r GROUP BY window_start, window_end, host, n
"""


def error_burst_windows(
    spark: SparkSession, data_dir: str, percent: float = 30.0, window_minutes: int = 5, quiet_windows: int = 6
) -> DataFrame:
    """Per server, the windows whose error rate rises above ``percent`` after ``quiet_windows`` in which it did not.

    Only the first window of a burst appears; windows without requests are quiet.
    """
    rates = windows.windowed_percent_match(
        access_log(spark, data_dir), "ts", f"{window_minutes} minutes", is_error(), keys=["host"], with_count="n_requests"
    )
    high = rates.where(F.col("percent") > percent)
    before = F.lag("window_start").over(Window.partitionBy("host").orderBy("window_start"))
    quiet_since = F.unix_micros("window_start") - F.unix_micros(before)
    first = high.withColumn("_quiet", quiet_since).where(
        F.col("_quiet").isNull() | (F.col("_quiet") > quiet_windows * window_minutes * 60_000_000)
    )
    return first.select("host", "window_start", "window_end", "n_requests", "percent")


ERROR_BURST_WINDOWS_SQL = f"""
WITH r AS (
  SELECT host, epoch_us(ts) // 300000000 AS w, CAST(count(*) AS BIGINT) AS n_requests, {ERROR_PERCENT_SQL} AS percent
  FROM access_log GROUP BY 1, 2
)
SELECT host, to_timestamp((w * 300)::DOUBLE) AS window_start, to_timestamp((w * 300 + 300)::DOUBLE) AS window_end,
       n_requests, percent
FROM r WHERE percent > 30 AND NOT EXISTS (
  SELECT 1 FROM r p WHERE p.host = r.host AND p.percent > 30 AND p.w BETWEEN r.w - 6 AND r.w - 1)
"""


def client_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each client's visits: stretches of requests without a longer gap than ``gap_minutes``.

    Requests of one client within the same slot of that length always share a visit, so
    slots are summed up first and only they are put in order; a busy client costs no more
    than a quiet one.
    """
    gap = gap_minutes * 60_000_000
    log = access_log(spark, data_dir).select("client_ip", "ts", "request_id", "path")
    log = log.withColumn("slot", F.floor(F.unix_micros("ts") / gap))
    landing = F.when(F.col("path").isNotNull(), F.struct("ts", "request_id", "path"))
    slots = log.groupBy("client_ip", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.min(landing).alias("landing")
    )
    order = Window.partitionBy("client_ip").orderBy("slot")
    starts = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap
    slots = slots.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("long"))
    slots = slots.withColumn("visit", F.sum("starts").over(order))
    requests = log.select("client_ip", "slot", "request_id").distinct().join(slots.select("client_ip", "slot", "visit"), ["client_ip", "slot"])
    counts = requests.groupBy("client_ip", "visit").agg(F.count_distinct("request_id").alias("n_requests"))
    visits = slots.groupBy("client_ip", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.min("landing").alias("landing")
    )
    return visits.join(counts, ["client_ip", "visit"]).select(
        "client_ip", "started_at", "ended_at", "n_requests", F.col("landing.path").alias("landing_path")
    )


CLIENT_VISITS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client_ip ORDER BY ts)) <= 1800000000
                 THEN 0 ELSE 1 END AS starts
  FROM access_log
), v AS (
  SELECT *, sum(starts) OVER (PARTITION BY client_ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT client_ip, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests,
       first(path ORDER BY ts, request_id, path) FILTER (WHERE path IS NOT NULL) AS landing_path
FROM v GROUP BY client_ip, visit
"""


def latency_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One small summary of the latencies for each server and UTC day, written as a table."""
    df = access_log(spark, data_dir).where("latency_ms is not null and not isnan(latency_ms) and abs(latency_ms) < double('infinity')")
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    return written(summaries(df.select("host", day.alias("day"), "latency_ms"), ["host", "day"], "latency_ms", Ranks.aggregate()), "latency-summaries")


def percentiles_over_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """Latency percentiles for each server and day over the ``days`` up to it, from the daily summaries alone."""
    covered = daily.select("host", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("day", i))).alias("day"), "summary")
    spans = covered.join(daily.select("host", "day"), ["host", "day"]).groupBy("host", "day").agg(F.collect_list("summary").alias("parts"))

    def read(parts: pa.Array) -> pa.Array:
        spans = [Ranks.of(x) for x in parts.to_pylist()]
        rows = [{"n_latencies": x.count(), "p50": x.quantile(0.5), "p99": x.quantile(0.99)} for x in spans]
        return pa.array(rows, pa.struct([("n_latencies", pa.int64()), ("p50", pa.float64()), ("p99", pa.float64())]))

    found = F.arrow_udf(read, "struct<n_latencies:long,p50:double,p99:double>")("parts")
    return spans.select("host", "day", found.alias("found")).select("host", "day", "found.*")


def weekly_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of each server's latencies over the seven days up to each day."""
    return percentiles_over_days(latency_summaries(spark, data_dir))


def hourly_client_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sketch of fixed size of each hour's clients, written as a table."""
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000).alias("hour")
    hours = access_log(spark, data_dir).groupBy(hour).agg(F.hll_sketch_agg("client_ip", 14).alias("clients"))
    return written(hours, "hourly-clients")


def clients_over_hours(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Distinct clients of every window of ``hours`` hours that ends at a full hour, from the hourly sketches alone."""
    ends = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours)).alias("end")
    windows = sketches.select(ends, "clients").groupBy("end").agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"))
    at = lambda hour: F.timestamp_seconds(hour * 3600)
    return windows.select(at(F.col("end") - hours).alias("window_start"), at(F.col("end")).alias("window_end"), "n_clients")


def daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients active in the last 24 hours, for every full hour (within about 1%)."""
    return clients_over_hours(hourly_client_sketches(spark, data_dir))
