"""Stream jobs over the arriving access log, line feed, metrics and files.

Each job replays its table as a finite stream in arrival order (see
:mod:`keelson.sources.replay`), runs the stream query with
``trigger(availableNow=True)`` and a checkpoint, and returns its final
result read back from the sink.  Against a live source the same
DataFrames run unchanged with a processing-time trigger.

``run_dir`` lets a caller reuse one folder (slices, checkpoint and sink) to
stop and resume a job; by default every call takes a fresh folder under the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import text as wc
from keelson.operators.keyed import match_counts
from keelson.functions.time import event_time_from_millis, utc_iso_millis
from keelson.plans.access_log import HOUR_END_SQL, HOUR_START_SQL, ERROR_PERCENT_SQL, access_log, is_error
from keelson.plans.feed import FEED_LINE_WORDS_SQL, WORDS_SQL, feed_lines
from keelson.plans.log_files import archive_batches, archived_lines
from keelson.plans.metrics import COLUMNS as METRIC_COLUMNS
from keelson.plans.metrics import SERIES, host_metrics
from keelson.plans.text_files import raw_files
from keelson.session import new_work_dir, written
from keelson.sources import lines as L
from keelson.sources import replay
from keelson.sources.growing import ended_lines
from keelson.live import jobs
from keelson.live.heavy import heavy_batches, heavy_values
from keelson.live.lockouts import lockout_batches, lockouts
from keelson.live.runner import (
    batch_log_writer,
    latest_batch,
    latest_per_key,
    read_batch_log,
)

N_SLICES = 4


def _replayed(
    table: DataFrame, arrival: str, run_dir: str, end_marker: tuple[str, ...] = (), n_slices: int = N_SLICES
) -> replay.Replay:
    """``table`` as it arrives, its slices kept under ``run_dir``."""
    return replay.Replay(table, arrival, f"{run_dir}/source", n_slices, end_marker)


def replayed_access_log(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The access log replayed as a finite stream in arrival order, as delivered."""
    run = run_dir or new_work_dir(spark, "replay")
    source = _replayed(access_log(spark, data_dir), "received_at", run)
    stream = source.stream
    source.run(stream, f"{run}/checkpoint", "append", sink_path=f"{run}/sink")
    return spark.read.schema(stream.schema).parquet(f"{run}/sink")


REPLAYED_ACCESS_LOG_SQL = "SELECT * FROM access_log"


def streamed_file_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines of files as they land, each stamped with its file's arrival time."""
    run = run_dir or new_work_dir(spark, "file-lines")
    files = raw_files(spark, data_dir).select("file_id", "modified_at", "body")
    source = _replayed(files, "modified_at", run)
    stream = source.stream
    lines = L.split_lines(stream, keep=("file_id", "modified_at")).select(
        "file_id", "line_pos", "line", F.col("modified_at").alias("arrived_at")
    )
    source.run(lines, f"{run}/checkpoint", "append", sink_path=f"{run}/sink")
    return spark.read.schema(lines.schema).parquet(f"{run}/sink")


def landed_lines(notices: DataFrame, run_dir: str) -> DataFrame:
    """Lines of growing files, each passed on when the bytes arrive that complete it.

    ``notices`` says what each file gained and when (see :mod:`keelson.sources.growing`), with the
    ``path`` to name it by.  A line's offset is its place in the whole file.
    """
    source = _replayed(notices, "modified_at", run_dir)
    lines = ended_lines(source.stream, keep=("path",)).select("path", "byte_offset", "line", "completed_at")
    source.run(lines, f"{run_dir}/checkpoint", "append", sink_path=f"{run_dir}/sink")
    return notices.sparkSession.read.schema(lines.schema).parquet(f"{run_dir}/sink")


def running_feed_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running count per word of the feed; the final counts after all lines."""
    run = run_dir or new_work_dir(spark, "feed-words")
    source = _replayed(feed_lines(spark, data_dir).select("arrived_at", "line"), "arrived_at", run)
    stream = source.stream
    counts = jobs.running_word_count(stream, "line")
    source.run(counts, f"{run}/checkpoint", "update", batch_fn=batch_log_writer(f"{run}/updates"))
    return latest_per_key(read_batch_log(spark, f"{run}/updates"), ["word"])


RUNNING_FEED_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest({WORDS_SQL}) AS word FROM feed_lines) GROUP BY word
"""


def sliding_feed_text_stats(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines, words and bytes of the feed per 10-second window sliding every second.

    Windows are emitted once, when the watermark passes their end; the
    replay's end marker closes the last ones.
    """
    run = run_dir or new_work_dir(spark, "feed-sliding")
    table = feed_lines(spark, data_dir).select("arrived_at", "line")
    source = _replayed(table, "arrived_at", run, end_marker=("arrived_at",))
    stream = source.stream
    stats = jobs.windowed_text_stats(stream, "arrived_at", "line", "10 seconds", "1 second")
    source.run(stats, f"{run}/checkpoint", "append", sink_path=f"{run}/sink")
    out = spark.read.schema(stats.schema).parquet(f"{run}/sink")
    return wc.format_text_stats(out)


SLIDING_FEED_TEXT_STATS_SQL = f"""
WITH w AS (
  SELECT (epoch_us(arrived_at) // 1000000 - k) AS s, {FEED_LINE_WORDS_SQL} AS words,
         octet_length(encode(line)) + 1 AS nbytes
  FROM feed_lines, (SELECT unnest(range(10)) AS k)
)
SELECT to_timestamp(s::DOUBLE) AS window_start, to_timestamp((s + 10)::DOUBLE) AS window_end,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(words) AS BIGINT) AS n_words,
       CAST(sum(nbytes) AS BIGINT) AS n_bytes,
       CAST(count(*) AS VARCHAR) || ' ' || CAST(sum(words) AS VARCHAR) || ' ' || CAST(sum(nbytes) AS VARCHAR) AS report
FROM w GROUP BY s
"""


def running_feed_text_stats(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running line, word and byte totals of the feed; the totals after all lines."""
    run = run_dir or new_work_dir(spark, "feed-totals")
    source = _replayed(feed_lines(spark, data_dir).select("arrived_at", "line"), "arrived_at", run)
    stream = source.stream
    totals = jobs.running_text_stats(stream, "line")
    source.run(totals, f"{run}/checkpoint", "update", batch_fn=batch_log_writer(f"{run}/updates"))
    return wc.format_text_stats(latest_batch(read_batch_log(spark, f"{run}/updates")))


RUNNING_FEED_TEXT_STATS_SQL = f"""
SELECT n_lines, n_words, n_bytes,
       CAST(n_lines AS VARCHAR) || ' ' || CAST(n_words AS VARCHAR) || ' ' || CAST(n_bytes AS VARCHAR) AS report
FROM (SELECT CAST(count(*) AS BIGINT) AS n_lines, CAST(sum({FEED_LINE_WORDS_SQL}) AS BIGINT) AS n_words,
             CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS n_bytes FROM feed_lines)
"""


def on_time_request_counts(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, delay: str = "30 minutes"
) -> DataFrame:
    """Requests per event-time hour on the arriving log, late rows dropped by a watermark.

    The watermark trails the newest event time seen by ``delay``; a request
    arriving after its hour's window has closed is not counted.  Windows are
    emitted once, when they close.
    """
    run = run_dir or new_work_dir(spark, "late-data")
    table = access_log(spark, data_dir).select("ts", "received_at")
    source = _replayed(table, "received_at", run, end_marker=("ts", "received_at"))
    stream = source.stream
    counts = jobs.watermarked_window_counts(stream, "ts", "1 hour", delay).withColumnRenamed("n", "n_requests")
    source.run(counts, f"{run}/checkpoint", "append", sink_path=f"{run}/sink")
    return spark.read.schema(counts.schema).parquet(f"{run}/sink")


def running_server_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running requests and bytes per server; the totals after all rows."""
    run = run_dir or new_work_dir(spark, "server-totals")
    table = access_log(spark, data_dir).select("host", "bytes_sent", "received_at")
    source = _replayed(table, "received_at", run)
    stream = source.stream
    totals = jobs.running_aggregate(
        stream,
        ["host"],
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("long").alias("total_bytes"),
    )
    source.run(totals, f"{run}/checkpoint", "update", batch_fn=batch_log_writer(f"{run}/updates"))
    return latest_per_key(read_batch_log(spark, f"{run}/updates"), ["host"])


RUNNING_SERVER_TOTALS_SQL = """
SELECT host, CAST(count(*) AS BIGINT) AS n_requests, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS total_bytes
FROM access_log GROUP BY host
"""


def numbered_feed_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Feed lines numbered from 1 in arrival order, the count carried across batches."""
    run = run_dir or new_work_dir(spark, "feed-numbered")
    table = feed_lines(spark, data_dir).select("conn_id", "seq", "arrived_at", "line")
    source = _replayed(table, "arrived_at", run)
    stream = source.stream
    fn = jobs.numbering_batches(["arrived_at", "conn_id", "seq"], f"{run}/numbered", f"{run}/counts")
    source.run(stream, f"{run}/checkpoint", "append", batch_fn=fn)
    out = spark.read.parquet(f"{run}/numbered")
    return out.select(
        "n", "conn_id", "seq", F.concat(F.col("n").cast("string"), F.lit("\t"), F.col("line")).alias("numbered")
    )


NUMBERED_FEED_SQL = """
SELECT n, conn_id, seq, CAST(n AS VARCHAR) || chr(9) || line AS numbered
FROM (SELECT row_number() OVER (ORDER BY arrived_at, conn_id, seq) AS n, conn_id, seq, line FROM feed_lines)
"""


def streamed_record_highs(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Samples that set a new record high of their series, in arrival order.

    Each micro-batch runs the range-bucketed record filter and compares with
    the series' record from earlier batches, kept as a small written table,
    so a hot series is spread over many tasks in every batch.
    """
    run = run_dir or new_work_dir(spark, "metric-records")
    source = _replayed(host_metrics(spark, data_dir).select(*METRIC_COLUMNS), "received_at", run)
    stream = source.stream
    fn = jobs.record_batches(
        SERIES, "value", ["received_at", "epoch_ms", "value"], f"{run}/kept", f"{run}/records"
    )
    source.run(stream, f"{run}/checkpoint", "append", batch_fn=fn)
    return spark.read.parquet(f"{run}/kept").select(*METRIC_COLUMNS)


STREAMED_RECORD_HIGHS_SQL = """
SELECT host, metric, epoch_ms, value, received_at FROM (
  SELECT *, max(value) OVER (PARTITION BY host, metric ORDER BY received_at, epoch_ms, value
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM host_metrics WHERE value IS NOT NULL)
WHERE m IS NULL OR value > m
"""


def running_top_clients(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Leaderboard of the k most active clients, kept up to date per batch; the final board."""
    run = run_dir or new_work_dir(spark, "top-clients")
    source = _replayed(access_log(spark, data_dir).select("client_ip", "received_at"), "received_at", run)
    stream = source.stream
    counts = jobs.running_aggregate(stream, ["client_ip"], F.count(F.lit(1)).alias("n_requests"))
    fn = jobs.leaderboard_batches("client_ip", "n_requests", k, f"{run}/boards")
    source.run(counts, f"{run}/checkpoint", "update", batch_fn=fn)
    board = latest_batch(read_batch_log(spark, f"{run}/boards"))
    return board.select(F.col("rank").cast("int").alias("rank"), "client_ip", "n_requests")


def streamed_hourly_error_rate(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly error rate kept up to date as the log arrives; late rows still count.

    No watermark: an hour's window stays open, so a row arriving days late
    still updates it.  State holds one small row per hour.
    """
    run = run_dir or new_work_dir(spark, "hourly-errors")
    source = _replayed(access_log(spark, data_dir).select("ts", "status", "received_at"), "received_at", run)
    stream = source.stream
    agg = jobs.running_aggregate(stream, [F.window("ts", "1 hour").alias("_w")], *match_counts(is_error()))
    updates = agg.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.col("_total").cast("long").alias("n_requests"),
        (F.lit(100.0) * F.col("_matching").cast("double") / F.col("_total").cast("double")).alias("percent"),
    )
    source.run(updates, f"{run}/checkpoint", "update", batch_fn=batch_log_writer(f"{run}/updates"))
    return latest_per_key(read_batch_log(spark, f"{run}/updates"), ["window_start"]).select(
        "window_start", "window_end", "n_requests", "percent"
    )


STREAMED_HOURLY_ERROR_RATE_SQL = f"""
SELECT {HOUR_START_SQL} AS window_start, {HOUR_END_SQL} AS window_end, CAST(count(*) AS BIGINT) AS n_requests,
       {ERROR_PERCENT_SQL} AS percent
FROM access_log GROUP BY 1, 2
"""


def deduplicated_requests(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """A clean request table kept up to date from the arriving log: one row per request, however often delivered."""
    run = run_dir or new_work_dir(spark, "clean-requests")
    table = access_log(spark, data_dir)
    source = _replayed(table, "received_at", run)
    source.run(source.stream, f"{run}/checkpoint", "append", batch_fn=jobs.delivery_batches("received_at", f"{run}/requests"))
    clean = jobs.merged_deliveries(read_batch_log(spark, f"{run}/requests"), "received_at")
    return clean.select(*table.columns, "n_deliveries")


DEDUPLICATED_REQUESTS_SQL = """
SELECT request_id, client_ip, ts, min(received_at) AS received_at, host, method, path, protocol, status, bytes_sent,
       referrer, user_agent, latency_ms, CAST(count(*) AS BIGINT) AS n_deliveries
FROM access_log
GROUP BY request_id, client_ip, ts, host, method, path, protocol, status, bytes_sent, referrer, user_agent, latency_ms
"""


def late_requests_per_hour(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, delay_minutes: int = 30
) -> DataFrame:
    """Share of late requests per event hour on the arriving log, and how many a watermark would have dropped.

    The watermark that each batch used is kept in the table ``watermarks`` of the run's folder.
    """
    run = run_dir or new_work_dir(spark, "late-requests")
    source = _replayed(access_log(spark, data_dir).select("ts", "received_at"), "received_at", run)
    fn = jobs.late_row_batches(
        "ts", "received_at", "1 hour", delay_minutes, f"{run}/counts", f"{run}/updates", f"{run}/watermarks"
    )
    source.run(source.stream, f"{run}/checkpoint", "append", batch_fn=fn)
    hours = latest_per_key(read_batch_log(spark, f"{run}/updates"), ["window_start"])
    percent = F.lit(100.0) * F.col("n_late") / F.col("n_rows")
    return hours.select(
        "window_start", "window_end", F.col("n_rows").alias("n_requests"), "n_late", percent.alias("percent_late"), "n_behind_watermark"
    )


def streamed_hourly_record_highs(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Samples that set a new high of their series within the current hour, in arrival order.

    A sample that arrives when its hour is over is dropped, and the highs of past hours are forgotten.
    """
    run = run_dir or new_work_dir(spark, "hourly-records")
    source = _replayed(host_metrics(spark, data_dir).select(*METRIC_COLUMNS), "received_at", run)
    hour = F.window(event_time_from_millis("epoch_ms"), "1 hour")
    stream = source.stream.withColumn("_w", hour).select(
        *METRIC_COLUMNS, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )
    fn = jobs.record_batches(
        [*SERIES, "window_start", "window_end"],
        "value",
        ["received_at", "epoch_ms", "value"],
        f"{run}/kept",
        f"{run}/records",
        closes="window_end",
        arrival="received_at",
    )
    source.run(stream, f"{run}/checkpoint", "append", batch_fn=fn)
    return spark.read.parquet(f"{run}/kept").select("host", "metric", "window_start", "epoch_ms", "value", "received_at")


STREAMED_HOURLY_RECORD_HIGHS_SQL = """
WITH w AS (
  SELECT *, epoch_ms // 3600000 AS h FROM host_metrics
  WHERE value IS NOT NULL AND epoch_us(received_at) < (epoch_ms // 3600000 + 1) * 3600000000
)
SELECT host, metric, to_timestamp((h * 3600)::DOUBLE) AS window_start, epoch_ms, value, received_at FROM (
  SELECT *, max(value) OVER (PARTITION BY host, metric, h ORDER BY received_at, epoch_ms, value
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM w)
WHERE m IS NULL OR value > m
"""


def running_totals_audit(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Audit trail of the running requests per server: each total sent out at the end of a day, and which one it was."""
    run = run_dir or new_work_dir(spark, "totals-audit")
    source = _replayed(access_log(spark, data_dir).select("host", "received_at"), "received_at", run, end_marker=("received_at",))
    days = jobs.watermarked_window_counts(source.stream, "received_at", "1 day", "0 seconds", keys=["host"])
    fn = jobs.firing_batches("host", "window_end", "n", f"{run}/days", f"{run}/totals", "n_requests")
    source.run(days, f"{run}/checkpoint", "append", batch_fn=fn)
    sent = read_batch_log(spark, f"{run}/totals").withColumnRenamed("window_end", "fired_at")
    message = F.format_string("<%sZ> %s %d [pane: %d]", utc_iso_millis("fired_at"), "host", "n_requests", "pane_index")
    audit = sent.select("host", "pane_index", "fired_at", "n_requests", F.lit("INFO").alias("level"), message.alias("message"))
    return written(audit, "audit")


RUNNING_TOTALS_AUDIT_SQL = """
WITH d AS (
  SELECT host, epoch_us(received_at) // 86400000000 + 1 AS day, count(*) AS n FROM access_log GROUP BY 1, 2
), t AS (
  SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY day) - 1 AS BIGINT) AS pane_index,
         to_timestamp((day * 86400)::DOUBLE) AS fired_at, CAST(sum(n) OVER (PARTITION BY host ORDER BY day) AS BIGINT) AS n_requests
  FROM d
)
SELECT *, 'INFO' AS level, '<' || strftime(fired_at, '%Y-%m-%dT%H:%M:%S.000') || 'Z> ' || host || ' ' || n_requests
       || ' [pane: ' || pane_index || ']' AS message
FROM t
"""


def client_lockouts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every lock of a client that kept failing, and how many of its requests the lock blocked.

    Failures (status 400 to 499) of five different requests within an hour lock a client until
    it has not failed for half an hour; each further lock takes twice as long.
    """
    run = run_dir or new_work_dir(spark, "lockouts")
    table = access_log(spark, data_dir).select("client_ip", "request_id", "status", "received_at")
    source = _replayed(table, "received_at", run)
    source.run(source.stream, f"{run}/checkpoint", "append", batch_fn=lockout_batches(run))
    return lockouts(read_batch_log(spark, f"{run}/locks")).select("client_ip", "lock_no", "locked_at", "released_at", "n_blocked")


def running_heavy_paths(spark: SparkSession, data_dir: str, run_dir: str | None = None, k: int = 1000) -> DataFrame:
    """The most requested paths of the arriving log, with how far each number may be too high.

    Every path with more than one in ``k`` of the requests is listed, and no number is further
    off than that, whatever the number of paths.
    """
    run = run_dir or new_work_dir(spark, "heavy-paths")
    source = _replayed(access_log(spark, data_dir).select("path", "received_at"), "received_at", run)
    source.run(source.stream, f"{run}/checkpoint", "append", batch_fn=heavy_batches("path", k, f"{run}/counters"))
    return heavy_values(latest_batch(read_batch_log(spark, f"{run}/counters")), "path", "n_requests")


def archived_log_files(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines of the web-server log files, apart by host and day, that the arriving access log is archived in."""
    run = run_dir or new_work_dir(spark, "log-archive")
    source = _replayed(access_log(spark, data_dir), "received_at", run)
    source.run(source.stream, f"{run}/checkpoint", "append", batch_fn=archive_batches(f"{run}/logs"))
    return archived_lines(spark, f"{run}/logs")


ARCHIVED_LOG_FILES_SQL = r"""
WITH e AS (
  SELECT host, ts, status, bytes_sent, list_transform([client_ip, method, path, protocol, referrer, user_agent], lambda s:
    coalesce(array_to_string(list_transform(string_split(s, ''), lambda c:
      CASE WHEN c <> '' AND (c IN ('"', '\') OR unicode(c) < 32 OR unicode(c) = 127) THEN '\x' || printf('%02x', unicode(c)) ELSE c END), ''), '-')) AS f
  FROM access_log
)
SELECT host, CAST(ts AS DATE) AS day,
       f[1] || ' - - [' || strftime(ts, '%d/%b/%Y:%H:%M:%S') || ' +0000] "' || f[2] || ' ' || f[3] || ' ' || f[4] || '" '
       || coalesce(CAST(status AS VARCHAR), '-') || ' ' || coalesce(CAST(bytes_sent AS VARCHAR), '-') || ' "' || f[5] || '" "' || f[6] || '"' AS line
FROM e
"""
