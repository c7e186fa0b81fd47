"""Stream jobs: final results equal the table results across batch splits and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from keelson.operators.numbering import record_filter
from keelson.plans import access_log as A
from keelson.plans import feed as FD
from keelson.plans import metrics as M
from keelson.session import new_work_dir
from keelson.sources import replay
from keelson.live.runner import batch_log_writer, run_available
from tests.helpers import bag


def _run_in_two_parts(spark, table, arrival, build, run):
    """Stage half the slices, run, stage the rest, run again on the same checkpoint."""
    folder = f"{run}/source"
    files = replay.stage_replay(table, arrival, folder, 4, slices=[0, 1])
    build(replay.replay_stream(spark, table.schema, folder, files), f"{run}/checkpoint")
    files = replay.stage_replay(table, arrival, folder, 4, slices=[2, 3])
    build(replay.replay_stream(spark, table.schema, folder, files), f"{run}/checkpoint")


def _one_row_per_batch(spark, folder, seconds):
    for i, s in enumerate(seconds):
        ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
        spark.createDataFrame([(ts,)], "ts timestamp").coalesce(1).write.parquet(f"{folder}/slice-{i:05d}")


def test_end_marker_closes_last_windows(spark, odd):
    from keelson.plans import streams

    got = streams.sliding_feed_text_stats(spark, odd).select("window_start", "n_lines")
    feed = FD.feed_lines(spark, odd)
    want = feed.select(F.window("arrived_at", "10 seconds", "1 second").alias("w")).groupBy("w").count()
    assert got.count() == want.count()
    assert got.agg(F.max("window_start")).first()[0] == want.agg(F.max("w.start")).first()[0]


def test_file_lines_stream_reads_each_file_once_across_restart(spark, odd):
    from keelson.plans import text_files as TF
    from keelson.sources import lines as L

    run = new_work_dir(spark, "test-restart-file-lines")
    files = TF.raw_files(spark, odd).select("file_id", "modified_at", "body")

    def build(stream, checkpoint):
        out = L.split_lines(stream, keep=("file_id", "modified_at"))
        run_available(out, checkpoint, "append", sink_path=f"{run}/sink")

    _run_in_two_parts(spark, files, "modified_at", build, run)
    got = spark.read.parquet(f"{run}/sink").select("file_id", "line_pos", "line")
    want = L.split_lines(files).select("file_id", "line_pos", "line")
    assert bag(got.toPandas()) == bag(want.toPandas())


def test_replay_delivers_batches_in_arrival_order(spark, odd):
    run = new_work_dir(spark, "test-replay-order")
    table = A.access_log(spark, odd)
    folder = f"{run}/source"
    files = replay.stage_replay(table, "received_at", folder, 4)
    stream = replay.replay_stream(spark, table.schema, folder, files)

    def span(batch, batch_id):
        return batch.agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("n")
        )

    run_available(stream, f"{run}/checkpoint", "append", batch_fn=batch_log_writer(f"{run}/spans", span))
    spans = spark.read.parquet(f"{run}/spans").where("n > 0").orderBy("batch_id").collect()
    assert len(spans) >= 3
    assert all(a.last < b.first for a, b in zip(spans, spans[1:]))
    assert sum(s.n for s in spans) == table.count()


def _in_files(spark, data_dir, table, folder, n=12):
    """The table stored as ``n`` files of unequal size, rows dealt at random."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    df.repartition(n, F.floor(F.rand(3) * F.rand(4) * 40)).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_stream_numbering_and_records_follow_arrival_over_many_files(spark, odd):
    from keelson.plans import streams

    folder = new_work_dir(spark, "test-many-files")
    _in_files(spark, odd, "feed_lines", folder)
    _in_files(spark, odd, "host_metrics", folder)
    got = streams.numbered_feed_stream(spark, folder).toPandas().sort_values("n")
    order = ["arrived_at", "conn_id", "seq"]
    want = FD.feed_lines(spark, odd).toPandas().sort_values(order, kind="mergesort")
    assert list(got.n) == list(range(1, len(want) + 1))
    assert list(zip(got.conn_id, got.seq)) == list(zip(want.conn_id, want.seq))
    high = streams.streamed_record_highs(spark, folder)
    table = record_filter(M.host_metrics(spark, odd).select(*M.COLUMNS), "value", ["received_at", "epoch_ms", "value"], M.SERIES)
    assert bag(high.toPandas()) == bag(table.select(*high.columns).toPandas())


RESUMABLE = [
    "running_server_totals",
    "deduplicated_requests",
    "late_requests_per_hour",
    "streamed_hourly_record_highs",
    "running_totals_audit",
]


@pytest.mark.parametrize("job", RESUMABLE)
def test_a_stopped_job_goes_on_through_its_own_function(spark, odd, monkeypatch, job):
    from keelson.plans import streams

    run = new_work_dir(spark, "test-resume")
    real, calls = replay.run_available, []

    def stops_after_two(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        real(*args, **kwargs)

    def result(*args):
        return bag(getattr(streams, job)(spark, odd, *args).drop("n_behind_watermark").toPandas())

    monkeypatch.setattr(replay, "run_available", stops_after_two)
    with pytest.raises(RuntimeError):
        result(run)
    monkeypatch.setattr(replay, "run_available", real)
    want = result()
    assert result(run) == want
    assert result(run) == want


def test_late_requests_and_the_watermark_of_each_batch(spark, odd):
    from keelson.plans import streams

    run = new_work_dir(spark, "test-late-requests")
    got = streams.late_requests_per_hour(spark, odd, run)
    want = A.late_arrivals_per_hour(spark, odd)
    assert bag(got.select("window_start", "window_end", "n_requests", "percent_late").toPandas()) == bag(want.toPandas())

    marks = spark.read.parquet(f"{run}/watermarks").orderBy("batch_id").collect()
    assert marks[0].watermark is None
    newest = None
    for before, mark in zip(marks, marks[1:]):
        newest = max(newest or before.latest, before.latest)
        assert mark.watermark == newest - dt.timedelta(minutes=30)
    log = A.access_log(spark, odd)
    so_far = Window.orderBy("received_at").rangeBetween(Window.unboundedPreceding, 0)
    behind = log.select("ts", F.max("ts").over(so_far).alias("newest")).where("newest - ts > interval 30 minutes")
    assert 0 < got.agg(F.sum("n_behind_watermark")).first()[0] <= behind.count()


def test_a_slice_cut_off_while_written_is_written_again(spark, odd):
    table = A.access_log(spark, odd).select("request_id", "received_at")
    run = new_work_dir(spark, "test-cut-off")
    # Made-up remains of a writer that stopped half-way.
    table.limit(5).write.parquet(f"{run}/source/slices/_slice-00000-cutoff")
    source = replay.Replay(table, "received_at", f"{run}/source")
    source.run(source.stream, f"{run}/checkpoint", sink_path=f"{run}/sink")
    assert spark.read.parquet(f"{run}/sink").count() == table.count()
