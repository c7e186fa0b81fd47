"""Operators on small hand-built rows, including the awkward ones (nulls, ties, NaN, bad bytes)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.functions.text import line_word_count, utf8_text, word_tokens
from keelson.functions.time import utc_iso_millis
from keelson.operators import keyed, ordering, windows
from keelson.operators import text as wc
from keelson.operators.numbering import asc, desc, number_rows, record_filter
from keelson.sources import lines as L
from keelson.sources import sinks

UTC = dt.timezone.utc


def ms(n: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=n)


def collected(n: int) -> dt.datetime:
    """How Spark hands back the instant ``n`` ms after the epoch: naive local time."""
    return ms(n).astimezone().replace(tzinfo=None)


def test_split_lines_only_at_newline_bytes(spark):
    files = spark.createDataFrame([(1, bytearray(b"a\r\nb\rc\n\n\xffd")), (2, bytearray(b""))], "file_id long, body binary")
    got = [(r.line_pos, r.byte_offset, bytes(r.line)) for r in L.split_lines(files, with_offsets=True).orderBy("line_pos").collect()]
    assert got == [(0, 0, b"a\r"), (1, 3, b"b\rc"), (2, 7, b""), (3, 8, b"\xffd")]


def test_stride_sample_positions(spark):
    df = spark.range(10).select(F.col("id").alias("p"))
    got = [r.p for r in L.stride_sample(df, ["p"], start=1, skip=3).orderBy("p").collect()]
    assert got == [1, 4, 7]


def test_decode_replaces_malformed_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"A\xff"),), (bytearray(b"\xef\xbb\xbfx\r\n"),), (bytearray(b""),)], "b binary")
    assert [r.t for r in df.select(utf8_text("b").alias("t")).collect()] == ["A�", "﻿x\r\n", ""]


@pytest.mark.parametrize(
    "line,words", [(" a", 2), ("", 0), ("a  b ", 2), ("a", 1), ("  ", 0), ("\tx\r", 2), ("x\x0by", 2)]
)
def test_wc_word_rule(spark, line, words):
    assert spark.createDataFrame([(line,)], "l string").select(line_word_count("l")).first()[0] == words


def test_word_tokens_ascii_runs_after_lowercasing(spark):
    df = spark.createDataFrame([("Été_1 naïve",), ("To be, or NOT to be",)], "l string")
    got = [r.t for r in df.select(word_tokens("l").alias("t")).collect()]
    assert got == [["t", "_1", "na", "ve"], ["to", "be", "or", "not", "to", "be"]]


def test_word_count_of_soliloquy(spark):
    text = [
        ("To be, or not to be,--that is the question:--",),
        ("Whether 'tis nobler in the mind to suffer",),
        ("The slings and arrows of outrageous fortune",),
        ("Or to take arms against a sea of troubles,",),
    ]
    counts = {r.word: r.n for r in wc.word_count(spark.createDataFrame(text, "line string"), "line").collect()}
    assert sum(counts.values()) == 34 and len(counts) == 26
    assert counts["to"] == 4 and counts["the"] == 3
    assert counts["be"] == counts["or"] == counts["of"] == 2


def test_text_stats_merge_by_addition(spark):
    parts = spark.createDataFrame([(1, 2, 3), (4, 5, 6)], "n_lines long, n_words long, n_bytes long")
    assert tuple(wc.sum_text_stats(parts).first()) == (5, 7, 9)
    report = wc.format_text_stats(wc.sum_text_stats(parts)).first().report
    assert report == "5 7 9"


def test_file_text_stats_counts_unterminated_last_line(spark):
    files = spark.createDataFrame(
        [(1, bytearray(b" a\n\na  b \nlast")), (2, bytearray(b"")), (3, bytearray(b"\xff\n"))], "id long, body binary"
    )
    got = {r.id: (r.n_lines, r.n_words, r.n_bytes) for r in wc.file_text_stats(files, keep=["id"]).collect()}
    assert got == {1: (4, 5, 14), 2: (0, 0, 0), 3: (1, 1, 2)}


def test_percent_match(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 5, 7]], "value int")
    assert keyed.percent_match(df, F.col("value") % 2 == 1).first().percent == 80.0
    empty = spark.createDataFrame([], "value int")
    assert keyed.percent_match(empty, F.col("value") % 2 == 1).count() == 0
    third = spark.createDataFrame([(1,), (0,), (0,)], "v int")
    assert keyed.percent_match(third, F.col("v") == 1).first().percent == 33.333333333333336


def test_percent_match_null_is_a_non_match(spark):
    df = spark.createDataFrame([(True,), (None,)], "p boolean")
    assert keyed.percent_match(df, F.col("p")).first().percent == 50.0


def test_percent_match_per_key(spark):
    rows = [("a", v) for v in [1, 2, 3, 5, 7]] + [("b", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "key string, value int")
    got = {r.key: r.percent for r in keyed.percent_match(df, F.col("value") % 2 == 1, keys=["key"]).collect()}
    assert got == {"a": 80.0, "b": 50.0}


def test_flatten_kv_and_map(spark):
    df = spark.createDataFrame(
        [(31337, []), (31337, [1234]), (31337, [1234, 2345, 3456]), (7, None), (8, [None, 5])],
        "key long, values array<long>",
    )
    flat = keyed.flatten_kv(df, ["key"], "values")
    assert flat.count() == 6
    assert flat.where(F.col("item").isNull()).count() == 1
    mapped = keyed.flatten_kv_map(df.where("size(values) = 3"), ["key"], "values", lambda k, v: k + v)
    assert sorted(r.mapped for r in mapped.collect()) == [32571, 33682, 34793]


def test_group_values_sorted_per_key(spark):
    df = spark.createDataFrame([(0, v) for v in random.Random(3).sample(range(10), 10)], "k int, v long")
    out = keyed.group_values(df, ["k"], "v", n_buckets=4).first()
    assert out["values"] == list(range(10))


def test_group_values_keeps_repeats(spark):
    df = spark.createDataFrame([("x", 5), ("x", 5), ("y", 1), ("x", 2)], "k string, v long")
    got = {r.k: r["values"] for r in keyed.group_values(df, ["k"], "v", n_buckets=3).collect()}
    assert got == {"x": [2, 5, 5], "y": [1]}


SEQ = [5, 1, 3, 5, 1, 7, 0]


@pytest.mark.parametrize(
    "mode,kept",
    [
        ("strictly_increasing", [5, 7]),
        ("strictly_decreasing", [5, 1, 0]),
        ("weakly_increasing", [5, 5, 7]),
        ("weakly_decreasing", [5, 1, 1, 0]),
    ],
)
def test_record_filters(spark, mode, kept):
    df = spark.createDataFrame(list(enumerate(SEQ)), "p long, v long")
    got = [r.v for r in record_filter(df, "v", ["p"], [], mode, n_buckets=3).orderBy("p").collect()]
    assert got == kept


def test_record_filter_by_part_of_value(spark):
    rows = [(0, 1, ["a", "b", "c"]), (1, 1, ["x", "y", "z"]), (2, 1, ["c", "c", "c"]), (3, 1, ["z", "z", "z"])]
    df = spark.createDataFrame(rows, "pos long, key int, value array<string>").withColumn("by", F.col("value")[1])
    kept = record_filter(df, "by", ["pos"], ["key"], "weakly_increasing")
    assert [r.value[0] for r in kept.orderBy("pos").collect()] == ["a", "x", "z"]


def test_record_filter_nan_is_largest(spark):
    vals = [1.0, float("nan"), 5.0, float("nan"), 9.0]
    df = spark.createDataFrame(list(enumerate(vals)), "p long, v double")
    inc = [r.p for r in record_filter(df, "v", ["p"], [], "strictly_increasing").orderBy("p").collect()]
    weak = [r.p for r in record_filter(df, "v", ["p"], [], "weakly_increasing").orderBy("p").collect()]
    dec = [r.p for r in record_filter(df, "v", ["p"], [], "strictly_decreasing").orderBy("p").collect()]
    assert inc == [0, 1] and weak == [0, 1, 3] and dec == [0]


def _python_records(values, increasing, strict):
    out, best = [], None
    for i, v in enumerate(values):
        if best is None:
            out.append(i)
            best = v
            continue
        beats = (v > best if strict else v >= best) if increasing else (v < best if strict else v <= best)
        if beats:
            out.append(i)
        best = max(best, v) if increasing else min(best, v)
    return out


@pytest.mark.parametrize("mode", ["strictly_increasing", "weakly_increasing", "strictly_decreasing", "weakly_decreasing"])
def test_record_filter_matches_a_loop_with_a_hot_key(spark, mode):
    rng = random.Random(42)
    rows = [(k, p, rng.randrange(10)) for k in range(10) for p in range(100)]
    rows += [(99, p, rng.randrange(50)) for p in range(3000)]
    df = spark.createDataFrame(rows, "k int, p long, v long")
    got = {(r.k, r.p) for r in record_filter(df, "v", ["p"], ["k"], mode, n_buckets=16).collect()}
    increasing, strict = mode.endswith("increasing"), mode.startswith("strictly")
    want = set()
    for k in {r[0] for r in rows}:
        series = [r for r in rows if r[0] == k]
        want |= {(k, series[i][1]) for i in _python_records([r[2] for r in series], increasing, strict)}
    assert got == want


def test_number_rows_is_gap_free_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), rng.randrange(1000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, x long, id long")
    out = number_rows(df, ["x", "id"], name="n", n_buckets=8).orderBy("n").collect()
    assert [r.n for r in out] == list(range(1, 2001))
    assert [(r.x, r.id) for r in out] == sorted((r[1], r[2]) for r in rows)
    per = number_rows(df, [desc("x"), "id"], partition_by=["g"], name="n", n_buckets=8)
    w = Window.partitionBy("g").orderBy(F.col("x").desc(), "id")
    check = per.withColumn("want", F.row_number().over(w))
    assert check.where("n != want").count() == 0


def test_number_rows_does_not_depend_on_partitioning(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("x"))
    a = {r.x: r.n for r in number_rows(df.repartition(1), ["x"]).collect()}
    b = {r.x: r.n for r in number_rows(df.repartition(13), ["x"], n_buckets=5).collect()}
    assert a == b == {x: x + 1 for x in range(500)}


def test_number_rows_of_empty_input(spark):
    assert number_rows(spark.createDataFrame([], "x long"), ["x"]).count() == 0


def test_number_rows_nulls_last_descending(spark):
    df = spark.createDataFrame([(3,), (None,), (10,), (-1,), (None,)], "s int")
    got = [r.s for r in number_rows(df, [desc("s")], n_buckets=3).orderBy("n").collect()]
    assert got == [10, 3, -1, None, None]


def test_sorted_lines_binary_order(spark):
    df = spark.createDataFrame([(bytearray(b"C"),), (bytearray(b"a"),), (bytearray(b"B"),), (bytearray(b"a\r"),), (bytearray(b""),)], "line binary")
    got = [bytes(r.line) for r in ordering.sort_with_positions(df, ["line"]).orderBy("pos").collect()]
    assert got == [b"", b"B", b"C", b"a", b"a\r"]


def test_order_by_key_value_and_expression(spark):
    kv = spark.createDataFrame([("c", 2), ("b", 1), ("a", 3)], "key string, value int")
    assert [r.value for r in ordering.sort_with_positions(kv, ["key"]).orderBy("pos").collect()] == [3, 1, 2]
    kv2 = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "key string, value int")
    assert [r.value for r in ordering.sort_with_positions(kv2, [desc("value")]).orderBy("pos").collect()] == [3, 2, 1]
    txt = spark.createDataFrame([("1",), ("0",)], "text string").withColumn("num", F.col("text").cast("int"))
    assert ordering.sort_with_positions(txt, ["num"]).orderBy("pos").first().text == "0"


def test_top_k_largest_and_smallest(spark):
    rows = [("a",)] * 3 + [("b",)] * 3 + [("c",)]
    df = spark.createDataFrame(rows, "key string")
    big = ordering.top_k_by_aggregate(df, ["key"], F.count(F.lit(1)), 2)
    small = ordering.top_k_by_aggregate(df, ["key"], F.count(F.lit(1)), 2, largest=False)
    assert [r.key for r in big.orderBy("rank").collect()] == ["a", "b"]
    assert [r.key for r in small.orderBy("rank").collect()] == ["c", "a"]


def test_top_k_of_empty_input_as_one_empty_list(spark):
    empty = spark.createDataFrame([], "key string, value int")
    ranked = ordering.top_k_by_aggregate(empty, ["key"], F.count(F.lit(1)), 1)
    assert ranked.count() == 0
    lists = ordering.top_k_as_list(ranked).collect()
    assert len(lists) == 1 and lists[0].top == []


def test_tumbling_windows_count(spark):
    df = spark.createDataFrame([(1, ms(1)), (1, ms(2)), (1, ms(10)), (1, ms(25))], "value int, ts timestamp")
    counts = df.groupBy(windows.window_column("ts", "10 milliseconds")).count()
    assert sorted(r["count"] for r in counts.collect()) == [1, 1, 2]


def test_windowed_percent_match(spark):
    rows = [(500, 100), (200, 101), (200, 102), (200, 110), (200, 111), (200, 112), (500, 120), (500, 121), (500, 122)]
    df = spark.createDataFrame([(s, ms(t)) for s, t in rows], "status int, ts timestamp")
    out = windows.windowed_percent_match(df, "ts", "10 milliseconds", F.col("status") == 500)
    assert [r.percent for r in out.orderBy("window_start").collect()] == [33.333333333333336, 0.0, 100.0]


def test_sliding_windows_reified(spark):
    df = spark.createDataFrame([(f"v{i}", ms(123)) for i in range(20)], "value string, ts timestamp")
    out = windows.reify_window(df, "ts", "10 milliseconds", "5 milliseconds", keep=["value"])
    assert out.count() == 40
    starts = {(r.window_start, r.window_end) for r in out.collect()}
    assert starts == {(collected(115), collected(125)), (collected(120), collected(130))}
    assert out.where(F.col("pane_index").isNotNull()).count() == 0


def test_global_window_has_null_bounds(spark):
    df = spark.createDataFrame([("dei", ms(123))], "value string, ts timestamp")
    r = windows.reify_window(df, "ts", keep=["value"]).first()
    assert (r.ts, r.window_start, r.window_end, r.pane_index) == (collected(123), None, None, None)


def test_distinct_per_window(spark):
    t = 1492400000
    df = spark.createDataFrame([("a", ms(t)), ("a", ms(t + 1)), ("a", ms(t + 300))], "value string, ts timestamp")
    assert windows.distinct_per_window(df, "ts", "4 minutes", ["value"]).count() == 1


def test_audit_message_format(spark):
    df = spark.createDataFrame(
        [(123, dt.datetime(1970, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)), (234, ms(234))], "value long, ts timestamp"
    )
    got = sorted(r.message for r in sinks.audit_messages(df, "ts", "value").collect())
    assert got == ["<1970-01-01T00:00:00.123Z> 123", "<1970-01-01T00:00:00.234Z> 234"]


def test_utc_format_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 9, 23, 59, 59, 999999, tzinfo=UTC),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(utc_iso_millis("ts")).first()[0] == "2026-05-09T23:59:59.999"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stringify_and_key_by_self(spark):
    df = spark.createDataFrame([(n,) for n in range(10)] + [(None,)], "n long")
    assert [r.s for r in df.select(F.coalesce(F.col("n").cast("string"), F.lit("null")).alias("s")).collect()] == [
        *[str(n) for n in range(10)],
        "null",
    ]
    kv = keyed.key_by_self(spark.createDataFrame([(1,), (2,), (3,)], "value int"), "value")
    assert dict(kv.dtypes) == {"key": "int", "value": "int"}


def test_chain_runs_steps_in_order(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "value int")
    step = keyed.chain(lambda d: d.withColumn("value", F.col("value") * 1), lambda d: d.agg(F.sum("value").alias("s")))
    assert df.transform(step).first().s == 6


def test_mean_and_variance_are_split_invariant(spark):
    rows = [("s", float(v)) for v in [1, 2, 3, 4, 10]] + [("t", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    a = {r.k: tuple(r)[1:] for r in df.groupBy("k").agg(*keyed.mean_and_variance("v")).collect()}
    b = {r.k: tuple(r)[1:] for r in df.repartition(5).groupBy("k").agg(*keyed.mean_and_variance("v")).collect()}
    assert a == b
    assert a["s"][0] == 5 and a["s"][1] == 4.0 and abs(a["s"][2] - 10.0) < 1e-12
    assert a["t"] == (0, None, None)


def test_write_lines_round_trip(spark, tmp_path):
    # Made-up lines with carriage returns, tabs, blanks and repeats.
    lines = ["a\r", "", "  ", "\tx", "a\r", "ünï"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    out = str(tmp_path / "lines")
    sinks.write_lines(df, "line", out)
    back = sorted(r.line for r in sinks.read_written_lines(spark, out).collect())
    assert back == sorted(lines)


def test_discard_counts_rows(spark):
    assert sinks.discard(spark.range(1234)) == 1234


def test_keys_values_sides(spark):
    df = spark.createDataFrame([("10.0.0.1", 1), ("10.0.0.1", 2)], "c string, s long")
    keys = keyed.keys_values(df, "c", "s", "key").collect()
    vals = keyed.keys_values(df, "c", "s", "value").collect()
    assert [tuple(r) for r in keys] == [("10.0.0.1", None)] * 2
    assert sorted(tuple(r) for r in vals) == [(None, 1), (None, 2)]


def test_asc_nulls_order_helpers():
    assert asc("x").nulls_last is False and desc("x").nulls_last is True


def test_combine_globally_defaults(spark):
    empty = spark.createDataFrame([], "x long")
    with_defaults = keyed.combine_globally(empty, {"s": 0}, F.sum("x").alias("s"))
    assert [tuple(r) for r in with_defaults.collect()] == [(0,)]
    assert keyed.combine_globally(empty, {}, F.sum("x").alias("s"), without_defaults=True).count() == 0
    some = spark.createDataFrame([(2,), (3,)], "x long")
    assert keyed.combine_globally(some, {}, F.sum("x").alias("s"), without_defaults=True).first().s == 5


def test_pane_index_from_update_log(spark):
    from keelson.live.runner import with_pane_index

    log = spark.createDataFrame([("a", 0, 1), ("a", 2, 5), ("b", 2, 1), ("a", 1, 3)], "k string, batch_id long, n long")
    got = {(r.k, r.batch_id): r.pane_index for r in with_pane_index(log, ["k"]).collect()}
    assert got == {("a", 0): 0, ("a", 1): 1, ("a", 2): 2, ("b", 2): 0}


def test_decode_and_encode_other_charsets(spark):
    from keelson.functions.text import decode_text, encode_text

    df = spark.createDataFrame([("héllo",)], "t string")
    row = df.select(
        encode_text("t", "UTF-16LE").alias("u16"), encode_text("t", "ISO-8859-1").alias("latin"), encode_text("t").alias("u8")
    ).first()
    assert bytes(row.u16) == "héllo".encode("utf-16-le")
    assert bytes(row.latin) == "héllo".encode("latin-1")
    back = spark.createDataFrame([(row.u16, row.latin, bytearray(b"A\xff"))], "a binary, b binary, c binary").select(
        decode_text("a", "UTF-16LE").alias("a"), decode_text("b", "ISO-8859-1").alias("b"), decode_text("c").alias("c")
    ).first()
    assert (back.a, back.b, back.c) == ("héllo", "héllo", "A�")


def test_read_text_files_from_disk(spark, tmp_path):
    # Made-up files: CRLF, a blank line, no final newline, a bad byte, and an empty file.
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo")
    (tmp_path / "b.txt").write_bytes(b"\xffthree\n")
    (tmp_path / "c.txt").write_bytes(b"")
    got = sorted(
        (r.path.rsplit("/", 1)[-1], r.line_pos, bytes(r.line)) for r in L.read_text_files(spark, str(tmp_path)).collect()
    )
    assert got == [("a.txt", 0, b"one\r"), ("a.txt", 1, b""), ("a.txt", 2, b"two"), ("b.txt", 0, b"\xffthree")]


def test_error_bursts_start_after_quiet_windows(spark, tmp_path):
    from keelson.plans import access_log as A

    start = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    # Window numbers with an error: a burst of two, one after six quiet windows more, one too early, and another server.
    rows = [("a", w, 500) for w in (0, 1, 8, 14)] + [("b", 1, 404), ("b", 3, 200)]
    log = [(host, start + dt.timedelta(minutes=5 * w), status) for host, w, status in rows]
    spark.createDataFrame(log, "host string, ts timestamp, status int").write.parquet(f"{tmp_path}/access_log.parquet")
    got = {(r.host, r.window_start.timestamp()) for r in A.error_burst_windows(spark, str(tmp_path)).collect()}
    assert got == {(h, (start + dt.timedelta(minutes=5 * w)).timestamp()) for h, w in (("a", 0), ("a", 8), ("b", 1))}
