"""Generated inputs: operators agree with plain Python loops."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.functions.text import line_word_count
from keelson.operators.numbering import desc, number_rows, record_filter

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.integers(-5, 5).map(float), st.just(float("nan")))


def spark_greater(a: float, b: float) -> bool:
    """Spark's order on doubles: NaN above every number and equal to itself."""
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and not math.isnan(b)
    return a > b


def loop_records(series, increasing, strict):
    kept, best = [], None
    for i, v in enumerate(series):
        if best is None:
            kept.append(i)
            best = v
            continue
        above, below = spark_greater(v, best), spark_greater(best, v)
        tie = not above and not below
        if increasing:
            ok = above or (tie and not strict)
            best = v if above else best
        else:
            ok = below or (tie and not strict)
            best = v if below else best
        if ok:
            kept.append(i)
    return kept


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 2), values), min_size=1, max_size=60),
    mode=st.sampled_from(["strictly_increasing", "weakly_increasing", "strictly_decreasing", "weakly_decreasing"]),
    buckets=st.integers(1, 6),
)
def test_record_filter_matches_loop(spark, rows, mode, buckets):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k int, p long, v double")
    got = {r.p for r in record_filter(df, "v", ["p"], ["k"], mode, n_buckets=buckets).collect()}
    want = set()
    for key in {k for k, _ in rows}:
        idx = [i for i, (k, _) in enumerate(rows) if k == key]
        kept = loop_records([rows[i][1] for i in idx], mode.endswith("increasing"), mode.startswith("strictly"))
        want |= {idx[j] for j in kept}
    assert got == want


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-3, 3))), max_size=50),
    buckets=st.integers(1, 5),
)
def test_number_rows_matches_sorted_positions(spark, rows, buckets):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v int, id long")
    got = {r.id: r.n for r in number_rows(df, [desc("v"), "id"], partition_by=["g"], n_buckets=buckets).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        members = [(v, i) for i, (gg, v) in enumerate(rows) if gg == g]
        members.sort(key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
        want.update({i: n for n, (_, i) in enumerate(members, start=1)})
    assert got == want


_RUN = re.compile(r"[^ \t\n\x0b\x0c\r]+")
_INDENTED = re.compile(r"^[ \t\x0b\x0c\r]+[^ \t\n\x0b\x0c\r]")


@SETTINGS
@given(lines=st.lists(st.text(alphabet=" \t\x0b\x0c\rabéあ ", max_size=12), min_size=1, max_size=20))
def test_wc_words_match_split_rule(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "l string")
    got = [r[0] for r in df.select(line_word_count("l")).collect()]
    want = [len(_RUN.findall(s)) + (1 if _INDENTED.search(s) else 0) for s in lines]
    assert got == want


bodies = st.lists(
    st.binary(max_size=40) | st.sampled_from([b"\n", b"\r\n", b" \t", b"\xff\xfe", b"\xc3\xa9"]),
    max_size=8,
).map(b"".join)


@SETTINGS
@given(files=st.lists(bodies, min_size=1, max_size=6))
def test_split_lines_and_file_stats_match_python(spark, files):
    from keelson.operators import text as wc
    from keelson.sources import lines as L

    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(files)], "file_id long, body binary")
    got = sorted((r.file_id, r.line_pos, r.byte_offset, bytes(r.line)) for r in L.split_lines(df, with_offsets=True).collect())
    want = []
    for i, body in enumerate(files):
        parts = body.split(b"\n")
        if parts[-1] == b"":
            parts.pop()
        offset = 0
        for pos, line in enumerate(parts):
            want.append((i, pos, offset, line))
            offset += len(line) + 1
    assert got == sorted(want)
    stats = {r.file_id: (r.n_lines, r.n_words, r.n_bytes) for r in wc.file_text_stats(df, keep=["file_id"]).collect()}
    for i, body in enumerate(files):
        pieces = body.split(b"\n")
        elements = [p + b"\n" for p in pieces[:-1]] + ([pieces[-1]] if pieces[-1] else [])
        words = 0
        for e in elements:
            text = e.decode("utf-8", "replace")
            words += len(_RUN.findall(text)) + (1 if _INDENTED.search(text) else 0)
        assert stats[i] == (len(elements), words, len(body))


@SETTINGS
@given(micros=st.lists(st.integers(-2_000_000_000_000_000, 4_000_000_000_000_000), min_size=1, max_size=20))
def test_utc_format_matches_python(spark, micros):
    import datetime as dt

    from pyspark.sql import functions as F

    from keelson.functions.time import utc_iso_millis

    df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("ts"), "m")
    got = {r.m: r.s for r in df.select("m", utc_iso_millis("ts").alias("s")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for m in micros:
        t = epoch + dt.timedelta(microseconds=m)
        assert got[m] == t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
