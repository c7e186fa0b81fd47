"""Line, word and byte jobs over stored files, checked against plain Python over the same bodies."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.plans import text_files as TF
from keelson.session import new_work_dir
from keelson.sources import sinks

WHITE = " \t\n\x0b\x0c\r"
_RUN = re.compile(r"[^ \t\n\x0b\x0c\r]+")
_INDENTED = re.compile(r"^[ \t\x0b\x0c\r]+[^ \t\n\x0b\x0c\r]")
_WORD = re.compile(r"[a-z0-9_]+")


def split_body(body: bytes) -> list[bytes]:
    parts = body.split(b"\n")
    if parts and parts[-1] == b"":
        parts.pop()
    return parts


def elements(body: bytes) -> list[bytes]:
    """Lines with their terminator, as a word-count tool reads them."""
    return [p + b"\n" for p in body.split(b"\n")[:-1]] + ([body.rsplit(b"\n", 1)[-1]] if not body.endswith(b"\n") and body else [])


def wc_words(element: bytes) -> int:
    text = element.decode("utf-8", "replace")
    return len(_RUN.findall(text)) + (1 if _INDENTED.search(text) else 0)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def bodies(request, spark):
    data_dir = request.getfixturevalue(request.param)
    rows = TF.raw_files(spark, data_dir).select("file_id", "body").collect()
    return data_dir, {r.file_id: bytes(r.body) for r in rows}


def test_read_lines(spark, bodies):
    data_dir, files = bodies
    want = Counter()
    for fid, body in files.items():
        offset = 0
        for pos, line in enumerate(split_body(body)):
            want[(fid, pos, offset, line)] += 1
            offset += len(line) + 1
    got = Counter(
        (r.file_id, r.line_pos, r.byte_offset, bytes(r.line)) for r in TF.file_lines(spark, data_dir).collect()
    )
    assert got == want


def test_lines_rebuild_bodies(spark, bodies):
    data_dir, files = bodies
    per_file: dict[int, list] = {}
    for r in TF.file_lines(spark, data_dir).collect():
        per_file.setdefault(r.file_id, []).append((r.line_pos, bytes(r.line)))
    for fid, body in files.items():
        rebuilt = b"".join(line + b"\n" for _, line in sorted(per_file.get(fid, [])))
        assert rebuilt == (body if body.endswith(b"\n") or not body else body + b"\n")


def test_copied_files_read_back(spark, bodies):
    data_dir, files = bodies
    out = new_work_dir(spark, "test-copy")
    TF.copy_files(spark, data_dir, out)
    back = Counter(bytes(r.line) for r in sinks.read_written_lines(spark, out, binary=True).collect())
    want = Counter(line for body in files.values() for line in split_body(body))
    assert back == want


def test_numbered_lines(spark, bodies):
    data_dir, files = bodies
    ordered = [(fid, pos, line) for fid in sorted(files) for pos, line in enumerate(split_body(files[fid]))]
    got = sorted((r.n, r.file_id, r.line_pos, r.numbered) for r in TF.numbered_lines(spark, data_dir).collect())
    want = [
        (n, fid, pos, f"{n}\t" + line.decode("utf-8", "replace"))
        for n, (fid, pos, line) in enumerate(ordered, start=1)
    ]
    assert got == want


def test_sorted_lines(spark, bodies):
    data_dir, files = bodies
    want = sorted(line for body in files.values() for line in split_body(body))
    got = [bytes(r.line) for r in TF.sorted_lines(spark, data_dir).orderBy("pos").collect()]
    assert got == want
    positions = [r.pos for r in TF.sorted_lines(spark, data_dir).select("pos").collect()]
    assert sorted(positions) == list(range(1, len(want) + 1))


def test_stride_sample(spark, bodies):
    data_dir, files = bodies
    ordered = [(fid, pos, line) for fid in sorted(files) for pos, line in enumerate(split_body(files[fid]))]
    want = [(p, *ordered[p]) for p in range(1, len(ordered), 3)]
    got = sorted((r.pos, r.file_id, r.line_pos, bytes(r.line)) for r in TF.sampled_lines(spark, data_dir).collect())
    assert got == want


def test_text_stats(spark, bodies):
    data_dir, files = bodies
    per_file = {}
    for fid, body in files.items():
        els = elements(body)
        per_file[fid] = (len(els), sum(wc_words(e) for e in els), len(body))
    got = {
        r.file_id: (r.n_lines, r.n_words, r.n_bytes, r.report)
        for r in TF.per_file_text_stats(spark, data_dir).collect()
    }
    assert got == {f: (*v, f"{v[0]} {v[1]} {v[2]}") for f, v in per_file.items()}
    total = TF.total_text_stats(spark, data_dir).first()
    assert tuple(total) == tuple(sum(v[i] for v in per_file.values()) for i in range(3))


def test_word_count(spark, bodies):
    data_dir, files = bodies
    want = Counter()
    for body in files.values():
        want.update(_WORD.findall(body.decode("utf-8", "replace").lower()))
    got = {r.word: r.n for r in TF.file_word_count(spark, data_dir).collect()}
    assert got == dict(want)


def test_decoded_files(spark, bodies):
    data_dir, files = bodies
    got = {r.file_id: r.text for r in TF.decoded_files(spark, data_dir).collect()}
    assert got == {f: b.decode("utf-8", "replace") for f, b in files.items()}


def test_streamed_file_lines_equal_table_lines(spark, bodies):
    from keelson.plans import streams

    data_dir, _ = bodies
    table = TF.file_lines(spark, data_dir).drop("byte_offset")
    stamped = table.join(TF.raw_files(spark, data_dir).select("file_id", F.col("modified_at").alias("arrived_at")), "file_id")
    want = Counter(tuple(r) for r in stamped.select("file_id", "line_pos", "line", "arrived_at").collect())
    got = Counter(tuple(r) for r in streams.streamed_file_lines(spark, data_dir).collect())
    assert got == want


def test_files_read_in_splits_keep_every_line_and_byte(spark, tmp_path):
    # Made-up files: long enough for many splits, with marks, carriage returns, blank lines and a bad byte.
    from keelson.sources import lines as L

    mark = b"\xef\xbb\xbf"
    bodies = {
        "long": mark + b"".join(b"%d \xff %s\r\n" % (i, b"x" * (i % 97)) if i % 5 else b"\n" for i in range(4000)),
        "open": b"a\n\n" + mark + b"b",
        "mark": mark,
        "marked": mark + b"\n" + mark,
        "empty": b"",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = L.read_text_files(spark, str(tmp_path))
        got = sorted((r.path.rsplit("/", 1)[-1], r.line_pos, bytes(r.line)) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for name, body in bodies.items():
        pieces = body.split(b"\n")
        want += [(name, i, line) for i, line in enumerate(pieces if pieces[-1] else pieces[:-1])]
    assert got == sorted(want)
