"""Lines of files that grow between batches, against one split of the finished files."""

from __future__ import annotations

import io
import random

import pyarrow as pa
import pytest

from keelson.live.runner import run_available
from keelson.session import new_work_dir
from keelson.sources.growing import ended_lines, lines_ended_in, notice_stream, watch


def split(data: bytes) -> dict[int, bytes]:
    """Offset and bytes of each line."""
    lines, at = {}, 0
    for line in io.BytesIO(data):
        lines[at] = line.removesuffix(b"\n")
        at += len(line)
    return lines


def test_ranges_of_any_size_give_each_line_once():
    rng = random.Random(3)
    for size in [0, 1, 2, 9, 60, 9000]:
        data = bytes(rng.choice(b"\n\r\xffab") for _ in range(size)) + b"x" * rng.choice([0, 9000])
        file = pa.BufferReader(data)
        for step in [1, 7, 5000, 10**6] if size < 100 else [997, 10**6]:
            found = {}
            for start in range(0, max(1, len(data)), step):
                end = min(start + step, len(data))
                offsets, lines = lines_ended_in(file, start, end, end == len(data))
                for offset, line in zip(offsets.tolist(), lines.to_pylist(), strict=True):
                    assert offset not in found
                    found[offset] = line
            assert found == split(data)


def test_notice_beyond_the_file_fails():
    with pytest.raises(OSError, match="before byte 9"):
        lines_ended_in(pa.BufferReader(b"short"), 0, 9, False)


def test_watched_files_pass_on_complete_lines_once(spark, tmp_path):
    folder, run = tmp_path / "logs", new_work_dir(spark, "test-growing")
    (folder / "web").mkdir(parents=True)
    # Each batch appends to the files; lines end in later batches or never.
    batches = [
        {"a": b"one\ntw", "web/b": b"\n\n\xff\r\n"},
        {"a": b"o", "web/c": b"no end"},
        {"a": b"!\nthree\nfour", "web/b": b"last\n"},
        {},
    ]
    written, passed_on = {}, []
    for poll, gains in enumerate(batches):
        for name, data in gains.items():
            with open(folder / name, "ab") as file:
                file.write(data)
            written[name] = written.get(name, b"") + data
        for _ in range(2):  # a repeated poll and a restarted query change nothing
            watch(spark, str(folder), f"{run}/notices", poll, closing=poll == len(batches) - 1)
            lines = ended_lines(notice_stream(spark, f"{run}/notices"), range_bytes=4)
            run_available(lines, f"{run}/checkpoint", sink_path=f"{run}/sink")
        passed_on.append(spark.read.parquet(f"{run}/sink").count())
    assert passed_on == [4, 4, 7, 9]
    rows = spark.read.parquet(f"{run}/sink").collect()
    got = sorted((r.file.split("/logs/")[1], r.byte_offset, bytes(r.line)) for r in rows)
    assert got == sorted((name, at, line) for name, data in written.items() for at, line in split(data).items())
