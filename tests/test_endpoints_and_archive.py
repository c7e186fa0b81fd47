"""Endpoints against a plain loop, and log files written from made-up requests."""

from __future__ import annotations

import datetime as dt
import re

from keelson.plans.endpoints import endpoint_health, endpoints
from keelson.plans.log_files import archive_batches, archived_lines
from keelson.session import new_work_dir


def by_loop(paths: list[tuple[str, ...]], most: int) -> dict[tuple[str, ...], str]:
    found = {path: "" for path in paths}
    for level in range(max(map(len, paths))):
        following: dict[str, set[str]] = {}
        longer = [path for path in paths if len(path) > level]
        for path in longer:
            following.setdefault(found[path], set()).add(path[level])
        many = {endpoint for endpoint, names in following.items() if len(names) > most}
        for path in longer:
            found[path] += "/" + ("*" if found[path] in many else path[level])
    return found


def test_endpoints_match_a_plain_loop(spark):
    paths = [("user", str(i), "posts", str(j)) for i in range(6) for j in range(i)] + [("user", str(i)) for i in range(4)]
    paths += [("static", name) for name in "abc"] + [(), ("*",), ("deep",) * 300, ("é", "*", "x")]
    rows = spark.createDataFrame([(list(path),) for path in paths], "segments array<string>")
    for most in [1, 3, 5, 50]:
        got = {tuple(r.segments): r.endpoint for r in endpoints(rows, most).collect()}
        assert got == by_loop(paths, most)


def test_endpoint_totals(spark, odd):
    log = [r for r in spark.read.parquet(f"{odd}/access_log.parquet").collect() if r.path is not None]
    split = [tuple(re.findall("[^/]+", r.path.split("?")[0])) for r in log]
    found = by_loop(list(set(split)), 50)
    want: dict[str, list] = {}
    for path, row in zip(split, log, strict=True):
        group = want.setdefault(found[path] or "/", [set(), 0, 0])
        group[0].add(path)
        group[1] += 1
        group[2] += row.status is not None and 400 <= row.status <= 599
    got = {r.endpoint: (r.n_paths, r.n_requests, r.percent_failed) for r in endpoint_health(spark, odd).collect()}
    assert got == {name: (len(paths), n, 100.0 * failed / n) for name, (paths, n, failed) in want.items()}


def test_archived_lines_escape_and_are_added_once(spark):
    # Made-up requests: one with quotes, control characters and an emoji, one with nulls and a host like a number.
    at = dt.datetime(2026, 5, 7, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    rows = [
        ("", at, "1.2.3.4", "GET", '/a"b\\c', "HTTP/1.1", 200, 5, "x\n\x7f😀y", "ü"),
        ("007", at, None, None, None, None, None, None, None, ""),
    ]
    columns = "host string, ts timestamp, client_ip string, method string, path string, protocol string, status int, bytes_sent long, referrer string, user_agent string"
    folder = new_work_dir(spark, "test-archive")
    for batch in [0, 0, 1]:
        archive_batches(folder)(spark.createDataFrame(rows, columns), batch)
    day = dt.date(2026, 5, 7)
    one = ("", day, r'1.2.3.4 - - [07/May/2026:23:59:59 +0000] "GET /a\x22b\x5cc HTTP/1.1" 200 5 "x\x0a\x7f😀y" "ü"')
    two = ("007", day, '- - - [07/May/2026:23:59:59 +0000] "- - -" - - "-" ""')
    assert sorted(map(tuple, archived_lines(spark, folder).collect())) == [one, one, two, two]
