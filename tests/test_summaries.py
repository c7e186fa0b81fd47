"""Mergeable summaries, sliding distinct counts and thinned series against all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators import mergeable
from keelson.operators.mergeable import Aggregate, Ranks, merged, summaries
from keelson.operators.thinning import thinned
from keelson.plans import access_log as A
from keelson.plans import metrics as M


@pytest.mark.parametrize("kind", ["normal", "skewed", "tied", "sorted"])
def test_rank_error_is_bounded_for_any_split(kind):
    random_values = np.random.default_rng(4)
    values = {
        "normal": random_values.normal(size=300_000),
        "skewed": np.exp(5 * random_values.normal(size=300_000)),
        "tied": random_values.integers(0, 3, 300_000) * 0.1,
        "sorted": np.arange(300_000.0),
    }[kind]
    aggregate = Ranks.aggregate(2000)
    for cuts in ([], [5, 100_000], sorted(random.Random(1).sample(range(300_000), 500))):
        parts = [aggregate.create(part) for part in np.split(values, cuts)]
        random.Random(2).shuffle(parts)
        whole = Ranks.of([merged(iter(parts), aggregate.merge)])
        assert whole.count() == len(values) and len(whole.values) <= 2001
        for share in (0.0, 0.01, 0.5, 0.99, 1.0):
            found = whole.quantile(share)
            assert found in values and (values <= found).mean() >= share
            assert (values < found).mean() <= share + 4 / 2000


def test_own_aggregate(spark, monkeypatch):
    span = Aggregate(
        lambda values: np.array([values.min(), values.max()]).tobytes(),
        lambda parts: np.array([np.min([np.frombuffer(x) for x in parts]), np.max([np.frombuffer(x) for x in parts])]).tobytes(),
    )
    monkeypatch.setattr(mergeable, "MERGED", 3)
    rows = [(None if i % 5 == 0 else f"k{i % 5}", i % 2, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "a string, b int, x double").repartition(9)
    found = {(r.a, r.b): tuple(np.frombuffer(r.summary)) for r in summaries(df, ["a", "b"], "x", span).collect()}
    own = defaultdict(list)
    for a, b, x in rows:
        own[a, b].append(x)
    assert found == {key: (min(x), max(x)) for key, x in own.items()}
    assert summaries(df.limit(0), ["a", "b"], "x", span).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_weekly_latency_percentiles(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    own = defaultdict(list)
    for host, at, latency in A.access_log(spark, data_dir).select("host", F.unix_micros("ts"), "latency_ms").collect():
        if latency is not None and np.isfinite(latency):
            own[host, at // 86_400_000_000].append(latency)
    found = A.weekly_latency_percentiles(spark, data_dir).collect()
    assert sorted((r.host, (r.day - dt.date(1970, 1, 1)).days) for r in found) == sorted(own)
    for r in found:
        day = (r.day - dt.date(1970, 1, 1)).days
        span = np.concatenate([own.get((r.host, day - i), []) for i in range(7)])
        n = len(span)
        assert r.n_latencies == n and r.p50 <= r.p99
        for value, low, high in ((r.p50, 0.495, 0.505), (r.p99, 0.989, 0.991)):
            assert (span < value).sum() <= high * n + 1 and (span <= value).sum() >= low * n - 1 and span.min() <= value <= span.max()


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_daily_active_clients(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    hours = defaultdict(set)
    for client, at in A.access_log(spark, data_dir).select("client_ip", F.unix_micros("ts")).collect():
        hours[at // 3_600_000_000].add(client)
    want = {end: set().union(*(hours.get(end - i, set()) for i in range(1, 25))) for hour in hours for end in range(hour + 1, hour + 25)}
    rows = A.daily_active_clients(spark, data_dir).select(F.unix_seconds("window_start").alias("a"), F.unix_seconds("window_end").alias("b"), "n_clients")
    found = {r.b // 3600: r.n_clients for r in rows.collect() if r.b - r.a == 86_400}
    assert found.keys() == want.keys()
    assert all(abs(n - len(want[end])) <= max(2, 0.05 * len(want[end])) for end, n in found.items())


def _check_thinned(samples: list[tuple], kept: list[tuple], tolerance: float) -> None:
    """Samples and kept ones are (at, value) in order."""
    slack = 1e-6 * tolerance + 1e-9
    assert kept[0] == samples[0] and kept[-1] == samples[-1] and {*kept} <= {*samples}
    place = {x: i for i, x in enumerate(samples)}
    gap = lambda a, b, x: abs(a[1] + (b[1] - a[1]) * (x[0] - a[0]) / (b[0] - a[0]) - x[1])
    for a, b in zip(kept[:-1], kept[1:], strict=True):
        between = samples[place[a] + 1 : place[b]]
        assert all(gap(a, b, x) <= tolerance + slack for x in between)
        if b != samples[-1]:
            further = samples[place[b] + 1]
            assert any(gap(a, further, x) > tolerance - slack for x in [*between, b])


def test_thinned_series(spark):
    random.seed(5)
    series = {"walk": [], "flat": [(i, 1.0) for i in range(50)], "one": [(7, 2.0)], "two": [(1, 0.0), (2, 9.0)], "jumps": [(i * i, float(i % 7 == 0)) for i in range(90)]}
    value = 0.0
    for i in range(400):
        value += random.choice([-1, 0, 0, 0.5, 2])
        series["walk"].append((3 * i + random.randint(0, 2), value))
    df = spark.createDataFrame([(name, at, x, 1.5) for name, own in series.items() for at, x in own], "name string, at long, x double, within double")
    found = defaultdict(list)
    for r in thinned(df.repartition(5), ["name"], "at", "x", "within").collect():
        found[r.name].append((r["at"], r.x))
    assert found.keys() == series.keys() and len(found["flat"]) == 2 and len(found["walk"]) < 250
    for name, own in series.items():
        _check_thinned(own, sorted(found[name]), 1.5)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_compressed_samples(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    latest: dict = {}
    for r in M.host_metrics(spark, data_dir).collect():
        if r.value is not None and np.isfinite(r.value):
            key = r.host, r.metric, r.epoch_ms
            latest[key] = max(latest.get(key, (r.received_at, r.value)), (r.received_at, r.value))
    weeks, kept = defaultdict(list), defaultdict(list)
    week = lambda ms: (ms // 86_400_000 - 4) // 7
    for (host, metric, at), (_, value) in sorted(latest.items()):
        weeks[host, metric, week(at)].append((at, value))
    for r in M.compressed_samples(spark, data_dir).orderBy("epoch_ms").collect():
        kept[r.host, r.metric, week(r.epoch_ms)].append((r.epoch_ms, r.value))
    assert kept.keys() == weeks.keys()
    for key, samples in weeks.items():
        values = [x for _, x in samples]
        _check_thinned(samples, kept[key], 0.05 * (max(values) - min(values)))
