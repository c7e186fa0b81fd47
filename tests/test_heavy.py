"""Counters of a fixed number against exact counts, for any batches and after a repeated one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from keelson.live.heavy import heavy_batches, heavy_values
from keelson.live.runner import latest_batch
from keelson.plans import streams
from keelson.plans.access_log import access_log
from keelson.session import new_work_dir


def check(found: list, counts: Counter, k: int) -> None:
    total = sum(counts.values())
    assert len(found) <= k and len({x[0] for x in found}) == len(found)
    for value, most, error in found:
        assert most - error <= counts[value] <= most and 0 <= error <= total / (k + 1)
    assert {value for value, n in counts.items() if n > total / (k + 1)} <= {x[0] for x in found}


@pytest.mark.parametrize("kind", ["skewed", "all different", "sorted"])
def test_bounds_hold_for_any_batches(spark, kind):
    random.seed(8)
    values = {
        "skewed": [f"v{int(random.paretovariate(0.6))}" for _ in range(3000)],
        "all different": [f"v{i}" for i in range(600)],
        "sorted": sorted(f"v{int(random.paretovariate(0.6))}" for _ in range(3000)),
    }[kind]
    run, done = new_work_dir(spark, "test-heavy"), 0
    step = heavy_batches("value", 20, run)
    for number, size in enumerate((1, 500, 30, len(values))):
        batch = spark.createDataFrame([(x,) for x in [*values[done : done + size], None]], "value string")
        done += size
        for _ in range(1 + number % 2):  # every other batch is repeated
            step(batch, number)
        found = heavy_values(latest_batch(spark.read.parquet(run)), "value", "n")
        check([tuple(r) for r in found.collect()], Counter(values[:done]), 20)


def test_heavy_paths(spark, sf001):
    counts = Counter(r.path for r in access_log(spark, sf001).select("path").collect() if r.path is not None)
    for k in (1000, 50):
        check([tuple(r) for r in streams.running_heavy_paths(spark, sf001, k=k).collect()], counts, k)
