"""Functions with state for each key, and the lockouts built on them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keelson.live.keyed_state import keyed_step
from keelson.live.lockouts import lockout_batches, lockouts
from keelson.plans import streams
from keelson.plans.access_log import access_log
from keelson.session import new_work_dir

MINUTE = 60_000_000


def plain_lockouts(rows: list[tuple]) -> list[tuple]:
    """Locks (client, number, locked, released, blocked) of rows (client, request, status, at), one row after the other."""
    by_client = defaultdict(list)
    for client, request, status, at in rows:
        by_client[client].append((at, request, status is not None and 400 <= status <= 499))
    found = []
    for client, own in by_client.items():
        number, locked, released, fresh = 0, None, None, []
        for at, request, failed in sorted(own):
            if locked is not None and at >= released:
                found[-1][3], locked, fresh = released, None, []
            if locked is not None:
                found[-1][4] += at > locked
                released = at + 30 * MINUTE * 2 ** (number - 1) if failed else released
            elif failed:
                fresh.append((at, request))
                if len({x for seen, x in fresh if seen >= at - 60 * MINUTE}) >= 5:
                    number, locked = number + 1, at
                    released = at + 30 * MINUTE * 2 ** (number - 1)
                    found.append([client, number, at, None, 0])
        if locked is not None:
            found[-1][3] = released
    return sorted(map(tuple, found))


def _rows(table):
    return [tuple(r) for r in table.select("client_ip", "request_id", "status", F.unix_micros("received_at")).collect()]


def _locks(found):
    return sorted((r.client_ip, r.lock_no, r.a, r.b, r.n_blocked) for r in found.select("*", F.unix_micros("locked_at").alias("a"), F.unix_micros("released_at").alias("b")).collect())


@pytest.mark.parametrize("slices", [1, 7])
def test_lockouts_of_the_log(spark, sf001, monkeypatch, slices):
    monkeypatch.setattr(streams, "N_SLICES", slices)
    monkeypatch.setattr(streams._replayed, "__defaults__", ((), slices))
    want = plain_lockouts(_rows(access_log(spark, sf001)))
    assert len(want) >= 5 and max(x[1] for x in want) > 1
    assert _locks(streams.client_lockouts(spark, sf001)) == want


def test_lockouts_at_their_limits_for_any_batches_and_repeats(spark):
    # Made-up requests: failures at the very end of a lock or of the hour, repeats, and ties over two batches.
    rows = [("a", i, 404, i * 15 * MINUTE) for i in range(1, 6)]  # five in exactly an hour
    rows += [("a", 6, 200, 75 * MINUTE), ("a", 7, 200, 80 * MINUTE), ("a", 8, 404, 105 * MINUTE)]  # 105 is the lock's very end
    rows += [("a", 9 + i, 499, 105 * MINUTE + i) for i in range(4)] + [("a", 20, 500, 106 * MINUTE), ("a", 21, 400, 150 * MINUTE)]
    rows += [("b", 1, 404, i) for i in range(9)] + [("b", i, 404, 100 + i // 3) for i in range(1, 7)] + [("b", 9, None, 102)]
    rows += [("c", i, 404, i * 16 * MINUTE) for i in range(20)] + [("d", 1, 404, 7 * 24 * 60 * MINUTE)]
    rows.sort(key=lambda x: x[3])
    want = plain_lockouts(rows)
    assert [x[:2] for x in want] == [("a", 1), ("a", 2), ("b", 1)]
    for size in (1, 6, 13, 100):
        run = new_work_dir(spark, "test-lockouts")
        step = lockout_batches(run)
        groups = [rows[at : at + size] for at in range(0, len(rows), size)] if size > 1 else [rows[:12], rows[12:13], rows[13:]]
        for number, group in enumerate(groups):
            batch = spark.createDataFrame(group, "client_ip string, request_id long, status int, at long")
            batch = batch.select("client_ip", "request_id", "status", F.timestamp_micros("at").alias("received_at"))
            for _ in range(1 + (number == 1)):  # the second batch fails at the end and is repeated
                step(batch, number)
        assert _locks(lockouts(spark.read.parquet(f"{run}/locks"))) == want, size


def test_state_goes_on_and_is_forgotten(spark):
    def step(state, rows, now):
        total = state["total"] if state else 0
        for row in rows:
            total += row["value"]
            yield {"total": total}
        return {"total": total} if total < 10 else None

    run = new_work_dir(spark, "test-keyed-state")
    found = []
    for number, rows in enumerate([[("a", 1, 4), ("a", 0, 3), (None, 0, 1)], [("a", 2, 5), ("b", 2, 1)], [("a", 3, 1), (None, 3, 1)]]):
        batch = spark.createDataFrame(rows, "key string, at long, value long")
        own = keyed_step(batch, number, step, ["key"], ["at"], "total long", "total long", run)
        found.append(sorted((r.key or "", r.total) for r in own.collect()))
    assert found == [[("", 1), ("a", 3), ("a", 7)], [("a", 12), ("b", 1)], [("", 2), ("a", 1)]]
