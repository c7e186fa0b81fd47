"""Lockouts of clients that keep failing, each longer than the last."""

from __future__ import annotations

from collections.abc import Generator, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.live.keyed_state import keyed_step
from keelson.live.runner import BatchFn

MINUTE = 60_000_000
#: Failures of so many different requests within this time lock a client, first for ``FIRST_LOCK``.
FAILURES, WITHIN, FIRST_LOCK = 5, 60 * MINUTE, 30 * MINUTE
#: Failures are summed up over this time, which must be shorter than the first lock.
STRETCH = 5 * MINUTE

_STATE = "locks int, locked_at long, released_at long, recent array<struct<request:long,at:long>>"
_LOCK = "lock_no int, locked_at long, released_at long"


def lock_step(state: dict | None, rows: Iterator[dict], now: int | None) -> Generator[dict, None, dict | None]:
    """One client's locks, from its failures (``at``, ``last``, ``request``) in order of ``at``.

    Each lock is given again in every batch until it is over, since failures extend it.
    """
    locks, locked_at, released_at = (state["locks"], state["locked_at"], state["released_at"]) if state else (0, None, None)
    recent = {x["request"]: x["at"] for x in state["recent"]} if state else {}

    def lock() -> dict:
        return {"lock_no": locks, "locked_at": locked_at, "released_at": released_at}

    for row in rows:
        at = row["at"]
        if locked_at is not None and at >= released_at:
            yield lock()
            locked_at = None
        if locked_at is not None:
            released_at = at + FIRST_LOCK * 2 ** (locks - 1)
        elif row["request"] is not None:
            recent = {request: seen for request, seen in recent.items() if seen >= at - WITHIN} | {row["request"]: row["last"]}
            if len(recent) >= FAILURES:
                locks, locked_at, recent = locks + 1, at, {}
                released_at = at + FIRST_LOCK * 2 ** (locks - 1)
    if locked_at is not None:
        yield lock()
        if released_at < now:
            locked_at = None
    recent = {request: seen for request, seen in recent.items() if seen >= now - WITHIN}
    if locks or recent:
        kept = [{"request": request, "at": seen} for request, seen in recent.items()]
        return {"locks": locks, "locked_at": locked_at, "released_at": released_at, "recent": kept}
    return None


def failure_events(batch: DataFrame) -> DataFrame:
    """What decides about locks, from rows (client_ip, request_id, status, at): at most six events a client and stretch.

    A lock outlasts a stretch, so within one only its last failure can extend a lock, and only
    the first failures of five different requests can start one.
    """
    failures = batch.where("status between 400 and 499").withColumn("stretch", F.floor(F.col("at") / STRETCH))
    requests = failures.groupBy("client_ip", "stretch", "request_id").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    place = F.row_number().over(Window.partitionBy("client_ip", "stretch").orderBy("at", "request_id"))
    first = requests.withColumn("place", place).where(F.col("place") <= FAILURES)
    latest = failures.groupBy("client_ip", "stretch").agg(F.max("at").alias("at"))
    return first.select("client_ip", "at", "last", F.col("request_id").alias("request")).unionByName(
        latest.select("client_ip", "at", F.col("at").alias("last"), F.lit(None).cast("long").alias("request"))
    )


def lockout_batches(path: str) -> BatchFn:
    """``foreachBatch`` function that keeps each client's locks and what they blocked.

    Feed it client_ip, request_id, status and received_at in order of arrival.  Locks as of each
    batch go to ``<path>/locks``, with the rows that the batch's part of the lock blocked.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("client_ip", "request_id", "status", F.unix_micros("received_at").alias("at"))
        first, now = rows.agg(F.min("at"), F.max("at")).first()
        if now is None:
            first = now = 0
        locks = keyed_step(failure_events(rows), batch_id, lock_step, ["client_ip"], ["at"], _STATE, _LOCK, f"{path}/clients", now)
        # Rows meet their client's locks hour by hour, so that a busy client is spread out.
        hour = lambda at: F.floor(at / (60 * MINUTE))
        spans = F.sequence(hour(F.greatest("locked_at", F.lit(first))), hour(F.least("released_at", F.lit(now))))
        open_now = locks.where((F.col("released_at") >= first) & (F.col("locked_at") <= now))
        hours = open_now.withColumn("hour", F.explode(spans))
        met = rows.select("client_ip", "at", hour(F.col("at")).alias("hour")).join(hours, ["client_ip", "hour"])
        blocked = met.where("at > locked_at and at < released_at").groupBy("client_ip", "lock_no").agg(F.count("*").alias("n_blocked"))
        counted = locks.join(blocked, ["client_ip", "lock_no"], "left").fillna(0, "n_blocked")
        counted.write.mode("overwrite").parquet(f"{path}/locks/batch_id={batch_id}")

    return run


def lockouts(log: DataFrame) -> DataFrame:
    """One row for each lock, from the table that :func:`lockout_batches` keeps."""
    locks = log.groupBy("client_ip", "lock_no").agg(
        F.min("locked_at").alias("locked_at"), F.max("released_at").alias("released_at"), F.sum("n_blocked").alias("n_blocked")
    )
    return locks.withColumns({name: F.timestamp_micros(name) for name in ("locked_at", "released_at")})
