"""Jobs on running-update logs and late data, checked against brute force over the odd-rows tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from keelson.plans import access_log as A
from keelson.plans import streams
from tests.helpers import bag


def test_stale_updates_dropped_like_a_loop(spark, odd):
    log = A.access_log(spark, odd).select(
        "host", "request_id", F.unix_micros("ts").alias("ts"), F.unix_micros("received_at").alias("received_at")
    ).toPandas()
    log["window_start"] = (log["ts"] // 3_600_000_000) * 3_600_000_000
    log = log.sort_values(["host", "window_start", "ts", "request_id", "received_at"], kind="mergesort")
    log["pane_index"] = log.groupby(["host", "window_start"]).cumcount()
    kept = []
    for _, group in log.sort_values(["received_at", "pane_index"], kind="mergesort").groupby(["host", "window_start"]):
        best = -1
        for row in group.itertuples():
            if row.pane_index > best:
                kept.append((row.host, row.window_start, row.pane_index, row.pane_index + 1, row.received_at))
                best = row.pane_index
    want = pd.DataFrame(kept, columns=["host", "window_start", "pane_index", "n_requests", "received_at"])
    got = A.stale_update_filter(spark, odd).select(
        "host",
        F.unix_micros("window_start").alias("window_start"),
        "pane_index",
        "n_requests",
        F.unix_micros("received_at").alias("received_at"),
    )
    assert bag(got.toPandas()) == bag(want)


def test_watermark_counts_never_exceed_table_counts(spark, odd):
    got = streams.on_time_request_counts(spark, odd).select(
        F.unix_micros("window_start").alias("w"), "n_requests"
    ).toPandas()
    table = A.access_log(spark, odd).select(F.unix_micros("ts").alias("ts")).toPandas()
    full = (table["ts"] // 3_600_000_000 * 3_600_000_000).value_counts()
    assert len(got) == got["w"].nunique()
    merged = got.set_index("w")["n_requests"]
    assert np.all(merged.values <= full.reindex(merged.index).values)
    # Most requests arrive on time, so most of them are counted.
    assert merged.sum() >= 0.9 * len(table)
