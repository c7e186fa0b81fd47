"""Physical plans: pruned scans, no Python in table operators, no whole-table single task."""

from __future__ import annotations

import re

from keelson.plans import access_log as A
from keelson.plans import metrics as M
from keelson.plans import ratings as R
from keelson.plans import text_files as TF


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_error_rate_reads_only_status_and_aggregates_before_shuffle(spark, sf001):
    p = plan(A.error_rate(spark, sf001))
    assert "ReadSchema: struct<status:int>" in p
    assert "partial_count" in p


def test_requests_are_counted_per_status_before_the_lookup(spark, sf001):
    p = plan(A.requests_by_status_category(spark, sf001))
    assert "partial_count" in p[p.index("Join") :]


def test_sorting_spreads_lines_with_a_long_common_prefix(spark):
    from keelson.operators.numbering import with_buckets

    lines = spark.range(4000).selectExpr("concat(repeat('x', 2048), lpad(id, 8, '0')) AS line")
    sizes = [r["count"] for r in with_buckets(lines, ["line"], "b", 8).groupBy("b").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1500


def _single_partition_children(p: str) -> list[str]:
    lines = p.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_global_numbering_sends_only_summaries_to_one_task(spark, sf001):
    for df in (TF.numbered_lines(spark, sf001), R.ratings_by_score(spark, sf001)):
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
        for child in _single_partition_children(p):
            assert "HashAggregate" in child, child


def test_record_filter_splits_hot_series(spark, sf001):
    p = plan(M.record_highs(spark, sf001))
    assert re.search(r"Exchange hashpartitioning\(host#\d+, metric#\d+, _rf_bucket#\d+", p)
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_per_client_numbering_splits_hot_client(spark, sf001):
    p = plan(A.client_request_sequence(spark, sf001))
    assert re.search(r"Exchange hashpartitioning\(client_ip#\d+, _nr_bucket#\d+", p)


def test_file_statistics_never_explode_lines(spark, sf001):
    p = plan(TF.per_file_text_stats(spark, sf001))
    assert "Generate" not in p and "Exchange" not in p
