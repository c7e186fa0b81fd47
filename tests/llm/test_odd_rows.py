"""Every operator on nulls, repeated rows, very long texts, empty tables and columns with clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.llm import chat, decontamination, licenses, near_duplicates, neighbours, packing, secrets, toxicity, url_filter

LONG = "word " * 400_000 + "x" * 300_000
#: Columns that operators use for themselves or return.
CLASHES = ["id", "doc", "fingerprint", "component_id", "node", "overlap", "licenses", "score", "piece", "start", "length", "mix", "wave"]
CLASHES += ["host", "path", "label", "rule", "fits", "bound", "query", "gap", "vector", "toxic", "words", "own", "place", "position"]


def _odd(spark, schema: str, rows: list[tuple]):
    """``rows`` with one more column for each clashing name."""
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({name: F.lit("clash") for name in CLASHES if name not in df.columns})


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, "plain text"), (2, ""), (3, None), (None, "no id"), (4, LONG), (5, "again"), (5, "again"), (None, None)]
    return _odd(spark, "doc_id long, text string", texts)


def _sorted(df, column: str = "doc_id"):
    return sorted((r[column] for r in df.select(column).collect()), key=lambda x: (x is None, x))


IDS = [1, 2, 3, 4, 5, 5, None, None]


def test_near_duplicates(docs):
    found = near_duplicates.near_duplicates(docs)
    assert _sorted(found) == IDS
    groups = {(r.doc_id, r.component_id) for r in found.collect()}
    assert groups == {(1, 1), (2, 2), (3, 2), (4, 4), (5, 5), (None, None), (None, 2)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_decontamination_in_one_pass_or_several(spark, docs, monkeypatch):
    items = _odd(spark, "item_id string, text string", [("a", "again"), ("a", "again"), ("b", "plain"), ("c", "text"), ("d", None), (None, "")])
    once = decontamination.benchmark_overlap(docs, items)
    assert _sorted(once) == IDS and once.drop("overlap").columns == docs.drop("overlap").columns
    shown = lambda df: {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"], r.overlap.spans) for r in df.where("doc_id is not null").collect()}
    found = shown(once)
    assert {i: x[:3] for i, x in found.items()} == {
        1: (2, 2, ["b", "c"]), 2: (0, 0, []), 3: (0, 0, []), 4: (400_001, 0, []), 5: (1, 1, ["a"])
    }
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 5)
    assert shown(decontamination.benchmark_overlap(docs, items)) == found
    assert decontamination.benchmark_overlap(docs.limit(0), items).count() == 0
    assert shown(decontamination.benchmark_overlap(docs, items.limit(0)))[5] == (1, 0, [], [])


def test_chat(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", LONG), (1, 0, "user", LONG), (None, None, None, None), (2, 1, "assistant", "")]
    turns = _odd(spark, "conv_id long, turn long, role string, text string", rows)
    back = chat.read_turns(chat.format_conversations(turns))
    assert sorted((r.conv_id or 0, r.position, len(r.text)) for r in back.collect()) == [(0, 0, 0), (1, 0, len(LONG)), (1, 1, len(LONG)), (2, 0, 0)]
    assert {r.conv_id: r.n_turns for r in chat.conversation_digests(turns).collect()} == {None: 1, 1: 2, 2: 1}
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_packing(docs):
    packed = packing.pack_documents(docs)
    assert sorted(set(_sorted(packed)), key=lambda x: (x is None, x)) == [1, 2, 3, 4, 5, None]
    assert packed.where("doc_id = 5").count() == 2
    assert [tuple(r) for r in packed.where("doc_id in (2, 3)").select("piece", "start", "length").collect()] == [(0, 0, 1)] * 2


def test_licenses(docs):
    found = licenses.license_notices(docs)
    assert _sorted(found) == IDS and found.where("size(licenses.notices) > 0").count() == 0
    assert {r[0] for r in found.where("text is null or text = ''").select("licenses.n_words").collect()} == {0}
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_urls(spark):
    urls = [(1, None), (2, ""), (3, "http://a.org/" + LONG), (None, "http://b.com/de/"), (4, "http://c.net/"), (4, "http://c.net/"), (5, "http://")]
    pages = _odd(spark, "page_id long, url string", urls)
    judged = url_filter.judge_urls(pages)
    assert _sorted(judged, "page_id") == [1, 2, 3, 4, 4, 5, None]
    assert {(r.page_id, r.host, r.verdict) for r in judged.collect()} == {
        (1, "", "allow"), (2, "", "allow"), (3, "a.org", "allow"), (None, "b.com", "block"), (4, "c.net", "allow"), (5, "", "allow")
    }
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_secrets(docs):
    network = secrets.network_from(secrets.labelled_findings(docs))
    found = docs.withColumn("spans", secrets.secret_spans(F.col("text"), network))
    assert network is None and _sorted(found.where("size(spans) = 0")) == IDS
    assert secrets.network_from(secrets.labelled_findings(docs.limit(0))) is None


def test_toxicity(spark, docs):
    labels = _odd(spark, "doc_id long, toxic int", [(1, 1), (5, 0), (4, None), (None, 1), (2, 0), (99, 1)])
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.train_toxicity(docs, labels)).alias("own_score"))
    assert _sorted(scored.where("own_score between 0 and 1")) == IDS
    assert toxicity.train_toxicity(docs.limit(0), labels) is None


def test_neighbours(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, None), (None, [1.0, 0.0]), (4, [float("inf"), 0.0]), (5, [])]
    vectors = _odd(spark, "vec_id long, embedding array<double>", rows)
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 2)
    assert {(r.query_id, r.vec_id, r.score) for r in found.collect()} == {(2, 1, 0.5)}
