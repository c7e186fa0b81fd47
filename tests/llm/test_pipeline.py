"""The corpus pipeline's stages on small made-up tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

WORDS = "the house stands near deep water where many old trees grow and birds sing all day in early spring".split()
PASSAGE = "which of these seven rivers runs north through three countries before it meets the sea"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, `spans.kind` int"


def _row(doc_id, text):
    return doc_id, text, "en", "web", len(text or ""), "clash", 1


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark; insults and credentials are made up for the test."""
    random.seed(6)
    prose = lambda n=60: " ".join(f"{random.choice(WORDS)}{random.randint(0, 9) or ''}" for _ in range(n))
    toxic = {i: f"{prose()} you {random.choice(['idiot', 'moron'])}" for i in range(40)}
    clean = {i: prose() for i in range(100, 260)}
    special = {
        300: f"{prose(20)} {PASSAGE.upper()}! {prose(20)}",
        301: f"{prose(20)} password = abcdef123 {prose(20)}",
        302: clean[100],
        303: clean[100].upper(),
        304: "",
        305: prose(60_000),
    }
    rows = [_row(i, text) for i, text in (toxic | clean | special).items()]
    rows += [_row(306, None), _row(None, prose()), _row(101, clean[101]), (307, prose(), None, None, None, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0, int(i in toxic)) for i in toxic | clean] + [(300, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", PASSAGE), ("b", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _ids(rows):
    return sorted((r.doc_id for r in rows.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_each_stage_drops_or_changes_only_its_own_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everyone = _ids(docs)
    stages = dict(corpus_pipeline.STAGES)

    polite = stages["toxicity"](spark, docs, tables)
    assert _ids(polite) == [i for i in everyone if i is None or i >= 40]

    single = stages["near_duplicates"](spark, docs, tables)
    once = sorted({*everyone} - {None}) + [None]  # 101 stands there twice
    assert _ids(single) == [i for i in once if i not in (302, 303, 306)]  # 306 has no words, like 304

    unseen = stages["decontamination"](spark, docs, tables)
    assert _ids(unseen) == [i for i in everyone if i != 300]

    hidden = stages["secrets"](spark, docs, tables)
    before = {r.doc_id: r for r in docs.where("doc_id is not null").collect()}
    after = {r.doc_id: r for r in hidden.where("doc_id is not null").collect()}
    assert [i for i in before if before[i] != after[i]] == [301]
    assert after[301].text == before[301].text.replace("password = abcdef123", "[secret]")
    assert after[301].n_chars == len(after[301].text)

    for stage in (polite, single, unseen, hidden):
        assert stage.schema == docs.schema
    assert set(_ids(stages["packing"](spark, docs, tables))) == set(everyone)


def test_whole_pipeline_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    kept = {*range(100, 260), 301, 304, 305, 307, None}
    assert set(_ids(packed)) == kept


def test_stages_accept_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, tables):
    rows = [_row(1, "one small text"), _row(2, "one small text"), _row(2, "quite another text"), _row(3, "quite another text")]
    rows += [_row(2, "quite another text"), _row(None, "one small text"), *[_row(None, "a third text without id")] * 2]
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, spark.createDataFrame(rows, SCHEMA), tables)
    assert sorted(r.text for r in kept.collect()) == ["a third text without id", "one small text", "quite another text"]
    assert _ids(kept) == [1, 2, None]
