"""Near words and their common forms against plain edit comparisons."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from keelson.llm import spelling
from keelson.llm.spelling import common_forms, document_spellings, near_pairs


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    return found - {word}


def plain_forms(counts: dict[str, int]) -> dict[str, tuple]:
    alphabet = "".join({letter for word in counts for letter in word})
    near = {word: edits(word, alphabet) & counts.keys() for word in counts}
    best = {word: min(own, key=lambda x: (-counts[x], x)) for word, own in near.items() if own}
    form = {word: best[word] if word in best and counts[best[word]] >= 10 * n else None for word, n in counts.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("share", [16384, 64, 7])
def test_forms_equal_plain_search(spark, monkeypatch, share):
    monkeypatch.setattr(spelling, "SHARE", share)
    random.seed(3)
    words = {"".join(random.choice("abà") for _ in range(random.randint(2, 9))) for _ in range(400)}
    words |= {"letter", "leter", "lettre", "lettter", "xetter", "lettex", "letterx", "xletter", "aaaaaaa", "aaaaaa", "aaaaaaaa", "\U0001f600ab", "ab"}
    counts = {word: 3 ** random.randint(0, 9) for word in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in common_forms(rows).collect()}
    assert found == plain_forms(counts)


@pytest.mark.parametrize("tile", [1024, 64, 7])
def test_pairs_across_tiles(monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    random.seed(4)
    words = sorted({"".join(random.choice("abà") for _ in range(random.randint(1, 7))) for _ in range(300)})
    found = {(words[i], words[200 + j]) for a, b in near_pairs(words[:250], words[200:]) for i, j in zip(a, b, strict=True)}
    assert found == {(a, b) for a in words[:250] for b in edits(a, "abà") & {*words[200:]}}


def test_group_larger_than_a_batch(spark):
    batch = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["prefix" + a + b + c + "xyz" for a in letters for b in letters for c in letters][: batch + 2000]
    rows = spark.createDataFrame([(word, 5) for word in words], "word string, n long")
    found = {r.word: r.n_near for r in common_forms(rows).collect()}
    known = {*words}
    assert found == {word: len(edits(word, letters) & known) for word in words}


def test_no_words(spark):
    assert common_forms(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_words_of_documents(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    counts: Counter = Counter()
    for doc_id, text in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(x.lower() if x.isascii() else x for x in run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if mark % 31 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            counts[run] += 1
    want = plain_forms({word: n for word, n in counts.items() if len(word) >= 7 and n >= 2})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in document_spellings(spark, data_dir).collect()} == want
