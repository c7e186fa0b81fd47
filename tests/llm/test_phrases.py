"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelson.llm import phrases
from keelson.llm.phrases import build_trie, collocations


def plain_collocations(rows: list[tuple], least: int = 10, top: int = 2000) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        own = counts[lang or "und"]
        text = "".join(x.lower() if x.isascii() else x for x in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [word for word in re.split("[ \t]+", piece) if word]
            own.update(tuple(words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        n = sum(x for phrase, x in own.items() if len(phrase) == 1)
        frequent = {phrase: x for phrase, x in own.items() if len(phrase) > 1 and x >= least}
        longer = Counter()
        for phrase, x in frequent.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], x)
        kept = []
        for phrase, a in frequent.items():
            if 100 * longer[phrase] < 50 * a:
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (left, right) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, text.decode(), -a, left, right, n, -score) for rank, (score, a, text, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


def _texts(seed: int, words: int, length: int) -> list[tuple]:
    random.seed(seed)
    known = ["".join(random.choice("abcdeàß") for _ in range(random.randint(1, 4))) for _ in range(words)]
    some = lambda: " ".join(random.choice([known[0], known[1], random.choice(known)]) + random.choice(["", "", "", ",", ".", "\n", "\t", " ?"]) for _ in range(length))
    return [(random.choice(["en", "en", "fr", None]), some()) for _ in range(60)]


@pytest.mark.parametrize("trie_phrases, top", [(700_000, 2000), (50, 7)])
def test_equals_plain_counting(spark, monkeypatch, trie_phrases, top):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    rows = [*_texts(1, 40, 300), ("en", None), ("en", ""), (None, " . ,"), ("fr", "One of A kind " * 40), ("de", "a b")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "lang string, text string, n string").repartition(3)
    assert sorted(map(tuple, collocations(docs, top=top).collect())) == plain_collocations(rows, top=top)


def test_equals_plain_counting_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [tuple(row) for row in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == plain_collocations(rows)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", [5, 300, 70_000])
def test_trie_finds_its_phrases_and_no_others(words):
    random_keys = np.random.default_rng(words)
    keys = random_keys.integers(1, 1 << 63, words, dtype=np.uint64)
    rows = random_keys.choice(keys, (20_000, 3))
    rows[::2, 2] = 0
    rows = np.unique(rows, axis=0)
    text = np.concatenate([rows.ravel(), random_keys.choice(keys, 5000)])
    found = Counter(np.concatenate(list(build_trie(rows).walk(text, len(text)))).tolist())
    numbers = {tuple(row): i for i, row in enumerate(rows.tolist())}
    plain = text.tolist()
    pairs = [(*plain[i : i + 2], 0) for i in range(len(plain) - 1) if 0 not in plain[i : i + 2]]
    triples = [tuple(plain[i : i + 3]) for i in range(len(plain) - 2) if 0 not in plain[i : i + 3]]
    assert found == Counter(numbers[x] for x in pairs + triples if x in numbers)


def test_one_pass_over_the_texts_for_any_number_of_tries(spark, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    rows = _texts(2, 40, 100)
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)

    def seen(batches):
        reads.add(1)
        yield from batches

    def passes(trie_phrases: int) -> int:
        monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
        before = reads.value
        assert sorted(map(tuple, collocations(docs.mapInArrow(seen, docs.schema)).collect())) == plain_collocations(rows)
        return reads.value - before

    assert passes(1) == passes(700_000)
