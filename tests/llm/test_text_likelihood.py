"""Text likelihoods against context-tree weighting and word frequencies written out plainly."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelson.llm import text_likelihood
from keelson.llm.tallies import WordKeys
from keelson.llm.text_likelihood import DEPTH, text_likelihoods

ROWS = [(1, "the cat sat on the mat", True), (2, "The dog sat\ton the log ", True), (3, "the frog sat", False)]
ROWS += [(4, "", True), (5, None, False), (None, "à la carte хР", True), (1, "the cat sat on the mat", True), (7, "zebra quiz", None)]


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def _bits(text: bytes):
    """(context of DEPTH bytes, bits of the byte so far, next bit) for each bit of a text and its end."""
    data = b"\xff" * DEPTH + text + b"\xff"
    for at in range(DEPTH, len(data)):
        bits = f"{data[at]:08b}"
        for i in range(8):
            yield data[at - DEPTH : at], bits[:i], int(bits[i])


class Tree:
    """All contexts as suffixes, each with its counts; probabilities by recursion."""

    def __init__(self, texts: list[bytes]):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, bits, bit in _bits(text):
                for length in range(DEPTH + 1):
                    own = context[DEPTH - length :]
                    self.counts[own, bits][bit] += 1
                    if length:
                        self.longer[own[1:], bits].add(own)
        self.known: dict = {}

    def block(self, own: bytes, bits: str) -> tuple[float, float]:
        """Log probabilities of what followed: by the context alone, and by the longer ones."""
        if (own, bits) not in self.known:
            zeros, ones = self.counts[own, bits]
            alone = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
            longer = sum(self.mixed(x, bits) for x in self.longer[own, bits]) if len(own) < DEPTH else alone
            self.known[own, bits] = alone, longer
        return self.known[own, bits]

    def mixed(self, own: bytes, bits: str) -> float:
        return float(np.logaddexp(*self.block(own, bits)) - math.log(2)) if len(own) < DEPTH else self.block(own, bits)[0]

    def one(self, context: bytes, bits: str, length: int = 0) -> float:
        own = context[DEPTH - length :]
        if (own, bits) not in self.counts:
            return 0.5
        zeros, ones = self.counts[own, bits]
        alone = (ones + 0.5) / (zeros + ones + 1)
        if length == DEPTH or (context[DEPTH - length - 1 :], bits) not in self.counts:
            return alone
        a, b = self.block(own, bits)
        weight = 1 / (1 + math.exp(b - a))
        return weight * alone + (1 - weight) * self.one(context, bits, length + 1)

    def score(self, text: bytes) -> float:
        ones = ((self.one(context, bits), bit) for context, bits, bit in _bits(text))
        return sum(math.log10(p if bit else 1 - p) for p, bit in ones)


@pytest.mark.parametrize("block_bytes", [text_likelihood.BLOCK_BYTES, 20])
def test_equals_plain_context_trees_and_word_frequencies(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(text_likelihood, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, learn boolean").withColumn("block", F.lit("clash"))
    found = text_likelihoods(docs.repartition(3), F.col("learn")).collect()
    learnt = [_lower(text) for _, text, learn in ROWS if learn]
    tree, counts = Tree(learnt), Counter(word for text in learnt for word in [*text.split(), b""])
    total = sum(counts.values())
    want = []
    for doc_id, text, _ in ROWS:
        own = [counts[word] for word in [*_lower(text).split(), b""]]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in own)
        want.append((doc_id or 0, len(own), sum(c > 0 for c in own), total, base, tree.score(_lower(text))))
    assert np.allclose(sorted((r[0] or 0, *r[1:]) for r in found), sorted(want), rtol=1e-9)


def test_empty_tables_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.score) for r in text_likelihoods(docs, F.lit(False)).collect()}
    assert found[1] == (2, 0, 0, pytest.approx(3 * 8 * math.log10(0.5)))
    assert found[2] == (1, 0, 0, pytest.approx(8 * math.log10(0.5)))
    assert text_likelihoods(docs.limit(0), F.lit(True)).count() == 0


def test_probabilities_of_a_next_byte_add_up_to_one():
    data, first, sizes = text_likelihood._joined([b"abracadabra", b"banana"])
    keys = np.concatenate([text_likelihood._sequences(data, a, b) for _, a, b in text_likelihood._stretches(first, sizes)])
    grown = text_likelihood.grow(*text_likelihood.summed(keys), DEPTH, 0)
    for context in (b"xabra", b"zzzan", b"qqqqq"):
        high = sum(byte << (8 * (DEPTH - back)) for back, byte in enumerate(reversed(context)))
        asked = np.array([(high & ~255) | x for x in range(256)], np.uint64)
        assert (10 ** text_likelihood.log_probability(grown.levels, asked)).sum() == pytest.approx(1)


def test_stretches_of_a_text_hold_all_its_sequences(monkeypatch):
    texts = [b"ab c" * 500, b"", b"abc"]
    whole = text_likelihood._distinct_sequences(texts)
    monkeypatch.setattr(text_likelihood, "STRETCH", 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, text_likelihood._distinct_sequences(texts), strict=True))
    data, first, sizes = text_likelihood._joined(texts)
    parts = [text_likelihood._sequences(data, a, b) for _, a, b in text_likelihood._stretches(first, sizes)]
    keys, counts = text_likelihood.summed(np.concatenate(parts))
    assert len(parts) > 20 and np.array_equal(keys, whole[0]) and np.array_equal(counts, whole[1])


def test_repeated_words_are_looked_up_once():
    class Keys(WordKeys):
        def of(self, words):
            assert len(words) == len(set(words)) == 3
            return super().of(words)

    keys, counts = text_likelihood._distinct_words([b"a b  a", b"a", b""] * 50, Keys())
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == {xxh64_intdigest(word, 0): n for word, n in ((b"a", 150), (b"b", 50), (b"", 150))}


@pytest.mark.parametrize("together", [2, 65536])
def test_values_of_sequences_are_added_up_by_text(monkeypatch, together):
    monkeypatch.setattr(text_likelihood, "TOGETHER", together)
    monkeypatch.setattr(text_likelihood, "STRETCH", 50)
    texts = [b"abc" * 30, b"", b"b", b"abc", b"", b"cab" * 20]
    keys, _ = text_likelihood._distinct_sequences(texts)
    values = np.arange(1.0, len(keys) + 1)
    want = [sum(values[np.searchsorted(keys, text_likelihood._distinct_sequences([x])[0])] * text_likelihood._distinct_sequences([x])[1]) for x in texts]
    assert text_likelihood._text_sums(texts, keys, values).tolist() == want
