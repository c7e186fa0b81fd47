"""Texts with very many hits or very long runs take time in proportion to their length."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from keelson.llm import licenses, secrets, toxicity

LETTERS = np.ones((27, 27, 27))


@pytest.fixture(autouse=True)
def within_seconds():
    began = time.process_time()
    yield
    assert time.process_time() - began < 30


@pytest.mark.parametrize("text", ["x" + "-" * 1_000_000 + "y", "-" * 1_000_000, "$" * 1_000_000, "a1" * 150_000, "x" + "-=" * 150_000])
def test_toxicity_of_long_runs(text):
    assert isinstance(toxicity.Restorer(LETTERS).words(text), set)


def test_repeated_symbols_at_the_ends():
    assert [toxicity._bare(x) for x in ("--a--", "-a-", "aab", "__a", "a!!b??", "--", "", "-")] == ["a", "-a-", "aab", "a", "a!!b", "", "", "-"]


def test_many_phrases():
    text = b"cc by all rights reserved " * 250_000
    found = licenses.find_notices(text, licenses.PHRASES, {})
    assert [x["first_word"] for x in found["notices"]] == [x for i in range(0, 1_250_000, 5) for x in (i, i + 2)]


def test_many_keys():
    random.seed(1)
    text = " ".join(f"{'token=' if i % 2 else ''}{random.getrandbits(128):032x}" for i in range(100_000))
    spans = secrets.pattern_spans(text)
    assert len(spans) == 150_000 and secrets._free(secrets.candidates(text), spans) == []


def test_free_runs_equal_plain_comparison():
    random.seed(2)
    for _ in range(200):
        edges = sorted(random.sample(range(60), 12))
        runs = list(zip(edges[::2], edges[1::2], strict=True))
        spans = [(a, a + random.randint(1, 9), "hex") for a in random.choices(range(60), k=4)]
        free = [x for x in runs if not any(a < x[1] and x[0] < b for a, b, _ in spans)]
        assert secrets._free(runs, spans) == free


def test_threshold_keeps_the_asked_recall():
    # Made-up findings; the labels are partly wrong, so that high scores cannot reach all secrets.
    random.seed(3)
    window = lambda key: (b"the value is".rjust(24) + key).ljust(64)
    keys = [bytes(random.choices(b"0123456789abcdefXYZ", k=30)) for _ in range(600)]
    words = [b"".join(random.choices([b"some", b"long", b"word", b"in", b"text"], k=7)) for _ in range(600)]
    texts, labels = [window(x) for x in keys + words], [random.random() > 0.1 for _ in keys] + [random.random() < 0.2 for _ in words]
    strict, loose = (secrets.train_network(texts, labels, recall) for recall in (0.98, 0.5))
    reached = lambda net: np.mean(net.probability([t for t, known in zip(texts, labels, strict=True) if known]) >= net.threshold)
    assert reached(strict) > 0.93 and strict.threshold < 0.5 and strict.precision < loose.precision
