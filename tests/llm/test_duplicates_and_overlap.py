"""Near duplicates and benchmark overlap against plain loops, on small and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from keelson.llm.components import connected_components
from keelson.llm.decontamination import benchmark_overlap
from keelson.llm.near_duplicates import linked_sets, near_duplicates, shared_blocks

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    random.seed(1)
    base = [random.choice(["Ab", "ça", "no", "x1", "ye", "Zü"]) + str(i % 50) for i in range(400)]
    texts = [" ".join(base), " ".join(base[:-1]), " ".join(base).upper(), "", None, " \n ", "one", "One", "one two"]
    texts += [" ".join(random.sample(base, 60)) for _ in range(40)] + [" ".join(base[i:]) for i in range(5)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in near_duplicates(df).collect()}
    prints = {i: _fingerprint(text) for i, text, _ in rows}
    root = {i: i for i in prints}
    for _ in prints:  # spread the smallest id until nothing can change
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert near_duplicates(df.limit(0)).count() == 0


def test_tiles_link_every_close_pair():
    random_bits = np.random.default_rng(0)
    prints = random_bits.integers(0, 2**63, 900, dtype=np.uint64)
    prints[450:] = prints[:450] ^ np.uint64(0b101)
    a, b = linked_sets(prints, 3)
    assert {tuple(sorted(x)) for x in zip(a.tolist(), b.tolist())} == {(i, i + 450) for i in range(450)}


def test_fingerprints_that_meet(spark):
    """All close pairs share blocks; random fingerprints hardly ever do, so comparisons do not grow with the square."""
    rng = np.random.default_rng(2)
    rows = [(i, int(x)) for i, x in enumerate(rng.integers(-(2**63), 2**63, 40_000))]
    near = [(-1 - i, x ^ int(sum(1 << int(b) for b in rng.choice(63, 3, replace=False)))) for i, x in rows[:500]]
    met = shared_blocks(spark.createDataFrame(rows + near, "node long, fingerprint long"), 3).select("node", "shared")
    other = met.withColumnsRenamed({"node": "other"})
    pairs = {(r.node, r.other) for r in met.join(other, "shared").where("node < other").distinct().collect()}
    assert {(-1 - i, i) for i in range(500)} <= pairs
    assert len(pairs) < 600


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_overlap_marks_words_and_original_offsets(spark):
    item = "One two three four five six seven eight nine ten eleven"
    docs = [
        (1, f"É start: {item.upper().replace(' ', ', ')}! end"),
        (2, item[:40]),
        (3, None),
        (4, ""),
        (5, "x Short-item x short item"),
        (6, f"{item} {item}"),
    ]
    items = [("b", item), ("a", "short item"), ("c", None), (None, "start"), ("d", "...")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = benchmark_overlap(df, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: r.overlap for r in found.collect()}
    spans = {i: [text[s.start : s.end] for s in got[i].spans] for i, text in docs if text}
    assert (got[1].n_words, got[1].n_hit, got[1]["items"]) == (14, 12, ["b"])
    assert spans[1] == [docs[0][1][2:-5].replace("!", "").strip()]
    assert got[2].n_hit == got[3].n_hit == got[4].n_words == 0
    assert spans[5] == ["Short-item", "short item"] and got[5]["items"] == ["a"]
    assert got[6].n_hit == 22 and len(spans[6]) == 1


def test_letters_with_white_space_bytes_stay_in_their_words(spark):
    text = "Хорошо à\u00a0la Рама Åse: short item"
    df = spark.createDataFrame([(text,)], "text string")
    items = spark.createDataFrame([("a", "short item"), ("b", "Рама Åse")], "item_id string, text string")
    found = benchmark_overlap(df, items).head().overlap
    assert (found.n_words, found.n_hit, found["items"]) == (6, 4, ["a", "b"])
    assert [text[s.start : s.end] for s in found.spans] == ["Рама Åse: short item"]
