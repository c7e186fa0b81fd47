"""Benchmark passages in training documents, found with one Aho-Corasick automaton.

The automaton holds every window of words of the test items.  Each document is
normalised and scanned once; matches are mapped back to offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keelson.llm.words import char_offsets, latin_words, spaced, word_starts
from keelson.session import written

#: Item text held by one automaton, which takes about 400 times as much memory in each task.
#: Larger sets of items are scanned for in several passes.
ITEM_BYTES = 1_000_000

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string())), ("runs", _SPANS)]
)


def window_automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton | None:
    """Automaton over the word windows of (id, text) items; None if no item has a word."""
    where: dict[str, tuple[int, set]] = {}
    for item, text in items:
        found = latin_words(spaced(text))
        size = min(window, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            key = f" {' '.join(found[at : at + size])} "
            where.setdefault(key, (size, set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in where.items():
        automaton.add_word(key, value)
    if where:
        automaton.make_automaton()
        return automaton
    return None


def find_items(text: bytes, automaton: ahocorasick.Automaton | None, earlier: dict | None = None) -> dict:
    """Words of ``text`` inside windows of the automaton, added to what an earlier pass found.

    One byte stands for one character here (Latin-1), so match positions are byte positions.
    """
    flat = spaced(text)
    found = latin_words(flat)
    runs = [(r["start"], r["end"]) for r in earlier["runs"]] if earlier else []
    items = set(earlier["items"]) if earlier else set()
    matches = list(automaton.iter(f" {' '.join(found)} ")) if automaton else []
    if matches:
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(lengths + 1)  # of each word in the joined text, at the space that follows it
        last = np.searchsorted(ends, [end for end, _ in matches])
        runs += [(int(at) - size + 1, int(at) + 1) for at, (_, (size, _)) in zip(last, matches, strict=True)]
        items.update(*(named for _, (_, named) in matches))
    if not runs:
        return {"n_words": len(found), "n_hit": 0, "spans": [], "items": [], "runs": []}
    change = np.zeros(len(found) + 1, np.int64)
    np.add.at(change, [a for a, _ in runs], 1)
    np.add.at(change, [b for _, b in runs], -1)
    hit = np.cumsum(change)[:-1] > 0
    turns = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    starts, stops = turns[::2], turns[1::2]
    first = word_starts(flat)
    last_byte = first[stops - 1] + [len(found[i - 1]) for i in stops]
    from_, to = char_offsets(text, first[starts]), char_offsets(text, last_byte)
    return {
        "n_words": len(found),
        "n_hit": int(hit.sum()),
        "spans": [{"start": int(a), "end": int(b)} for a, b in zip(from_, to, strict=True)],
        "items": sorted(x for x in items if x is not None),
        "runs": [{"start": int(a), "end": int(b)} for a, b in zip(starts, stops, strict=True)],
    }


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of bounded size, read a partition at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size > ITEM_BYTES:
            yield block
            block, size = [], 0
    yield block


def _scanner(items: list[tuple[str | None, bytes]], window: int):
    """Column function (text, earlier findings) -> findings, with the automaton built once per task."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = window_automaton(items, window)
        for texts, earlier in batches:
            rows = zip(texts.cast(pa.large_binary()).to_pylist(), earlier.to_pylist(), strict=True)
            yield pa.array([find_items(text or b"", automaton, old) for text, old in rows], _FOUND)

    return F.arrow_udf(scan, from_arrow_type(_FOUND)).asNondeterministic()  # a later filter must not run it again


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    as_col: str = "overlap",
) -> DataFrame:
    """``docs`` with a struct column saying which of its words also stand in test items.

    A window is ``window`` consecutive words of an item, or all of a shorter item.  The
    struct ``as_col`` has ``n_words``, ``n_hit`` (words inside any window), ``spans`` (hit
    stretches as code-point offsets of the original text), ``items`` (ids as text, sorted)
    and ``runs`` (hit stretches as word numbers).  An existing column of that name is
    replaced.  A null text has no words; items without words match nothing; an item
    without id marks words but is not named.
    """
    known = items.where(F.col(item_text_col).isNotNull())
    known = known.select(F.col(item_id_col).cast("string"), F.col(item_text_col).cast("binary"))
    docs = docs.drop(as_col).withColumn(as_col, F.lit(None).cast(from_arrow_type(_FOUND)))
    for number, block in enumerate(_blocks(known)):
        docs = written(docs, "overlap") if number else docs
        docs = docs.withColumn(as_col, _scanner(block, window)(F.col(text_col), F.col(as_col)))
    return docs


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Per document, how many of its words and which test items of the benchmark table it repeats."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = benchmark_overlap(docs, items).select("doc_id", "overlap.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
