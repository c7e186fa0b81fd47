"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly: tiles of them against each other with numpy
exclusive-or and bit counts, skipping tile pairs whose numbers of set bits differ by
more than the radius.  Two fingerprints within ``max_bits`` bits agree in at least three
of ``max_bits + 3`` blocks of their bits, so only fingerprints that share three blocks
meet: 32 bits at a radius of 3, which keeps groups small for billions of documents.
Groups that are large all the same are split into parts compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelson.llm.components import connected_components
from keelson.session import written

#: Fingerprints of one comparison group's part; also the number of shingles hashed at once.
PART_ROWS = 1 << 16
TILE_ROWS = 512
#: Blocks of bits that two fingerprints must share to be compared.
SHARED_BLOCKS = 3

_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash over word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    size = max(1, min(shingle_words, len(words)))
    shingles = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles if words else 0, PART_ROWS):
        part = words[at : at + PART_ROWS + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(_hash, joined), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each pair (a, b); ``root`` maps every member straight to its set's first."""
    while ((x := root[a]) != (y := root[b])).any():
        low = np.minimum(x, y)
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        while ((up := root[root]) != root).any():
            root = up
    return root


def linked_sets(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links (positions a, b) of the sets that fingerprints within ``max_bits`` bits form."""
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    prints, ones, root = prints[order], ones[order], np.arange(len(prints))
    for a in range(0, len(prints), TILE_ROWS):
        rows = prints[a : a + TILE_ROWS, None]
        most = ones[min(a + TILE_ROWS, len(prints)) - 1] + max_bits
        for b in range(a, len(prints), TILE_ROWS):
            if ones[b] > most:
                break
            i, j = np.nonzero(np.bitwise_count(rows ^ prints[None, b : b + TILE_ROWS]) <= max_bits)
            if a != b or len(i) > len(rows):
                root = _merge(root, a + i, b + j)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return order[moved], order[root[moved]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``meet``; a run may go on in the next batch."""
    held = [np.empty(0, np.int64)] * 3

    def compare(meet: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(meet, prepend=meet[:1] - 1, append=meet[-1:] + 1))
        several = np.flatnonzero(np.diff(edges) > 1)
        found = [
            (nodes[lo + a], nodes[lo + b])
            for lo, hi in zip(edges[several], edges[several + 1], strict=True)
            for a, b in [linked_sets(prints[lo:hi].view(np.uint64), max_bits)]
            if len(a)
        ]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (nodes[:0], nodes[:0])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns, strict=True)]
        if len(held[0]):
            last = np.searchsorted(held[0], held[0][-1])
            yield compare(*(x[:last] for x in held))
            held = [x[last:] for x in held]
    yield compare(*held)


def shared_blocks(prints: DataFrame, max_bits: int) -> DataFrame:
    """``node``, ``fingerprint`` and ``shared``, one row for each choice of ``SHARED_BLOCKS`` blocks.

    Any two fingerprints within ``max_bits`` bits have a value of ``shared`` in common.
    """
    blocks = max_bits + SHARED_BLOCKS
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    chosen = np.array([sum(x) for x in combinations(masks, SHARED_BLOCKS)], np.uint64).view(np.int64)
    values = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(int(x)))) for i, x in enumerate(chosen)]
    return prints.select("node", "fingerprint", F.explode(F.array(*values)).alias("shared"))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect every two nodes whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    ``prints`` has one row per distinct ``fingerprint`` (long) with its ``node`` (long).
    """
    met = shared_blocks(prints, max_bits)
    # At most one row for every PART_ROWS rows, so small enough to broadcast.
    large = met.groupBy("shared").count().where(F.col("count") > PART_ROWS)
    large = large.select("shared", F.ceil(F.col("count") / PART_ROWS).alias("parts"))
    met = met.join(F.broadcast(large), "shared", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    met = met.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    meet = F.xxhash64("shared", F.least("part", "other"), F.greatest("part", "other")).alias("meet")
    return (
        met.select(meet, "fingerprint", "node")
        .repartition("meet")
        .sortWithinPartitions("meet")
        .mapInArrow(partial(_links, max_bits=max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Each document's fingerprint and group of near duplicates.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Bit i of a fingerprint
    is set where more than half of the XXH64 hashes (seed 42) of its word shingles have
    it set; fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``: the smallest id
    reachable over links.  A null or blank text has fingerprint 0 and links like any
    other; a shorter text than a shingle is one shingle.  A row with a null id is no
    link and gets the component of its fingerprint, or null if nobody with an id shares it.
    """

    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, shingle_words) for x in texts.cast(pa.large_binary()).to_pylist()], pa.int64())

    marked = docs.select(F.col(id_col).alias("id"), F.arrow_udf(prints, "long")(F.col(text_col)).alias("fingerprint"))
    marked = written(marked, "fingerprints")
    nodes = marked.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    nodes = written(nodes, "distinct-fingerprints")
    groups = connected_components(fingerprint_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprinted_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints as 16 hex digits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return near_duplicates(docs).select("doc_id", hexed, "component_id")
