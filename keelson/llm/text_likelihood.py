"""Likelihood of texts under a byte model: context-tree weighting over all context lengths.

Each byte is eight binary decisions.  For each of them and for each context of up to
``DEPTH`` preceding bytes, the training texts give a Krichevsky-Trofimov estimate.  Context
tree weighting mixes the estimates of all lengths: a context weighs as much as it alone
explains what followed it, against the longer contexts that it splits into.  A context
that training never saw adds nothing.

Neither the counts nor the vocabulary fit into one place, so texts are cut into blocks of
bounded size.  Each block asks for the values of its distinct byte sequences and words,
which are computed where the counts are, and gets them back beside its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from zstandard import ZstdCompressor, ZstdDecompressor

from keelson.llm.tallies import WordKeys, gathered, packed, packed_keys, parted, rows_of, runs, summed, table, unpacked, unpacked_keys
from keelson.session import written

#: Preceding bytes in the longest context, and in the longest context that all tasks share.
DEPTH, SHARED = 5, 2
#: Stands before and behind each text; no UTF-8 text has it.
END = b"\xff"
#: Bytes of text in a block (a longer text is a block of its own), and bytes looked at together.
BLOCK_BYTES, STRETCH = 8_000_000, 2_000_000
#: Texts looked at together, at most: their number takes the bits that a sequence leaves free.
TOGETHER = 1 << (64 - 8 * (DEPTH + 1))
WORD, SEQUENCE = 0, 1
#: Sequences that agree above so many bits are counted in one place.
APART = 8 * (DEPTH - SHARED)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with end marks between them, and the first place and number of bytes to predict of each."""
    gap = END * DEPTH
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    first = DEPTH + np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
    return np.frombuffer(gap + b"".join(text + gap for text in texts), np.uint8), first, sizes


def _sequences(data: np.ndarray, first: int, end: int) -> np.ndarray:
    """Each byte of a stretch behind its context, latest byte first, as one number."""
    # Eight bytes from each context's first one on, as one number, its first byte lowest.
    eight = np.ndarray(end - first, "<u8", data, first - DEPTH, (1,))
    context = np.uint64(8 * DEPTH)
    return (eight & ((np.uint64(1) << context) - np.uint64(1))) << np.uint64(8) | (eight >> context & np.uint64(255))


def _stretches(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text number, first place and end of stretches of at most ``STRETCH`` bytes."""
    for text, (at, size) in enumerate(zip(first.tolist(), sizes.tolist(), strict=True)):
        for start in range(at, at + size, STRETCH):
            yield text, start, min(start + STRETCH, at + size)


def _all_sequences(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences of all texts and the number of each one's text, about ``STRETCH`` bytes at a time."""
    data, first, sizes = _joined(texts)
    text, start, end = np.array([*_stretches(first, sizes)], np.int64).reshape(-1, 3).T
    at = 0
    while at < len(text):
        stop = min(int(np.searchsorted(end, start[at] + STRETCH, "right")), at + TOGETHER)
        size = (end - start)[at:stop]
        places = np.arange(size.sum()) + np.repeat(start[at:stop] - start[at] - np.cumsum(size) + size, size)
        yield _sequences(data, int(start[at]), int(end[stop - 1]))[places], np.repeat(text[at:stop], size)
        at = stop


def _coded_words(texts: list[bytes], hashes: WordKeys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words between white space, the place there of each text's words, and each text's number of words.

    An empty word stands for a text's end.
    """
    words = [[*text.split(), b""] for text in texts]
    coded = pa.array(chain.from_iterable(words), pa.large_binary()).dictionary_encode()
    return hashes.of(coded.dictionary.to_pylist()), coded.indices.to_numpy(), np.array([len(x) for x in words], np.int64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function, by Stirling's series eight steps further on."""
    steps = sum(np.log(x + i) for i in range(8))
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - steps


class Nodes(NamedTuple):
    """Contexts with the bits that came before, in order; their estimate of a one and its weight against longer contexts."""

    ids: np.ndarray
    one: np.ndarray
    weight: np.ndarray


class Grown(NamedTuple):
    levels: dict[int, list[Nodes]]
    products: list[tuple[np.ndarray, np.ndarray]]
    keys: np.ndarray
    counts: np.ndarray


def grow(keys: np.ndarray, counts: np.ndarray, depth: int, least: int, products: list | None = None) -> Grown:
    """Nodes of all context lengths from ``depth`` down to ``least``.

    ``keys`` are contexts of ``depth`` bytes with the byte that followed.  ``products`` has,
    for each bit, the log probabilities that longer contexts give, summed by node; without it,
    ``depth`` is the longest.  The result has the same for contexts of ``least - 1`` bytes.
    """
    levels = {}
    for length in range(depth, least - 1, -1):
        levels[length], above = [], []
        for bit in range(8):
            ids = keys >> np.uint64(8 - bit)
            start = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[: len(ids)])
            ones = (counts * ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)).astype(np.float64)
            total = np.add.reduceat(counts.astype(np.float64), start) if len(start) else np.empty(0)
            ones = np.add.reduceat(ones, start) if len(start) else np.empty(0)
            ids = ids[start]
            own = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - np.log(np.pi) - _log_gamma(total + 1)
            weight = np.ones(len(ids))
            if products is not None:
                longer = np.zeros(len(ids))
                longer[np.searchsorted(ids, products[bit][0])] = products[bit][1]
                weight = 1 / (1 + np.exp(np.clip(longer - own, -700, 700)))
                own = np.logaddexp(own, longer) - np.log(2)
            levels[length].append(Nodes(ids, (ones + 0.5) / (total + 1), weight))
            past = np.uint64(bit)
            parents = (ids >> (past + np.uint64(8)) << past) | (ids & ((np.uint64(1) << past) - np.uint64(1)))
            parents, place = np.unique(parents, return_inverse=True)
            above.append((parents, np.bincount(place, own, minlength=len(parents))))
        products = above
        keys, counts = summed((keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(255)), counts)
    return Grown(levels, products, keys, counts)


def log_probability(levels: dict[int, list[Nodes]], keys: np.ndarray) -> np.ndarray:
    """Log10 of the probability of each key's last byte behind its context."""
    result = np.zeros(len(keys))
    for bit in range(8):
        known, one = np.zeros(len(keys), bool), np.full(len(keys), 0.5)
        before = (keys & np.uint64(255)) >> np.uint64(8 - bit)
        for length in sorted(levels, reverse=True):
            nodes = levels[length][bit]
            if not len(nodes.ids):
                continue
            ids = (keys >> np.uint64(8 * (DEPTH + 1 - length)) << np.uint64(bit)) | before
            at = np.minimum(np.searchsorted(nodes.ids, ids), len(nodes.ids) - 1)
            own = np.where(known, nodes.weight[at] * nodes.one[at] + (1 - nodes.weight[at]) * one, nodes.one[at])
            hit = nodes.ids[at] == ids
            one, known = np.where(hit, own, one), known | hit
        result += np.log10(np.where((keys >> np.uint64(7 - bit)) & np.uint64(1), one, 1 - one))
    return result


def _blocked(docs: DataFrame) -> DataFrame:
    """Rows (id, text, learn) in blocks of bounded size, one row each, their texts compressed together."""
    ids = T.StructField("ids", T.ArrayType(docs.schema["id"].dataType))
    rest = "block long, sizes array<long>, learn array<boolean>, texts binary"
    schema = T.StructType([ids, *T.StructType.fromDDL(rest).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        size = 0
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            for at in range(batch.num_rows):
                text = texts[at].as_py()
                if held and size + len(text) > BLOCK_BYTES:
                    yield block(number, held, batch["id"].type)
                    number, held, size = number + 1, [], 0
                held.append((batch["id"][at].as_py(), text, batch["learn"][at].as_py()))
                size += len(text) + 1
        if held:
            yield block(number, held, batch["id"].type)

    def block(number: int, rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        own, texts, learn = zip(*rows, strict=True)
        whole = ZstdCompressor(3).compress(b"".join(texts))
        columns = [pa.array([own], pa.list_(kind)), pa.array([number]), pa.array([list(map(len, texts))]), pa.array([learn]), pa.array([whole])]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    return written(docs.mapInArrow(cut, schema), "text-blocks")


def _texts(block: dict) -> list[bytes]:
    """A block's texts, lower-cased."""
    whole, ends = ZstdDecompressor().decompress(block["texts"]).lower(), np.cumsum(block["sizes"]).tolist()
    return [whole[end - size : end] for end, size in zip(ends, block["sizes"], strict=True)]


def _distinct_words(texts: list[bytes], hashes: WordKeys) -> tuple[np.ndarray, np.ndarray]:
    keys, places, _ = _coded_words(texts, hashes)
    return summed(keys, np.bincount(places, minlength=len(keys)))


def _distinct_sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    parts += [summed(keys) for keys, _ in _all_sequences(texts)]
    return summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))


_COUNTS = {"kind": pa.int32(), "part": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
_COUNTS_SQL = "kind int, part int, block long, keys binary, counts binary"


def _distinct(blocks: DataFrame, learnt: bool) -> DataFrame:
    """Each block's distinct words and byte sequences; with ``learnt``, those of the texts to learn from, and their counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordKeys()
        for block in rows_of(batches):
            texts = [text for text, learn in zip(_texts(block), block["learn"], strict=True) if learn or not learnt]
            for kind, bits, found in ((WORD, 0, _distinct_words(texts, hashes)), (SEQUENCE, APART, _distinct_sequences(texts))):
                rows = ((part, found[0][at], found[1][at]) for part, at in parted(found[0], bits))
                yield table([(kind, part, block["block"], packed_keys(x), packed(n) if learnt else b"") for part, x, n in rows], _COUNTS)

    return blocks.select("block", "sizes", "learn", "texts").mapInArrow(find, _COUNTS_SQL)


def _dealt(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("kind", "part").sortWithinPartitions("kind", "part", *order)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (kind, part), rows in runs(batches, "kind", "part"):
        keys, counts = gathered(rows)
        yield table([(kind, part, None, packed_keys(keys), packed(counts))], _COUNTS)


#: Numbers that describe the shared contexts: log probabilities by bit, counts, and the words' totals.
COUNTS, WORDS, DISTINCT = 8, 9, 10


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part adds to the contexts that all parts share, and to the number of words."""
    for row in rows_of(batches):
        keys, counts = unpacked_keys(row["keys"]), unpacked(row["counts"])
        if row["kind"] == WORD:
            found = [(WORDS, [0], [counts.sum()]), (DISTINCT, [0], [len(keys)])]
        else:
            grown = grow(keys, counts, DEPTH, SHARED + 1)
            found = [*((bit, *x) for bit, x in enumerate(grown.products)), (COUNTS, grown.keys, grown.counts)]
        for what, ids, values in found:
            columns = [pa.array([what] * len(ids), pa.int32()), pa.array(np.array(ids, np.int64)), pa.array(np.array(values, np.float64))]
            yield pa.RecordBatch.from_arrays(columns, ["what", "id", "value"])


class Learnt(NamedTuple):
    """Learnt counts by part, the nodes of shared contexts, and the number of words and of distinct ones."""

    counts: DataFrame
    shared: dict[int, list[Nodes]]
    words: int
    distinct: int


def _learn(blocks: DataFrame) -> Learnt:
    counts = written(_dealt(_distinct(blocks, learnt=True)).mapInArrow(_added_up, _COUNTS_SQL), "learnt-counts")
    # At most 2^16 contexts of two bytes, with 511 values each, reach the caller.
    found = counts.mapInArrow(_shared, "what int, id long, value double").groupBy("what", "id").agg(F.sum("value").alias("value"))
    found = found.toArrow().sort_by([("what", "ascending"), ("id", "ascending")])
    what, ids, values = (found[x].to_numpy() for x in ("what", "id", "value"))
    own = {x: (ids[what == x].astype(np.uint64), values[what == x]) for x in range(DISTINCT + 1)}
    grown = grow(own[COUNTS][0], own[COUNTS][1].astype(np.int64), SHARED, 0, [own[bit] for bit in range(8)])
    return Learnt(counts, grown.levels, int(own[WORDS][1].sum()), int(own[DISTINCT][1].sum()))


def _answers(blocks: DataFrame, learnt: Learnt) -> DataFrame:
    """For each block, its words' counts and its sequences' log probabilities, in the order of their keys within each part."""
    shared = learnt.shared

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (kind, part), rows in runs(batches, "kind", "part"):
            keys, counts, levels = np.empty(0, np.uint64), np.empty(0, np.int64), dict(shared)
            waiting: list[tuple[int, np.ndarray]] = []
            for row in rows:
                own = unpacked_keys(row["keys"])
                if row["block"] is not None:
                    waiting.append((row["block"], own))
                    if sum(len(x) for _, x in waiting) > 1 << 20:
                        yield reply(kind, part, waiting, keys, counts, levels)
                        waiting = []
                elif kind == WORD:
                    keys, counts = own, unpacked(row["counts"])
                else:
                    levels |= grow(own, unpacked(row["counts"]), DEPTH, SHARED + 1).levels
            yield reply(kind, part, waiting, keys, counts, levels)

    def reply(kind: int, part: int, asked: list, keys: np.ndarray, counts: np.ndarray, levels: dict) -> pa.RecordBatch:
        every = np.unique(np.concatenate([np.empty(0, np.uint64), *(own for _, own in asked)]))
        if kind == SEQUENCE:
            values = log_probability(levels, every)
        else:
            values = np.zeros(len(every))
            known = np.isin(keys, every)
            values[np.searchsorted(every, keys[known])] = counts[known]
        found = [(kind, part, block, packed(values[np.searchsorted(every, own)])) for block, own in asked]
        return table(found, {"kind": pa.int32(), "part": pa.int32(), "block": pa.int64(), "values": pa.binary()})

    rows = _dealt(_distinct(blocks, learnt=False).unionByName(learnt.counts), "block")
    return rows.mapInArrow(answer, "kind int, part int, block long, values binary")


def _lookup(keys: np.ndarray, bits: int, found: dict[int, bytes]) -> np.ndarray:
    """The values that came back for a block's distinct keys."""
    values = np.empty(len(keys))
    for part, at in parted(keys, bits):
        values[at] = unpacked(found[part], np.float64)
    return values


def _text_sums(texts: list[bytes], keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each text's sum of the ``values`` of its sequences, given for the distinct ones in order."""
    sums, bits = np.zeros(len(texts)), np.uint64(64 - 8 * (DEPTH + 1))
    for own, text in _all_sequences(texts):
        # Sorted with their text's number behind them, equal sequences are looked up once.
        own = np.sort(own << bits | (text - text[0]).astype(np.uint64))
        distinct, counts = summed(own >> bits)
        found = np.repeat(values[np.searchsorted(keys, distinct)], counts)
        own = np.bincount((own & np.uint64(TOGETHER - 1)).astype(np.int64), found)
        sums[text[0] : text[0] + len(own)] += own
    return sums


def text_likelihoods(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under a byte model and under word frequencies.

    Both learn from the rows for which ``learn`` is true.  Texts are lower-cased (A-Z); null
    counts as empty.  Words stand between ASCII white space, and each text ends with one more
    token.  Words are told apart by 64-bit hashes.

    Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens that occur in the texts learnt from),
    ``train_tokens`` (all tokens there), ``base_score`` (word frequencies, 0.1 added to each
    count) and ``score`` (the byte model; divided by the text's bytes it is its code length).
    Repeated rows are scored one by one.  With nothing to learn from, bytes are equally likely.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    docs = docs.select(F.col(id_col).alias("id"), text, F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = _blocked(docs)
    learnt = _learn(blocks)
    n, least = learnt.words, np.log10(learnt.words + 0.1 * (learnt.distinct + 1))

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        hashes, block = WordKeys(), own.to_pylist()[0]
        texts = _texts(block)
        answers: dict[int, dict[int, bytes]] = {WORD: {}, SEQUENCE: {}}
        for row in found.to_pylist():
            answers[row["kind"]][row["part"]] = row["values"]
        words, places, n_tokens = _coded_words(texts, hashes)
        distinct = np.unique(words)
        seen = _lookup(distinct, 0, answers[WORD])[np.searchsorted(distinct, words)][places]
        starts = np.cumsum(n_tokens) - n_tokens
        n_known = np.add.reduceat(seen > 0, starts, dtype=np.int64)
        base = np.add.reduceat(np.log10(seen + 0.1) - least, starts)
        keys = _distinct_sequences(texts)[0]
        scores = _text_sums(texts, keys, _lookup(keys, APART, answers[SEQUENCE]))
        columns = [pa.array(x) for x in (n_tokens, n_known, np.full(len(texts), n), base, scores)]
        ids = own["ids"].combine_chunks().flatten()
        return pa.table([ids, *columns], names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    fields = [T.StructField(x, T.LongType()) for x in ("n_tokens", "n_known", "train_tokens")]
    fields += [T.StructField(x, T.DoubleType()) for x in ("base_score", "score")]
    schema = T.StructType([T.StructField(id_col, docs.schema["id"].dataType), *fields])
    return blocks.groupBy("block").cogroup(_answers(blocks, learnt).groupBy("block")).applyInArrow(score, schema)


def document_likelihoods(spark, data_dir: str) -> DataFrame:
    """Likelihood of every document; a tenth of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    found = text_likelihoods(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
