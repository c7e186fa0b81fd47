"""Collocations: phrases of two or three words that occur together more often than their parts suggest.

Candidates are Apriori-safe: every phrase that is frequent enough is among them.  Phrases
are first tallied under short codes of their words, which can only add to a count, and a
phrase of three words needs both its pairs.  Double-array tries of bounded size then count
the candidates exactly.  Each trie has the candidates that start with its share of all word
pairs, and meets the text positions that start so, tallied.  So one pass over the texts
serves all tries, however many there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelson.llm.tallies import GATHERED, PARTS, WordKeys, counted_blocks, dealt, packed, packed_keys, runs, table, total_rows, unpacked, unpacked_keys
from keelson.session import written

#: Candidates in one trie, at most about so many.
TRIE_PHRASES = 700_000
#: Bits that mark frequent phrases; with very many of them, more phrases become candidates and more text positions meet tries.
MARKS = 1 << 27
#: Bytes of text split into words at once.
SLICE = 2_000_000
#: Distinct words that a task counts before it passes them on.
KEPT = 200_000
_ENDS = re.compile(rb"[.,;:!?\n-\r]")
_EDGE = b"."  # no word, since pieces end there
_POSITIONS = {"trie": pa.int32(), "a": pa.binary(), "b": pa.binary(), "c": pa.binary(), "counts": pa.binary()}


class LanguageKeys(WordKeys):
    """64-bit keys of one language's words; 0 where a piece ends."""

    def __init__(self, lang: str, seed: int):
        super().__init__(seed)
        self.prefix = lang.encode() + b" "

    def __missing__(self, word: bytes) -> int:
        if word == _EDGE:
            return 0
        key = self[word] = xxh64_intdigest(self.prefix + word, self.seed) or 1
        if len(self) > KEPT // 4:
            self.clear()  # only kept to save time
        return key


def _gathered(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Each language's texts in lists of about ``SLICE`` bytes; a longer text is a list of its own."""
    held: dict[str, tuple[list[bytes], int]] = {}
    langs, texts = batch["lang"], batch["text"].cast(pa.large_binary())
    for at in range(batch.num_rows):
        lang, text = langs[at].as_py(), texts[at].as_py()
        own, size = held.get(lang, ([], 0))
        if own and size + len(text) > SLICE:
            yield lang, own
            own, size = [], 0
        held[lang] = own, size + len(text)
        own.append(text)
    for lang, (own, _) in held.items():
        yield lang, own


def _word_lists(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Words with marks between pieces, in lists of bounded size that follow each other."""
    whole = _ENDS.sub(b" . ", b".".join(texts).lower()).replace(b"\t", b" ")
    at = 0
    while at < len(whole):
        end = whole.find(b" ", at + SLICE)
        end = len(whole) if end < 0 else end
        yield whole[at:end].split()
        at = end


def _key_lists(batch: pa.RecordBatch, hashes: dict[str, LanguageKeys], seed: int) -> Iterator[np.ndarray]:
    """The keys of each language's words, pieces ended by 0."""
    for lang, texts in _gathered(batch):
        if lang not in hashes:
            hashes[lang] = LanguageKeys(lang, seed)
        yield np.concatenate([*map(hashes[lang].of, _word_lists(texts)), np.zeros(1, np.uint64)])


def _word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """Counts of all words by key, with the least and greatest word that has it."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, texts in _gathered(batch):
                for words in _word_lists(texts):
                    counts.setdefault(lang, Counter()).update(words)
                if sum(map(len, counts.values())) > KEPT:
                    yield rows(counts)
                    counts = {}
        yield rows(counts)

    def rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        found = []
        for lang, own in counts.items():
            own.pop(_EDGE, None)
            keys = LanguageKeys(lang, seed)
            found.append((keys.of(list(own)).view(np.int64), [lang] * len(own), list(own), list(own.values())))
        keys, langs, words, numbers = zip(*found, strict=True) if found else [()] * 4
        flat = lambda lists: [x for own in lists for x in own]
        columns = [pa.array(np.concatenate([np.empty(0, np.int64), *keys])), pa.array(flat(langs), pa.string())]
        columns += [pa.array(flat(words), pa.binary()).cast(pa.string()), pa.array(flat(numbers), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "n"])

    own = F.struct("lang", "word")
    return texts.mapInArrow(tally, "key long, lang string, word string, n long").groupBy("key").agg(
        F.sum("n").alias("n"), F.min(own).alias("least"), F.max(own).alias("greatest")
    )


def _code(key: str, bits: int) -> F.Column:
    return F.col(key).bitwiseAND((1 << bits) - 1)


def _part(code: str, place: int, bits: int) -> F.Column:
    return F.shiftrightunsigned(code, place * bits).bitwiseAND((1 << bits) - 1)


def _frequent_pairs(texts: DataFrame, words: DataFrame, seed: int, least: int) -> DataFrame:
    """Pairs (a, b) of word keys: all that occur ``least`` times, and few others."""
    hashes: dict[str, LanguageKeys] = {}

    def codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for keys in _key_lists(batch, hashes, seed):
            low = keys & np.uint64(0xFFFFFFFF)
            yield ((low[:-1] << np.uint64(32)) | low[1:])[(keys[:-1] != 0) & (keys[1:] != 0)]

    found = total_rows(counted_blocks(texts, codes), least).select(_part("key", 1, 32).alias("x"), _part("key", 0, 32).alias("y"))
    first = words.select(F.col("key").alias("a"), F.col("least.lang").alias("lang"), _code("key", 32).alias("x"))
    second = words.select(F.col("key").alias("b"), F.col("least.lang").alias("lang"), _code("key", 32).alias("y"))
    return written(found.join(first, "x").join(second, ["y", "lang"]).select("a", "b"), "pairs")


def _place_of(third: str | None = None) -> F.Column:
    """The place of phrases (a, b) or (a, b, ``third``) among the marks, as :func:`_places` computes it."""
    place = F.col("a").bitwiseXOR(F.shiftrightunsigned("b", 17))
    return (place.bitwiseXOR(F.shiftrightunsigned(third, 34)) if third else place).bitwiseAND(MARKS - 1)


def _places(a: np.ndarray, b: np.ndarray, c: np.ndarray | None = None) -> np.ndarray:
    place = a ^ (b >> np.uint64(17))
    return (place if c is None else place ^ (c >> np.uint64(34))) & np.uint64(MARKS - 1)


def _marks(place: F.Column, phrases: DataFrame) -> np.ndarray:
    """``MARKS`` bits, set at the places of ``phrases``."""
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    # At most MARKS / 64 rows.
    rows = phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return marks.view(np.uint8)


def _marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (marks[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _frequent_triples(texts: DataFrame, pairs: DataFrame, seed: int, least: int) -> DataFrame:
    """Triples (a, b, c) of word keys whose pairs are in ``pairs``: all that occur ``least`` times, and few others."""
    marks = _marks(_place_of(), pairs)
    hashes: dict[str, LanguageKeys] = {}

    def codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for keys in _key_lists(batch, hashes, seed):
            pair = _marked(marks, _places(keys[:-1], keys[1:])) & (keys[:-1] != 0) & (keys[1:] != 0)
            first = np.flatnonzero(pair[:-1] & pair[1:])
            low = keys & np.uint64((1 << 21) - 1)
            yield (low[first] << np.uint64(42)) | (low[first + 1] << np.uint64(21)) | low[first + 2]

    found = total_rows(counted_blocks(texts, codes), least)
    found = found.select(*[_part("key", 2 - i, 21).alias(name) for i, name in enumerate("xyz")])
    first = pairs.select("a", "b", _code("a", 21).alias("x"), _code("b", 21).alias("y"))
    second = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), _code("b", 21).alias("z"))
    return found.join(first, ["x", "y"]).join(second, ["b", "z"]).select("a", "b", "c")


class Trie(NamedTuple):
    """A double-array trie: from a state, symbol s leads to ``base[state] + s`` if ``check`` there names the state.

    A word is its place in ``words``, written with ``digits`` bytes.
    """

    words: np.ndarray
    digits: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def walk(self, keys: np.ndarray, starts: int) -> Iterator[np.ndarray]:
        """Numbers of the phrases that begin at the first ``starts`` positions, those of two words and then those of three."""
        for _, found in self.matches(keys, np.arange(min(starts, len(keys)))):
            yield found

    def matches(self, keys: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions among ``at`` where phrases begin, and the phrases' numbers; those of two words and then those of three."""
        place = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        place = np.where(self.words[place] == keys, place, -1)
        state = np.zeros(len(at), np.int64)
        for step in range(3):
            inside = at + step < len(keys)
            at, state = at[inside], state[inside]
            for digit in reversed(range(self.digits)):
                word = place[at + step]
                following = self.base[state] + (word >> (8 * digit) & 255)
                ok = (word >= 0) & (self.check[following] == state)
                at, state = at[ok], following[ok]
            if step:
                found = self.phrase[state]
                yield at[found >= 0], found[found >= 0]


def _placed(parents: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for each parent (edges come sorted by parent) so that no two edges share a cell; and the number of cells."""
    random = np.random.default_rng(0)
    starts = np.flatnonzero(np.diff(parents, prepend=-1))
    sizes = np.diff(np.append(starts, len(parents)))
    bases = np.zeros(len(starts), np.int64)
    # Large parents stand side by side; smaller ones are tried anywhere between, larger first.
    large = np.flatnonzero(sizes > 64)
    bases[large] = 256 * np.arange(1, len(large) + 1)
    taken = np.zeros(max(len(parents) * 5 // 4, 256 * len(large)) + 1024, bool)
    taken[0] = True
    taken[np.repeat(bases, np.where(sizes > 64, sizes, 0)) + symbols[np.repeat(sizes > 64, sizes)]] = True
    for most, least in ((64, 17), (16, 5), (4, 2), (1, 1)):
        todo = np.flatnonzero((sizes >= least) & (sizes <= most))
        while len(todo):
            counts = sizes[todo]
            first = np.cumsum(counts) - counts
            edges = np.repeat(starts[todo] - first, counts) + np.arange(counts.sum())
            own = np.repeat(np.arange(len(todo)), counts)
            tried = random.integers(0, len(taken) - 256, len(todo))
            slots = tried[own] + symbols[edges]
            claims = np.full(len(taken), -1, np.int32)
            claims[slots] = own
            fits = np.logical_and.reduceat(~taken[slots] & (claims[slots] == own), first)
            taken[slots[fits[own]]] = True
            bases[todo[fits]] = tried[fits]
            if fits.mean() < 0.05:
                taken = np.concatenate([taken, np.zeros(len(taken) // 16 + 1024, bool)])
            todo = todo[~fits]
    return bases, len(taken)


def build_trie(phrases: np.ndarray) -> Trie:
    """Trie over rows of three word keys, the third 0 in phrases of two words."""
    words = np.unique(phrases)
    words = words[words != 0]
    digits = max(1, (len(words).bit_length() + 7) // 8)
    places = np.searchsorted(words, phrases)
    symbols = np.stack([(places[:, i] >> (8 * digit)).astype(np.uint8) for i in range(3) for digit in reversed(range(digits))], axis=1)
    sizes = np.where(phrases[:, 2] == 0, 2, 3) * digits
    nodes, total = np.zeros(len(phrases), np.int64), 1
    edges = []
    for depth in range(3 * digits):
        going = np.flatnonzero(sizes > depth)
        steps, child = np.unique(nodes[going] << 8 | symbols[going, depth], return_inverse=True)
        edges.append((steps >> 8, steps & 255, total + np.arange(len(steps))))
        nodes[going] = total + child
        total += len(steps)
    parents, labels, children = (np.concatenate(x) for x in zip(*edges, strict=True))
    bases, cells = _placed(parents, labels)
    base_of, cell_of = np.zeros(total, np.int64), np.zeros(total, np.int64)
    base_of[np.unique(parents)] = bases
    cell_of[children] = base_of[parents] + labels
    base, check, phrase = np.zeros(cells, np.int32), np.full(cells + 256, -1, np.int32), np.full(cells, -1, np.int32)
    base[cell_of] = base_of
    check[cell_of[children]] = cell_of[parents]
    phrase[cell_of[nodes]] = np.arange(len(phrases))
    return Trie(words, digits, base, check, phrase)


def _tallied(keys: np.ndarray, marks: np.ndarray, tries: int) -> Iterator[tuple]:
    """Text positions where a marked phrase may begin, as rows of ``_POSITIONS``: equal ones once, with their number.

    ``keys`` ends with two zeros, or with the two keys that follow the positions asked for.
    """
    a, b, c = (own[(keys[:-2] != 0) & (keys[1:-1] != 0)] for own in (keys[:-2], keys[1:-1], keys[2:]))
    c = np.where((c != 0) & _marked(marks, _places(a, b, c)), c, np.uint64(0))
    kept = (c != 0) | _marked(marks, _places(a, b))
    rows = np.stack([a[kept], b[kept], c[kept]])
    if not rows.size:
        return
    # Equal positions end up side by side; should others come between them, they only stay apart here.
    mixed = (rows[1] * np.uint64(0x9E3779B97F4A7C15) + rows[2]) >> np.uint64(32)
    rows = rows[:, np.argsort(rows[0] >> np.uint64(32) << np.uint64(32) | mixed)]
    first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)))
    counts = np.diff(first, append=rows.shape[1])
    a, b, c = rows[:, first]
    for trie, at in dealt(_places(a, b) % np.uint64(tries), tries):
        yield trie, packed_keys(a[at]), packed(b[at]), packed(c[at]), packed(counts[at])


def _met(texts: DataFrame, marks: np.ndarray, tries: int, seed: int) -> DataFrame:
    """The tallied positions of all texts where a marked phrase may begin, in blocks by trie."""
    sent = texts.sparkSession.sparkContext.broadcast(marks)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, LanguageKeys] = {}
        held: list[np.ndarray] = []
        for batch in batches:
            for keys in _key_lists(batch, hashes, seed):
                held.append(keys)
                if sum(map(len, held)) > GATHERED:
                    yield from blocks(held)
                    held = []
        yield from blocks(held)

    def blocks(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([*held, np.zeros(2, np.uint64)])
        for at in range(0, len(keys) - 2, GATHERED):
            yield table(list(_tallied(keys[at : at + GATHERED + 2], sent.value, tries)), _POSITIONS)

    return texts.mapInArrow(tally, "trie int, a binary, b binary, c binary, counts binary")


def _walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each trie's phrases, whose row comes before those of the text positions."""
    for _, rows in runs(batches, "trie"):
        phrases = next(rows)["phrases"]
        if phrases is None:  # these positions only share their marks with candidates
            continue
        phrases = np.array(phrases, np.int64)
        trie = build_trie(phrases.view(np.uint64))
        counts = np.zeros(len(phrases), np.int64)
        for row in rows:
            keys = np.stack([unpacked_keys(row["a"]), unpacked(row["b"], np.uint64), unpacked(row["c"], np.uint64)], axis=1)
            numbers = unpacked(row["counts"])
            for at, found in trie.matches(keys.ravel(), np.arange(0, keys.size, 3)):
                np.add.at(counts, found, numbers[at // 3])
        yield pa.RecordBatch.from_arrays([*map(pa.array, phrases.T.copy()), pa.array(counts)], ["a", "b", "c", "n"])


def _trie_counts(texts: DataFrame, candidates: DataFrame, seed: int) -> DataFrame:
    """Exact counts of ``candidates`` (a, b, c; c is 0 for pairs), by many tries of bounded size and one pass over the texts."""
    candidates = written(candidates, "candidates")
    tries = max(PARTS, -(-candidates.count() // TRIE_PHRASES))
    trie = (_place_of() % tries).cast("int").alias("trie")
    phrases = candidates.groupBy(trie).agg(F.collect_list(F.array("a", "b", "c")).alias("phrases"))
    met = _met(texts, _marks(_place_of("c"), candidates), tries, seed)
    both = met.unionByName(phrases, allowMissingColumns=True)
    both = both.repartition("trie").sortWithinPartitions("trie", F.col("phrases").isNull())
    return both.mapInArrow(_walked, "a long, b long, c long, n long")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with their text, and the lowest score over all places to cut them in two."""
    named = lambda key: words.select(F.col("key").alias(key), F.col("n").alias(f"n_{key}"), F.col("least.word").alias(f"word_{key}"), "least.lang")
    counts = phrases.where("c = 0").select("a", "b", "n")
    # Exact beyond 64 bits, up to counts of 10^15.
    ratio = lambda left, right: F.struct(
        F.expr(f"(cast(1000000 as decimal(7,0)) * cast(n as decimal(15,0)) * cast(n as decimal(15,0))) div (cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))").alias("score"),
        F.lit(0).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"),
    )
    pairs = phrases.where("c = 0").join(named("a"), "a").join(named("b").drop("lang"), "b")
    pairs = pairs.select("a", "b", "c", "n", "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), ratio("n_a", "n_b").alias("best"))
    triples = phrases.where("c <> 0").join(named("a"), "a").join(named("b").drop("lang", "n_b"), "b").join(named("c").drop("lang"), "c")
    triples = triples.join(counts.withColumnRenamed("n", "n_ab"), ["a", "b"])
    triples = triples.join(counts.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
    cuts = ratio("n_a", "n_bc"), ratio("n_ab", "n_c").withField("cut", F.lit(1))
    text = F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase")
    return pairs.unionByName(triples.select("a", "b", "c", "n", "lang", text, F.least(*cuts).alias("best")))


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, within_percent: int = 50, top: int = 2000
) -> DataFrame:
    """Each language's ``top`` phrases of two or three words that occur ``least`` times or more.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; words stand
    between blanks, and phrases within pieces.  A phrase scores a million times the square of its
    count ``a`` over the product of its parts' counts ``l`` and ``r``, rounded down, for the cut
    that scores lowest.  Phrases go that stand inside a longer one with at least
    ``within_percent`` of their occurrences.  Ties go to the higher count, then the smaller phrase.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's words) and ``score``.  Null and empty texts have no words; repeated rows count again.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for seed in count():  # another seed, should two words share a key
        every = written(_word_counts(texts, seed), "word-counts")
        if every.where("least <> greatest").isEmpty():
            break
    sizes = every.groupBy("least.lang").agg(F.sum("n").alias("total"))
    words = every.where(F.col("n") >= least)
    pairs = _frequent_pairs(texts, words, seed, least)
    candidates = pairs.withColumn("c", F.lit(0).cast("long")).unionByName(_frequent_triples(texts, pairs, seed, least))
    phrases = written(_trie_counts(texts, candidates, seed).where(F.col("n") >= least), "phrases")

    inside = phrases.where("c <> 0").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"), "n")
    inside = inside.groupBy("pair.a", "pair.b").agg(F.max("n").alias("longer")).withColumn("c", F.lit(0).cast("long"))
    kept = _scored(phrases, words).join(inside, ["a", "b", "c"], "left")
    kept = kept.where(F.col("longer").isNull() | (100 * F.col("longer") < within_percent * F.col("n")))
    kept = kept.select("lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", "best.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
