"""Spelling variants in a corpus: words that are one letter apart, and the common form of each.

Words are indexed by letter and position: for each of them, a bitset over the words that
have this letter there.  Reading a word letter by letter narrows such bitsets with plain
word-wide operations: one for the words that agree so far, and three for those that
differ once, by a replaced, an inserted or a deleted letter.

One edit leaves the first or the second half of a word as it was, so only words that share
a half are indexed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import written

#: Words indexed together; larger groups are compared in tiles of so many.
TILE = 1024
#: Words of a group that one task compares with each other or with as many others.
SHARE = 16 * TILE
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lettered(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word in a row, -1 behind its end, and the words' lengths."""
    sizes = np.array([len(word) for word in words], np.int64)
    letters = np.full((len(words), int(sizes.max(initial=0)) + 1), -1, np.int32)
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.int32)
    letters[np.arange(letters.shape[1]) < sizes[:, None]] = flat
    return letters, sizes


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    spare = -flags.shape[1] % 64
    return np.packbits(np.pad(flags, ((0, 0), (0, spare))), axis=1, bitorder="little").view(np.uint64)


class Index:
    """For each position and letter, the set of words that have it there."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        codes = codes.reshape(letters.shape)
        self.known = [_bits(codes[:, at] == np.arange(len(self.alphabet))[:, None]) for at in range(letters.shape[1])]
        self.by_size = {size: _bits((sizes == size)[None])[0] for size in np.unique(sizes).tolist()}
        self.none = np.zeros(self.known[0].shape[1], np.uint64)
        self.count = len(letters)

    def having(self, at: int, letters: np.ndarray) -> np.ndarray:
        """For each letter asked, the words with that letter at ``at``."""
        if not 0 <= at < len(self.known):
            return np.broadcast_to(self.none, (len(letters), len(self.none)))
        place = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where((self.alphabet[place] == letters)[:, None], self.known[at][place], np.uint64(0))

    def near(self, letters: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places (asked word, indexed word) of words exactly one edit apart; all asked words have ``size`` letters."""
        same = np.full((len(letters), len(self.none)), ~np.uint64(0))
        replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
        for at in range(size):
            here, after, before = (self.having(place, letters[:, at]) for place in (at, at + 1, at - 1))
            replaced = (replaced & here) | (same & ~here)
            longer = (longer | same) & after
            shorter = (shorter & before) | same
            same &= here
        sized = [self.by_size.get(size + more, self.none) for more in (0, 1, -1)]
        found = (replaced & sized[0]) | ((longer | same) & sized[1]) | (shorter & sized[2])
        rows = np.flatnonzero(found.any(axis=1))
        flags = np.unpackbits(found[rows].view(np.uint8), axis=1, bitorder="little", count=self.count)
        asked, own = np.nonzero(flags)
        return rows[asked], own


def near_pairs(asked: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``asked``, in ``words``) of all words exactly one inserted, deleted or replaced letter apart."""
    letters, sizes = lettered(asked)
    by_size = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()}
    for first in range(0, len(words), TILE):
        index = Index(*lettered(words[first : first + TILE]))
        for size, rows in by_size.items():
            if not any(size + more in index.by_size for more in (-1, 0, 1)):
                continue
            for at in range(0, len(rows), TILE):
                a, b = index.near(letters[rows[at : at + TILE]], size)
                yield rows[at + a], first + b


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows (meet, asks, answers, word, n), sorted by ``meet``; small groups share an index."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        asks, answers = (rows[x].to_numpy() for x in ("asks", "answers"))
        words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
        asked, own = np.flatnonzero(asks), np.flatnonzero(answers)
        for a, b in near_pairs([words[i] for i in asked], [words[i] for i in own]) if len(asked) and len(own) else ():
            a, b = asked[a], own[b]
            pairs = np.unique(np.stack([a, b]), axis=1)
            columns = [pa.array([words[i] for i in pairs[0]], pa.string()), pa.array([words[i] for i in pairs[1]], pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[pairs[1]])], ["word", "near", "near_n"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        meet = held["meet"].to_numpy()
        starts = (np.flatnonzero(np.diff(meet)) + 1).tolist()  # none while one group fills all rows
        done = 0
        for a, b in pairwise([*starts, len(meet) + TILE]):
            if b - done > TILE and a > done:  # the groups up to a fill an index
                yield from compare(held[done:a])
                done = a
        held = held[done:]
    if held is not None:
        yield from compare(held)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``, ``near_n``) of distinct words that differ by exactly one edit, in both directions.

    ``words`` has distinct ``word`` of two or more letters, and ``n``.
    """
    size = F.length("word")
    half = lambda n: F.floor(n / 2).cast("int")
    # Words of n letters meet those of n - 1 and of n + 1 letters; the shorter length names the halves.
    keys = [
        F.xxhash64(F.lit(side), n, part)
        for n in (size - 1, size)
        for side, part in enumerate((F.substring(F.col("word"), F.lit(1), half(n)), F.substring(F.col("word"), size - (n - half(n)) + 1, n - half(n))))
    ]
    met = written(words.select("word", "n", F.explode(F.array(*keys)).alias("key")), "word-halves")
    sizes = met.groupBy("key").count().where("count > 1")
    met = met.join(sizes, "key").withColumn("parts", F.ceil(F.col("count") / SHARE).cast("int"))
    # In a large group, each part of the words is compared with every part, itself included.
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    met = met.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    roles = F.array(
        F.struct(F.col("part").alias("row"), F.col("other").alias("column"), F.lit(True).alias("asks"), (F.col("part") == F.col("other")).alias("answers")),
        F.struct(F.col("other").alias("row"), F.col("part").alias("column"), F.lit(False).alias("asks"), F.lit(True).alias("answers")),
    )
    roles = F.filter(roles, lambda x: x.asks | (x.row != x.column))
    dealt = met.select("key", "word", "n", F.explode(roles).alias("role"))
    dealt = dealt.select(F.xxhash64("key", "role.row", "role.column").alias("meet"), "role.asks", "role.answers", "word", "n")
    dealt = dealt.repartition("meet").sortWithinPartitions("meet")
    return dealt.mapInArrow(_compared, "word string, near string, near_n long").distinct()


def common_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word with its common form and the root that forms lead to.

    ``words`` has distinct ``word`` and its count ``n``.  A word's ``form`` is its most frequent
    near word (ties: the smallest) if that is at least ``times`` as frequent, else null; ``root``
    follows forms to the last, and is the word itself where it has none.  Also returns
    ``n_near`` (0 for words without near words) and ``form_n``.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    )
    found = words.join(near, "word", "left").withColumn("frequent", -F.col("best.less") >= times * F.col("n"))
    form = F.when(F.col("frequent"), F.col("best.near")).alias("form")
    found = found.select("word", form, "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("frequent"), -F.col("best.less")).alias("form_n"))
    found = written(found, "forms")
    # Counts rise with each step, so there are no circles; each round doubles the steps taken.
    roots = written(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def lettered_words(text: Column, least: int) -> Column:
    """Runs of Latin letters with at least ``least`` of them, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{least},}}+"), 0)


def document_spellings(spark, data_dir: str, least: int = 7) -> DataFrame:
    """Common forms of the documents' words of seven or more letters that occur at least twice.

    Some occurrences lose a letter, picked by a checksum of document and word, as typing errors would.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(lettered_words(F.col("text"), least)).alias("run"))
    mark = F.crc32(F.concat("id", F.lit(":"), "run"))
    at = F.pmod(mark, F.length("run")).cast("int")
    cut = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.length("run")))
    words = runs.select(F.when(mark % 31 == 0, cut).otherwise(F.col("run")).alias("word")).where(F.length("word") >= least)
    return common_forms(written(words.groupBy("word").agg(F.count("*").alias("n")).where("n >= 2"), "words"))
