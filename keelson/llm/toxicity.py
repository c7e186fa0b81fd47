"""Toxicity of documents, judged on text restored from disguised spelling.

Writers hide words as ``1d10t``, ``i d i o t`` or ``idiooot``.  Each such stretch becomes
a lattice of the letters it may stand for, and a Viterbi search picks the likeliest
reading under a letter model counted over the whole corpus.  A logistic model over the
beginnings of the restored words then scores the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import written

#: Letters that digits and symbols stand for.
READINGS = dict(
    [("0", "o"), ("1", "il"), ("3", "e"), ("4", "a"), ("5", "s"), ("7", "t"), ("8", "b"), ("9", "g")]
    + [("@", "a"), ("$", "s"), ("!", "i"), ("|", "il"), ("+", "t")]
)
#: Prices, in nats beside those of the letter model.
READ, DROP, JOIN, BREAK, SHORTEN = 0.5, 10.0, 0.5, 4.0, 0.1

#: About so many labelled texts train the scores, drawn alike from all of them.
TRAINING_TEXTS = 20_000
FEATURES = 1000

_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+])(?:\s+(?:[^\W_]|[@$!|+])){2,}(?!\S)")
_MARKS = ".,;:?\"'()[]{}<>*#%&~^`=-_/\\"
_RUN = re.compile(r"(.)\1{3,}", re.DOTALL)
#: Characters of a token that are decoded together; text without spaces may be one long token.
STRETCH = 1000
_LETTERS = bytes(b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256))


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(27**3, np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.large_binary()):
            ids = np.frombuffer(b"\0\0" + (text.as_py() or b"").translate(_LETTERS) + b"\0", np.uint8).astype(np.int32)
            total += np.bincount(ids[:-2] * 729 + ids[1:-1] * 27 + ids[2:], minlength=27**3)
    codes = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total[codes])], ["code", "n"])


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Price (negative log probability) of each letter after two others; 0 stands for any other character.

    Counted over all texts; only sums for at most 27^3 letter triples reach the caller.
    """
    counts = docs.select(F.col(text_col)).mapInArrow(_trigrams, "code long, n long").groupBy("code").agg(F.sum("n"))
    model = np.full(27**3, 0.1)
    for code, n in counts.collect():
        model[code] += n
    model = model.reshape(27, 27, 27)
    return -np.log(model / model.sum(axis=2, keepdims=True))


def lattice(text: str) -> list[list[tuple[str, float]]]:
    """For each character, the letters it may stand for and their prices."""
    options = []
    for at, char in enumerate(text):
        stretched = text[at - 1 : at] == char and char in (text[at - 2 : at - 1], text[at + 1 : at + 2])
        if char in READINGS:
            options.append([*((letter, READ) for letter in READINGS[char]), ("", SHORTEN if stretched else DROP)])
        elif not char.isalnum():
            options.append([("", JOIN), (" ", BREAK)])
        elif stretched:
            options.append([(char, 0.0), ("", SHORTEN)])
        else:
            options.append([(char, 0.0)])
    return options


def likeliest(options: list[list[tuple[str, float]]], letters: np.ndarray) -> str:
    """The cheapest path through a lattice, by Viterbi search over the last two letters."""
    paths = {(0, 0): (0.0, None)}
    for choices in options:
        following: dict = {}
        for (a, b), (price, path) in paths.items():
            for char, own in choices:
                c = ord(char) - 96 if "a" <= char <= "z" else 0
                state = (b, c) if char else (a, b)
                total = price + own + (letters[a, b, c] if char else 0.0)
                if state not in following or total < following[state][0]:
                    following[state] = (total, (path, char) if char else path)
        paths = following
    _, path = min(((price + letters[a, b, 0], path) for (a, b), (price, path) in paths.items()), key=lambda x: x[0])
    found = []
    while path:
        path, char = path
        found.append(char)
    return "".join(reversed(found))


def _bare(token: str) -> str:
    """``token`` without a repeated symbol at either end."""
    first, end = token[:1], token[-1:]
    if token[1:2] == first and not first.isalnum():
        token = token.lstrip(first)
    if token[-2:-1] == end and not end.isalnum():
        token = token.rstrip(end)
    return token


class Restorer(dict):
    """Restored words by lower-cased token; most tokens are plain words and stay as they are."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters

    def __missing__(self, token: str) -> tuple[str, ...]:
        # Repeated symbols at the ends may be punctuation or letters, so both readings count.
        parts = {token.strip(_MARKS), _bare(token).strip(_MARKS)}
        found = tuple({word for part in parts for word in self._read(part)})
        if len(token) <= 64:
            if len(self) > 300_000:
                self.clear()
            self[token] = found
        return found

    def _read(self, word: str) -> list[str]:
        if word.isalpha() and not re.search(r"(.)\1\1", word):
            return [word]
        word = _RUN.sub(r"\1\1\1", word)  # more of the same changes no reading
        readable = any(char in READINGS for char in word) and all(char in READINGS or not char.isalnum() for char in word)
        if readable or re.search(r"[^\W\d_]", word):
            parts = (word[at : at + STRETCH] for at in range(0, len(word), STRETCH))
            return [found for part in parts for found in likeliest(lattice(part), self.letters).split()]
        return []

    def words(self, text: str | None) -> set[str]:
        """Distinct restored words of a text."""
        lower = _SPACED.sub(lambda m: likeliest(lattice(" ".join(m[0].split())), self.letters), (text or "").lower())
        return {word for token in set(lower.split()) for word in self[token]}


def features(word: str) -> set[str]:
    """Beginnings of a word, and the word itself with an end mark."""
    return {word[:4], word[:5], word[:6], word[:7], word + "$"}


class ToxicityModel(NamedTuple):
    letters: np.ndarray
    places: dict[str, int]
    weights: np.ndarray
    offset: float


class Measure(dict):
    """Places of a word's known features, by word."""

    def __init__(self, places: dict[str, int]):
        self.places = places

    def __missing__(self, word: str) -> list[int]:
        found = [self.places[feature] for feature in features(word) if feature in self.places]
        if len(word) <= 64:
            if len(self) > 300_000:
                self.clear()
            self[word] = found
        return found

    def values(self, words: set[str]) -> np.ndarray:
        """How many distinct words have each feature, damped; the last value is the text's size."""
        found = [place for own in map(self.__getitem__, words) if own for place in own]
        values = np.log1p(np.bincount(found, minlength=len(self.places) + 1)) if found else np.zeros(len(self.places) + 1)
        values[-1] = math.log1p(len(words)) / 3
        return values


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {False: Counter(), True: Counter()}
    for batch in batches:
        for toxic, words in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            counts[toxic].update({feature for word in words for feature in features(word)})
    names = list(counts[False] | counts[True])
    columns = [names, [counts[False][x] for x in names], [counts[True][x] for x in names]]
    kinds = [pa.string(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["feature", "clean", "toxic"])


def _fit(values: np.ndarray, toxic: np.ndarray, rounds: int = 300, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam on all rows at once, in single precision throughout."""
    weights, mean, square = (np.zeros(values.shape[1] + 1, np.float32) for _ in range(3))
    for turn in range(1, rounds + 1):
        error = (1 / (1 + np.exp(-np.clip(values @ weights[:-1] + weights[-1], -30, 30))) - toxic) / len(toxic)
        slope = np.append(error @ values + np.float32(1e-4) * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel | None:
    """Model from all texts (letters) and about ``TRAINING_TEXTS`` labelled ones (scores).

    ``labels`` has ``id_col`` and ``label_col`` (0, 1 or null for unknown).  None if they
    name no toxic or no clean text.
    """
    letters = letter_model(docs, text_col)
    labels = labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) == 1).alias("toxic"))
    share = min(1.0, TRAINING_TEXTS / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)

    def restore(texts: pa.Array) -> pa.Array:
        restorer = Restorer(letters)
        return pa.array([sorted(restorer.words(text)) for text in texts.to_pylist()], pa.list_(pa.string()))

    chosen = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(labels), id_col)
    words = F.arrow_udf(restore, "array<string>").asNondeterministic()("text")
    chosen = written(chosen.select("toxic", words.alias("words")), "labelled-words")
    sizes = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None

    # The features most typical of toxic texts, by the difference of two shares over its deviation.
    counts = chosen.mapInArrow(_feature_counts, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1")
    mean = (F.col("clean") + F.col("toxic")) / (sizes[False] + sizes[True])
    gap = F.col("toxic") / sizes[True] - F.col("clean") / sizes[False]
    deviation = F.sqrt(mean * (1 - mean) * (1 / sizes[True] + 1 / sizes[False]) + 1e-12)
    best = counts.orderBy(F.desc(gap / deviation), "feature").limit(FEATURES).collect()
    places = {row["feature"]: at for at, row in enumerate(best)}

    def measure(words: pa.Array) -> pa.Array:
        own = Measure(places)
        return pa.array([own.values(set(x)) for x in words.to_pylist()], pa.list_(pa.float32()))

    rows = chosen.select("toxic", F.arrow_udf(measure, "array<float>")("words").alias("values")).toArrow()
    values = rows["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(places) + 1)
    weights, offset = _fit(values, rows["toxic"].to_numpy().astype(np.float32))
    return ToxicityModel(letters, places, weights, offset)


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic; null and empty texts are scored as texts without words.

    Without a model, for want of labels, all scores are 0.
    """
    if model is None:
        return F.lit(0.0)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer, measure = Restorer(model.letters), Measure(model.places)
        for texts in batches:
            values = [measure.values(restorer.words(text)) @ model.weights for text in texts.to_pylist()]
            yield pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, x + model.offset)))) for x in values], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def scored_documents(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), train_toxicity(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
