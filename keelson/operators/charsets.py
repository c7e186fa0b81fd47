"""Readable text from bytes of unknown charset.

Texts in UTF-8 give themselves away: hardly anything else with bytes above 127 is valid UTF-8.
They teach which characters follow each other in the table's own languages, and every text is
then read in each charset and kept in the one whose characters are the most likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Charsets that can be told apart, with Python's names for them; the first wins a tie.
CHARSETS = {"UTF-8": "utf-8", "windows-1252": "cp1252", "IBM850": "cp850", "UTF-16LE": "utf-16-le", "UTF-16BE": "utf-16-be"}

#: Characters below this count one by one, all others by their 4,096 neighbours.
SINGLE = 0x180
KINDS = SINGLE + (0x110000 >> 12)
#: Characters that are looked at together.
STRETCH = 1 << 20
#: Weight of a character's own frequency against its frequency after the one before.
OWN_WEIGHT = 10.0


def _pairs(text: str) -> Iterator[np.ndarray]:
    """Each character's kind with that of the one before (a line feed before the first), as one number, in stretches."""
    before = ord("\n")
    for at in range(0, len(text), STRETCH):
        codes = np.frombuffer(text[at : at + STRETCH].encode("utf-32-le"), "<u4").astype(np.int64)
        kinds = np.where(codes < SINGLE, codes, SINGLE + (codes >> 12))
        yield np.concatenate([[before], kinds[:-1]]) * KINDS + kinds
        before = kinds[-1]


def character_pairs(files: DataFrame, body: str = "body") -> np.ndarray:
    """How often each kind of character follows each other one, over all bodies that are plainly UTF-8.

    The counts have ``KINDS`` rows and columns, whatever the table's size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            for data in batch.column(0):
                try:
                    text = data.as_py().decode("utf-8")
                except UnicodeDecodeError:
                    continue
                for pairs in _pairs(text):
                    found, n = np.unique(pairs, return_counts=True)
                    total[found] += n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    # Latin letters in UTF-16 are valid UTF-8 too, with a zero byte each.
    plain = files.select(body).where(F.col(body).isNotNull() & ~F.contains(body, F.lit(b"\0")))
    rows = plain.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(KINDS * KINDS, np.int64)
    counts[rows["pair"]] = rows["n"]
    return counts.reshape(KINDS, KINDS)


def pair_scores(counts: np.ndarray) -> np.ndarray:
    """Log probability of each character after each other one, from the counts of :func:`character_pairs`."""
    # What was never seen is a letter rather than a sign, and a sign rather than a control character.
    unseen = np.array([0.1 if chr(i).isalpha() else 0.01 if chr(i).isprintable() else 0.001 for i in range(SINGLE)] + [0.01] * (KINDS - SINGLE))
    own = counts.sum(axis=0) + unseen
    own /= own.sum()
    scores = np.log((counts + OWN_WEIGHT * own) / (counts.sum(axis=1, keepdims=True) + OWN_WEIGHT))
    scores[:, SINGLE:] -= np.log(1 << 12)
    return scores.astype(np.float32).ravel()


def recognise(data: bytes, scores: np.ndarray) -> tuple[str, float, str]:
    """Charset of ``data``, by how much its log probability beats the next other reading, and the text."""
    readings: dict[str, tuple[float, str]] = {}
    for name, codec in CHARSETS.items():
        text = data.decode(codec, "replace")
        if text not in readings:
            readings[text] = (sum(float(scores[pairs].sum(dtype=np.float64)) for pairs in _pairs(text)), name)
    best, *others = sorted(readings, key=lambda text: -readings[text][0])
    score, name = readings[best]
    return name, score - readings[others[0]][0] if others else 0.0, best


def with_recognised_text(files: DataFrame, body: str = "body", counts: np.ndarray | None = None) -> DataFrame:
    """``files`` with ``detected_charset``, ``margin`` and ``text`` in place of the bytes in ``body``.

    ``margin`` is 0 or more: by how much the text's log probability exceeds that of the next best
    other text.  Bytes that are malformed in the charset become U+FFFD, an empty body is an empty
    text, and a null one gives nulls.  ``counts`` may come from :func:`character_pairs` of another
    table, for tables with little UTF-8 of their own.
    """
    scores = pair_scores(character_pairs(files, body) if counts is None else counts)
    kind = pa.struct([("detected_charset", pa.string()), ("margin", pa.float64()), ("text", pa.string())])

    def read(bodies: pa.Array) -> pa.Array:
        found = (None if data is None else recognise(data, scores) for data in bodies.to_pylist())
        return pa.array([x and dict(zip(kind.names, x, strict=True)) for x in found], kind)

    recognised = F.arrow_udf(read, "detected_charset string, margin double, text string")(F.col(body))
    others = [name for name in files.columns if name not in (body, *kind.names)]
    return files.select(*others, recognised.alias("_found")).select(*others, "_found.*")
