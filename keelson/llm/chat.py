"""Conversations as token sequences for training, with a loss mask.

Each turn becomes <|im_start|> role <|im_sep|> text <|im_end|>.  Roles and texts are
encoded by themselves and the marks are spliced in as ids beyond the vocabulary, so no
text can produce a mark.  For renderings as text, mark-like strings inside a text carry a
backslash: every ``<|`` or ``<\\...|`` gets one more, which reading back removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.tokens import decode, encode, read_vocabulary

MARKS = {50257: "<|im_start|>", 50258: "<|im_sep|>", 50259: "<|im_end|>"}
START, SEPARATOR, END = MARKS
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` without any ``<|``; :func:`unescape` restores it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """One row per turn with its stretch of the conversation's token sequence.

    Returns ``conversation_col``, ``position`` (the turn's number from 0, by ``turn_col``,
    then role and text), ``start`` (tokens before it), ``input_ids`` and ``loss_mask``, true
    on an assistant's text and the end mark behind it.  Joined in order of ``position``, the
    rows of a conversation are its sequence; they stay apart so that one of any length fits
    in memory.  Null roles and texts are empty; repeated rows are turns of their own; null
    turn numbers come first.
    """
    vocabulary = read_vocabulary(vocabulary_dir)

    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = [(role or "", text or "") for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]
        marks = {mark: np.array([mark], np.uint32) for mark in MARKS}
        parts = []
        for role, text in pairs:
            own = (encode(vocabulary, escape(x), special=False) for x in (role, text))
            parts += [marks[START], next(own), marks[SEPARATOR], next(own), marks[END]]
        edges = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
        trained = np.array([role == TRAINED_ROLE for role, _ in pairs], np.int32)
        change = np.zeros(edges[-1] + 1, np.int32)
        np.add.at(change, edges[3::5], trained)  # a text begins
        np.add.at(change, edges[5::5], -trained)  # its end mark is over
        ids = np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.int32)
        rows = pa.array(edges[::5])
        mask = np.cumsum(change)[:-1] > 0
        columns = [pa.ListArray.from_arrays(rows, pa.array(ids)), pa.ListArray.from_arrays(rows, pa.array(mask))]
        return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    formatted = F.arrow_udf(assemble, "struct<input_ids:array<int>,loss_mask:array<boolean>>").asNondeterministic()
    rows = turns.select(
        F.col(conversation_col),
        F.struct(F.col(turn_col), F.col(role_col), F.xxhash64(text_col)).alias("place"),
        formatted(F.col(role_col), F.col(text_col)).alias("own"),
    )
    order = Window.partitionBy(conversation_col).orderBy("place")
    before = F.sum(F.size("own.input_ids")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select(
        conversation_col, (F.row_number().over(order) - 1).alias("position"), F.coalesce(before, F.lit(0)).alias("start"), "own.*"
    )


def read_turns(formatted: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """``formatted`` with ``role``, ``text``, ``trained_text`` and ``n_chars`` (of the rendering) read back from the ids."""
    vocabulary = read_vocabulary(vocabulary_dir)

    def read(ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for own, mask in zip(ids.to_pylist(), masks.to_pylist(), strict=True):
            at = own.index(SEPARATOR)
            role, text = decode(vocabulary, own[1:at]), decode(vocabulary, own[at + 1 : -1])
            trained = decode(vocabulary, [x for x, used in zip(own, mask, strict=True) if used and x not in MARKS])
            chars = len(role) + len(text) + sum(map(len, MARKS.values()))
            rows.append({"role": unescape(role), "text": unescape(text), "trained_text": unescape(trained), "n_chars": chars})
        kinds = [("role", pa.string()), ("text", pa.string()), ("trained_text", pa.string()), ("n_chars", pa.int64())]
        return pa.array(rows, pa.struct(kinds))

    back = F.arrow_udf(read, "struct<role:string,text:string,trained_text:string,n_chars:long>").asNondeterministic()
    plain = formatted.drop("role", "text", "trained_text", "n_chars")
    return plain.withColumn("back", back("input_ids", "loss_mask")).select(*plain.columns, "back.*")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of equal conv_id; running hashes keep memory bounded for any length."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    conversation, state = None, None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)

    def row() -> tuple:
        n, turns, loss_chars, loss, chars = state
        return conversation, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    for read in batches:
        rows = []
        for own, role, text, trained, chars in zip(*(x.to_pylist() for x in read.columns), strict=True):
            if state is None or own != conversation:
                rows += [row()] if state else []
                conversation, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(trained)
            state[3].update(trained.encode())
            state[4] += chars
        yield batch(rows)
    yield batch([row()] if state else [])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), read them back and digest each.

    ``turns_sha256`` covers role and text of each turn, each followed by a line feed;
    ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask, joined.
    """
    back = read_turns(format_conversations(turns))
    ordered = back.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text", "trained_text", "n_chars").mapInArrow(
        _digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
