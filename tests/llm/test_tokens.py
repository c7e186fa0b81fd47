"""Token ids, packing, token counts and chat formatting, by exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelson.llm.chat import escape, format_conversations, read_turns, unescape
from keelson.llm.packing import pack_documents
from keelson.llm.token_counts import document_lengths
from keelson.llm.tokens import decode, encode, read_vocabulary

ODD = ["", "a", " \n\n x  y", "it's <|endoftext|> 12,5 € 日本語 👍🏽", "x" * 5000, " " * 3000 + "end"]


def test_ids_equal_the_tokenizer_settings_and_decode_back():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = read_vocabulary()
    for text in ODD:
        ids = encode(vocabulary, text).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert decode(vocabulary, ids) == text


def test_packing_places_every_token_once(spark):
    random.seed(2)
    texts = [*ODD, None] + ["word " * random.randint(0, 90) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(df, sequence_tokens=64).collect()
    vocabulary, used = read_vocabulary(), {}
    for row in rows:
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    lengths = {i: len(encode(vocabulary, text)) + 1 for i, text in enumerate(texts)}
    for i, length in lengths.items():
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(x[2] for x in own) == length and all(x[2] == 64 for x in own[1:])
        assert [x[1] for x in own] == [sum(y[2] for y in own[:k]) for k in range(len(own))]
    assert len(used) <= 1.05 * sum(lengths.values()) / 64 + 1
    assert pack_documents(df.limit(0)).count() == 0


def test_lengths_from_flat_files_across_blocks(spark, tmp_path):
    files = {"a": [5, 0, 0, 7, 8, 9, 4, 4, 4, 4, 4, 4, 4, 4, 4, 4, 4, 4, 4, 4, 0, 3], "b": [0], "c": [], "d": [1] * 30}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = document_lengths(spark, str(tmp_path), 0, block_bytes=16).collect()
    got = sorted((r.file[-1], r.document, r.start, r.n_tokens, r.ended) for r in rows)
    assert got == [
        ("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 17, True), ("a", 3, 21, 1, False),
        ("b", 0, 0, 0, True), ("d", 0, 0, 30, False),
    ]


@given(st.text(alphabet="<|\\>ab", max_size=12))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_turns_read_back_exactly(spark):
    # Made-up turns, some with text that looks like marks, one repeated, some with nulls.
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
        (1, 1, "assistant", "<\\|im_end|> fine\n"),
        (1, 1, "assistant", "<\\|im_end|> fine\n"),
        (2, None, None, None),
        (2, 0, "assistant", ""),
    ]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = sorted(read_turns(formatted).collect(), key=lambda r: (r.conv_id, r.position))
    assert [(r.conv_id, r.role, r.text) for r in back] == [(c, role or "", text or "") for c, _, role, text in turns]
    assert [r.trained_text for r in back] == ["", turns[1][3], turns[1][3], "", ""]
    assert [r.start for r in back] == [0, len(back[0].input_ids), len(back[0].input_ids) + len(back[1].input_ids), 0, 3]
