"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How this vocabulary's tokenizer splits text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Its only special token, whose string in a text becomes this one id.
END_OF_TEXT = ("<|endoftext|>", 50256)



class Vocabulary(NamedTuple):
    """The vocabulary as ranks and as the same tokenizer's settings, under 3 MB together."""

    ranks: bytes
    settings: str


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """Both files, read once by the caller and sent along with its tasks."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as settings:
        return Vocabulary(ranks.read(), settings.read())


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=known, special_tokens=dict([END_OF_TEXT]))


@lru_cache(maxsize=2)
def _tokenizer(settings: str, special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def encode(vocabulary: Vocabulary, text: str | None, special: bool = True) -> np.ndarray:
    """Ids (uint32) of a text, none for null; with ``special`` the special token's string is one id."""
    try:
        return _encoding(vocabulary.ranks).encode_to_numpy(
            text or "", allowed_special="all" if special else set(), disallowed_special=()
        )
    except ValueError:  # millions of spaces in a row are too many for this library's pattern search
        ids = _tokenizer(vocabulary.settings, special).encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text whose ids these are."""
    return _encoding(vocabulary.ranks).decode(ids)
