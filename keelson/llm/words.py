"""Byte-level word splitting shared by the text operators."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def spaced(text: bytes) -> bytes:
    """UTF-8 text with separators as spaces; byte positions stay those of ``text``."""
    return text.translate(_WORD_BYTES)


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return spaced(text).split()


def latin_words(spaced_text: bytes) -> list[str]:
    """Words of a text that went through :func:`spaced`, with one character for each byte.

    They are split as bytes, since some bytes of letters such as à would be white space as characters.
    """
    return [word.decode("latin-1") for word in spaced_text.split()]


def word_starts(spaced_text: bytes) -> np.ndarray:
    """Byte position of each word of a text that went through :func:`spaced`."""
    letters = np.frombuffer(b" " + spaced_text, np.uint8) != 32
    return np.flatnonzero(letters[1:] & ~letters[:-1])


def char_offsets(text: bytes, positions: np.ndarray) -> np.ndarray:
    """Code-point offsets of byte positions (each at a character start, or the end) of UTF-8 text."""
    leading = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(leading)])[positions]
