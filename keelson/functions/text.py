"""Text expressions: decoding, word rules and line statistics.

Two word rules coexist, as in the classic command-line tools:

- *word tokens* (word histograms): lower-case with full Unicode case mapping,
  then maximal runs of ASCII letters, digits and ``_``; everything else,
  accented letters included, separates words.
- *wc words* (line statistics): maximal runs of non-white characters, where
  white space is exactly space, tab, newline, vertical tab, form feed and
  carriage return.  A line that starts with white space and holds a
  non-white character counts one extra word, which is what splitting on
  ``\\s+`` with a leading empty piece gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the wc word rule: space, tab, LF, VT, FF, CR.
WHITE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# The same set without LF, for white space that starts a line.
LEADING_WHITE_CLASS = "[ \\t\\x0B\\f\\r]"
DARK_CLASS = "[^ \\t\\n\\x0B\\f\\r]"
# Word tokens after lower-casing.
TOKEN_PATTERN = "[a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, turning each maximal ill-formed sequence into U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def decode_text(binary: Column | str, charset: str = "UTF-8") -> Column:
    """Bytes to text in ``charset``.

    UTF-8 replaces malformed input with U+FFFD.  Other charsets use Spark's
    ``decode``, which accepts US-ASCII, ISO-8859-1 and the UTF-16/32 forms
    and raises on malformed input unless the session sets
    ``spark.sql.legacy.codingErrorAction`` (and, for other JVM charsets,
    ``spark.sql.legacy.javaCharsets``); this library never sets them.
    """
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return utf8_text(binary)
    return F.decode(_col(binary), charset)


def encode_text(text: Column | str, charset: str = "UTF-8") -> Column:
    """Text to bytes in ``charset`` (UTF-8 directly, others through Spark's ``encode``)."""
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return utf8_bytes(text)
    return F.encode(_col(text), charset)


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 encoding of a string column."""
    return _col(text).cast("binary")


def word_tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of lower-cased word tokens of ``text`` in order of appearance."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def line_word_count(line: Column | str) -> Column:
    """wc words of a single line (given without its terminator)."""
    c = _col(line)
    runs = F.regexp_count(c, F.lit(DARK_CLASS + "+"))
    indented = c.rlike("^" + LEADING_WHITE_CLASS + "+" + DARK_CLASS)
    return (runs + F.when(indented, 1).otherwise(0)).cast("long")


def text_word_count(text: Column | str) -> Column:
    """wc words of a whole text split into newline-terminated elements.

    Runs of non-white characters never cross a newline, so they are counted on
    the whole text at once; the extra word of each indented element is a match
    of leading white space that begins the text or follows a newline.
    """
    c = _col(text)
    runs = F.regexp_count(c, F.lit(DARK_CLASS + "+"))
    indented = F.regexp_count(c, F.lit("(?<![^\\n])" + LEADING_WHITE_CLASS + "+" + DARK_CLASS))
    return (runs + indented).cast("long")


def line_bytes(line: Column | str, terminator_bytes: int = 1) -> Column:
    """UTF-8 length of a line plus its terminator."""
    return (F.octet_length(_col(line)) + F.lit(terminator_bytes)).cast("long")


def split_pattern_pieces(text: Column | str, pattern: str) -> Column:
    """Pieces of ``text`` between matches of ``pattern``, empty pieces dropped."""
    return F.filter(F.split(_col(text), pattern, -1), lambda p: p != F.lit(""))
