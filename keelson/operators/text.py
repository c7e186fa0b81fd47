"""Word histograms and line, word and byte statistics (the ``wc`` family).

Whole-file statistics are computed on each body at once: the number of
lines is the number of 0x0A bytes plus one for an unterminated last line, the
bytes are the body length and the words come from two regular-expression
counts.  No file is exploded into lines, so the statistics cost one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import (
    TOKEN_PATTERN,
    line_bytes,
    line_word_count,
    text_word_count,
    utf8_text,
    word_tokens,
)


def tokenize(
    df: DataFrame, text: str, keep: Sequence[str] = (), pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """One row per word token: ``*keep, token_pos, token`` (0-based position)."""
    return df.select(*keep, F.posexplode(word_tokens(text, pattern)).alias("token_pos", "token"))


def word_count(
    df: DataFrame, text: str, keys: Sequence[str | Column] = (), pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Occurrences of each word (optionally per key): ``*keys, word, n``."""
    words = df.select(*keys, F.explode(word_tokens(text, pattern)).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def file_text_stats(files: DataFrame, body: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """``n_lines, n_words, n_bytes`` of each body, counting lines with their terminator."""
    text = utf8_text(body)
    return files.select(*keep, F.octet_length(F.col(body)).cast("long").alias("n_bytes"), text.alias("_t")).select(
        *keep,
        (
            F.length("_t") - F.length(F.replace(F.col("_t"), F.lit("\n"), F.lit("")))
            + F.when((F.length("_t") > 0) & ~F.col("_t").endswith(F.lit("\n")), 1).otherwise(0)
        ).cast("long").alias("n_lines"),
        text_word_count("_t").alias("n_words"),
        "n_bytes",
    )


def line_text_stats(lines: DataFrame, line: str = "line", terminator_bytes: int = 1) -> DataFrame:
    """Per-line statistics of lines stored without their terminator."""
    return lines.withColumns(
        {
            "_wc_words": line_word_count(line),
            "_wc_bytes": line_bytes(line, terminator_bytes),
        }
    )


def text_stats_aggregates(words: str = "_wc_words", n_bytes: str = "_wc_bytes") -> list[Column]:
    """Mergeable line, word and byte totals (0 for empty input)."""
    return [
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(words), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.sum(n_bytes), F.lit(0)).cast("long").alias("n_bytes"),
    ]


def sum_text_stats(stats: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Add up per-file statistics (merge by addition)."""
    grouped = stats.groupBy(*keys) if keys else stats.groupBy()
    return grouped.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_words", "n_bytes")]
    )


def format_text_stats(stats: DataFrame) -> DataFrame:
    """Add ``report``: lines, words and bytes in decimal, joined by single spaces."""
    return stats.withColumn(
        "report", F.concat_ws(" ", F.col("n_lines"), F.col("n_words"), F.col("n_bytes"))
    )
