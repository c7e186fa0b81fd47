"""Table jobs over the live line feed (``feed_lines``: one row per received line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import utf8_bytes
from keelson.operators import ordering
from keelson.operators import text as wc
from keelson.operators.numbering import desc
from keelson.operators.windows import window_column
from keelson.session import new_work_dir, read_table
from keelson.sources import sinks

# Words of a line in DuckDB: lower-case, then runs of ASCII letters, digits and '_'.
WORDS_SQL = "regexp_extract_all(lower(line), '[a-z0-9_]+')"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def written_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every feed line as a newline-terminated text line; return the folder read back."""
    path = out or new_work_dir(spark, "feed-text")
    sinks.write_lines(feed_lines(spark, data_dir), "line", path)
    return sinks.read_written_lines(spark, path)


WRITTEN_FEED_SQL = "SELECT line FROM feed_lines"


def encoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed line as its UTF-8 bytes."""
    return feed_lines(spark, data_dir).select("conn_id", "seq", utf8_bytes("line").alias("line_bytes"))


ENCODED_FEED_SQL = "SELECT conn_id, seq, encode(line) AS line_bytes FROM feed_lines"


def feed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lower-cased word token of each feed line, with its position."""
    out = wc.tokenize(feed_lines(spark, data_dir), "line", keep=["conn_id", "seq"])
    return out.select("conn_id", "seq", F.col("token_pos").cast("int").alias("token_pos"), "token")


FEED_TOKENS_SQL = f"""
SELECT conn_id, seq, CAST(i - 1 AS INTEGER) AS token_pos, words[i] AS token
FROM (SELECT conn_id, seq, words, unnest(generate_series(1, len(words))) AS i
      FROM (SELECT conn_id, seq, {WORDS_SQL} AS words FROM feed_lines))
"""


def top_feed_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words of the feed, ties by word."""
    counts = wc.word_count(feed_lines(spark, data_dir).select("line"), "line")
    return ordering.top_k(counts, [desc("n"), "word"], k).select("rank", "word", "n")


FEED_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest({WORDS_SQL}) AS word FROM feed_lines) GROUP BY word
"""

TOP_FEED_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({FEED_WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 20
"""


def hourly_feed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per whole UTC hour of arrival."""
    df = feed_lines(spark, data_dir).select(window_column("arrived_at", "1 hour").alias("_w"), "line")
    out = wc.word_count(df, "line", keys=["_w"])
    return out.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "word", "n"
    )


HOURLY_FEED_WORD_COUNT_SQL = f"""
SELECT to_timestamp((h * 3600)::DOUBLE) AS window_start, to_timestamp((h * 3600 + 3600)::DOUBLE) AS window_end,
       word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT epoch_us(arrived_at) // 3600000000 AS h, unnest({WORDS_SQL}) AS word FROM feed_lines)
GROUP BY h, word
"""

# wc-style statistics of the feed, used by the stream jobs' checks.
_DARK = "[^ \\t\\n\\x0B\\f\\r]"
FEED_LINE_WORDS_SQL = (
    f"(length(regexp_replace(line, '{_DARK}+', 'x', 'g')) - length(regexp_replace(line, '{_DARK}+', '', 'g'))"
    f" + CASE WHEN regexp_matches(line, '^[ \\t\\x0B\\f\\r]+{_DARK}') THEN 1 ELSE 0 END)"
)


def text_stats_per_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """wc lines, words and bytes per feed connection, with the report line."""
    per_line = wc.line_text_stats(feed_lines(spark, data_dir).select("conn_id", "line"), "line")
    totals = per_line.groupBy("conn_id").agg(*wc.text_stats_aggregates())
    return wc.format_text_stats(totals)


TEXT_STATS_PER_CONNECTION_SQL = f"""
SELECT conn_id, n_lines, n_words, n_bytes,
       CAST(n_lines AS VARCHAR) || ' ' || CAST(n_words AS VARCHAR) || ' ' || CAST(n_bytes AS VARCHAR) AS report
FROM (SELECT conn_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum({FEED_LINE_WORDS_SQL}) AS BIGINT) AS n_words,
             CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS n_bytes
      FROM feed_lines GROUP BY conn_id)
"""
