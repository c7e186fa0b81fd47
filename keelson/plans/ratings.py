"""Jobs over support ratings (``ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import split_pattern_pieces
from keelson.operators import keyed, ordering
from keelson.operators.numbering import desc
from keelson.operators.windows import reify_window
from keelson.session import read_table

# Comma with optional white space (space, tab, LF, VT, FF, CR) around it.
COMMA_PATTERN = "[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r]*"


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def score_as_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score keyed by itself."""
    return keyed.key_by_self(ratings(spark, data_dir), "score")


SCORE_AS_KEY_SQL = "SELECT score AS key, score AS value FROM ratings"


def ratings_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings ordered by subject (binary order), with positions."""
    df = ratings(spark, data_dir).select("subject", "rating_id", "score")
    out = ordering.sort_with_positions(df, ["subject", "rating_id", "score"])
    return out.select("pos", "subject", "rating_id", "score")


RATINGS_BY_SUBJECT_SQL = """
SELECT row_number() OVER (ORDER BY subject, rating_id, score) AS pos, subject, rating_id, score FROM ratings
"""


def ratings_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings ordered by score, highest first and nulls last, with positions."""
    df = ratings(spark, data_dir).select("score", "rating_id", "subject")
    out = ordering.sort_with_positions(df, [desc("score"), "rating_id", "subject"])
    return out.select("pos", "score", "rating_id", "subject")


RATINGS_BY_SCORE_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, rating_id, subject) AS pos, score, rating_id, subject
FROM ratings
"""


def subject_score_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: count, mean and population variance of the non-null scores."""
    out = keyed.combine_per_key(ratings(spark, data_dir), ["subject"], *keyed.mean_and_variance("score"))
    return out.select(
        "subject", F.col("n").cast("long").alias("n"), F.col("mean").alias("mean_score"), F.col("var").alias("var_score")
    )


SUBJECT_SCORE_MOMENTS_SQL = """
SELECT subject, CAST(count(score) AS BIGINT) AS n, avg(score) AS mean_score, var_pop(score) AS var_score
FROM ratings GROUP BY subject
"""


def comment_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment split at commas into non-empty pieces, numbered from 1."""
    df = ratings(spark, data_dir).where(F.col("comment").isNotNull())
    pieces = df.select("rating_id", split_pattern_pieces("comment", COMMA_PATTERN).alias("_p"))
    return pieces.select("rating_id", F.posexplode("_p").alias("_i", "piece")).select(
        "rating_id", (F.col("_i") + 1).cast("int").alias("piece_pos"), "piece"
    )


COMMENT_PIECES_SQL = """
SELECT rating_id, CAST(i AS INTEGER) AS piece_pos, pieces[i] AS piece
FROM (SELECT rating_id, pieces, unnest(generate_series(1, len(pieces))) AS i
      FROM (SELECT rating_id,
                   list_filter(regexp_split_to_array(comment, '[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r]*'),
                               lambda x: x <> '') AS pieces
            FROM ratings WHERE comment IS NOT NULL))
"""


def ratings_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and user id in plain decimal, null written as 'null'."""
    df = ratings(spark, data_dir)
    return df.select(
        "rating_id",
        F.coalesce(F.col("score").cast("string"), F.lit("null")).alias("score_text"),
        F.coalesce(F.col("user_id").cast("string"), F.lit("null")).alias("user_text"),
    )


RATINGS_AS_TEXT_SQL = """
SELECT rating_id, coalesce(CAST(score AS VARCHAR), 'null') AS score_text,
       coalesce(CAST(user_id AS VARCHAR), 'null') AS user_text
FROM ratings
"""


def top_subjects_by_mean_score(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k subjects with the highest mean valid score (each rating counted once)."""
    valid = ratings(spark, data_dir).where(F.col("score").between(0, 10)).select("rating_id", "subject", "score")
    once = valid.dropDuplicates(["rating_id"])
    per_subject = once.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score")
    )
    return ordering.top_k(per_subject, [desc("mean_score"), "subject"], k).select(
        "rank", "subject", "n", "mean_score"
    )


TOP_SUBJECTS_BY_MEAN_SCORE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, subject) AS INTEGER) AS rank, subject, n, mean_score
FROM (SELECT subject, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean_score
      FROM (SELECT DISTINCT rating_id, subject, score FROM ratings WHERE score BETWEEN 0 AND 10)
      GROUP BY subject)
ORDER BY mean_score DESC, subject LIMIT 5
"""


def rating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating's time and its day-long windows (every 12 hours) as columns."""
    return reify_window(ratings(spark, data_dir), "rated_at", "1 day", "12 hours", keep=["rating_id"])


RATING_WINDOWS_SQL = """
SELECT rating_id, rated_at AS ts,
       to_timestamp((s * 43200)::DOUBLE) AS window_start, to_timestamp((s * 43200 + 86400)::DOUBLE) AS window_end,
       CAST(NULL AS BIGINT) AS pane_index
FROM (SELECT rating_id, rated_at, epoch_us(rated_at) // 43200000000 - k AS s
      FROM ratings, (SELECT unnest([0, 1]) AS k))
"""
