"""Jobs over browsing sessions (``sessions``: each with its viewed page ids)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import keyed
from keelson.session import read_table


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions")


def session_clients(spark: SparkSession, data_dir: str, side: str = "key") -> DataFrame:
    """Sessions as client-to-session pairs, keeping one side."""
    return keyed.keys_values(sessions(spark, data_dir), "client_ip", "session_id", side)


SESSION_CLIENTS_SQL = "SELECT client_ip AS key, CAST(NULL AS BIGINT) AS value FROM sessions"


def session_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per viewed page of each session, keeping the session and its start."""
    return keyed.flatten_kv(sessions(spark, data_dir), ["session_id", "started_at"], "page_ids", "page_id")


SESSION_PAGES_SQL = "SELECT session_id, started_at, unnest(page_ids) AS page_id FROM sessions"


def session_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewed page labelled ``client_ip/page_id``."""
    return keyed.flatten_kv_map(
        sessions(spark, data_dir),
        ["client_ip"],
        "page_ids",
        lambda client, page: F.concat(client, F.lit("/"), page.cast("string")),
        keep=["session_id"],
        name="visit",
    )


SESSION_VISITS_SQL = """
SELECT session_id, client_ip || '/' || CAST(page_id AS VARCHAR) AS visit
FROM (SELECT session_id, client_ip, unnest(page_ids) AS page_id FROM sessions)
"""


def page_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All viewed pages as one bag, with their 0-based place in their list."""
    out = keyed.flatten_values(sessions(spark, data_dir), "page_ids", item="page_id")
    return out.select(F.col("pos").cast("int").alias("pos"), "page_id")


PAGE_POSITIONS_SQL = """
SELECT CAST(i - 1 AS INTEGER) AS pos, page_ids[i] AS page_id
FROM (SELECT page_ids, unnest(generate_series(1, len(page_ids))) AS i FROM sessions WHERE page_ids IS NOT NULL)
"""


def page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two steps run as one: unnest the page lists, then count each page."""
    step = keyed.chain(
        lambda df: keyed.flatten_kv(df, ["session_id", "started_at"], "page_ids", "page_id"),
        lambda df: keyed.count_per_element(df, ["page_id"]),
    )
    return sessions(spark, data_dir).transform(step)


PAGE_POPULARITY_SQL = """
SELECT page_id, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(page_ids) AS page_id FROM sessions) GROUP BY page_id
"""
