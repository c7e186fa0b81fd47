"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's neighbours on the smallest node it knows (first the
larger neighbours, then the smaller ones), so path lengths shrink geometrically and
no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import written


def _contract(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (a, b)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
    large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    large = large.where("a <> b")
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.unionByName(lowest.withColumnRenamed("low", "b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every linked node but the smallest ones.

    ``links`` has two comparable columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Nodes missing from the result are their own component.
    """
    links = written(links.where("a <> b").distinct(), "links")
    before, after = None, _state(links)
    while after[0] and before != after:
        links = written(_contract(links), "links")
        before, after = after, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
