"""The site's endpoints, found in the paths that were requested."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.access_log import access_log, is_error, route
from keelson.session import written


def endpoints(paths: DataFrame, most: int = 50) -> DataFrame:
    """``paths`` (one row for each list of ``segments``) with the ``endpoint`` that each belongs to.

    Paths are followed from the left.  Where more than ``most`` different segments come next, they
    are taken for values of a parameter and written as ``*``.  A group of at most ``most`` paths can
    have no further parameter and is finished at once, so there are only as many steps as large
    groups go deep, however long single paths are.
    """
    ongoing, finished, level = paths.withColumn("endpoint", F.lit("")), [], 0
    while True:
        following, rest = F.get("segments", F.lit(level)), F.slice("segments", level + 1, 2**31 - 1)
        groups = ongoing.groupBy("endpoint").agg(F.count_distinct(following).alias("_next"), F.count(F.lit(1)).alias("_paths"))
        is_last = (F.col("_paths") <= most) | following.isNull()
        segment = F.when(is_last, F.array_join(rest, "/")).when(F.col("_next") > most, "*").otherwise(following)
        endpoint = F.when(following.isNull(), F.col("endpoint")).otherwise(F.concat("endpoint", F.lit("/"), segment))
        step = ongoing.join(groups, "endpoint").select(*paths.columns, endpoint.alias("endpoint"), is_last.alias("_last"))
        step = written(step, "endpoints")
        finished.append(step.where("_last").drop("_last"))
        ongoing, level = step.where("not _last").drop("_last"), level + 1
        if ongoing.isEmpty():
            return reduce(DataFrame.union, finished)


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths, requests and error percentage of each endpoint, its parameters written as ``*``."""
    segments = F.regexp_extract_all(route(), F.lit("[^/]+"), F.lit(0)).alias("segments")
    failed = F.count_if(is_error()).alias("n_failed")
    paths = access_log(spark, data_dir).where("path is not null").groupBy(segments).agg(F.count(F.lit(1)).alias("n"), failed)
    found = endpoints(written(paths, "paths")).groupBy(F.when(F.col("endpoint") == "", "/").otherwise(F.col("endpoint")).alias("endpoint"))
    health = found.agg(F.count(F.lit(1)).alias("n_paths"), F.sum("n").alias("n_requests"), F.sum("n_failed").alias("n_failed"))
    return health.select("endpoint", "n_paths", "n_requests", (F.lit(100.0) * F.col("n_failed") / F.col("n_requests")).alias("percent_failed"))
