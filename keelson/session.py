"""Session-level helpers: where jobs keep their working files, and table loading."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``; on a
    cluster this must be a shared file system (HDFS, object store), so that a
    lost executor's work can be recovered from it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that write checkpoints, stream state or outputs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/keelson/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh work folder and return the written table.

    Later steps then start from files on the shared file system: nothing upstream
    runs twice, and a lost executor costs only its own tasks.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for range-split operators: the session's shuffle width."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def publish(df: DataFrame, path: str, kind: str = "parquet", parts: Sequence[str] = (), **options: str) -> None:
    """Write ``df`` beside ``path`` and rename the finished folder to it, so it is never there in part."""
    spark = df.sparkSession
    parent, name = path.rsplit("/", 1)
    attempt = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*parts).format(kind).options(**options).save(attempt)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (attempt, path))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not rename {attempt} to {path}")
