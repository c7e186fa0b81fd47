"""Sinks: newline-terminated text output, discard with a count, and audit taps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson.functions.time import utc_iso_millis
from keelson.sources.lines import read_text_files


def write_lines(df: DataFrame, line: str, path: str, mode: str = "errorifexists") -> None:
    """Write one line per row: its bytes followed by exactly one 0x0A.

    String lines are written as UTF-8 and binary lines byte for byte; nothing
    is quoted or escaped.  Each task writes its own file, so file count and
    line order follow the partitioning.
    """
    df.select(F.col(line).cast("string").alias("value")).write.mode(mode).option(
        "lineSep", "\n"
    ).text(path)


def read_written_lines(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Read a text folder back, split at 0x0A only; every other byte stays in its line."""
    return read_text_files(spark, path).select(F.col("line").cast("binary" if binary else "string").alias("line"))


def discard(df: DataFrame) -> int:
    """Evaluate every row, write nothing, and return how many rows passed."""
    obs = Observation("discard")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
    observed.write.format("noop").mode("overwrite").save()
    return int(obs.get["n_rows"])


def audit_messages(df: DataFrame, ts: str, value: str, level: str = "INFO") -> DataFrame:
    """One audit row per input row: ``value, level, message``.

    ``message`` is ``<yyyy-MM-ddTHH:mm:ss.SSSZ> value`` with the event time in
    UTC, sub-millisecond digits dropped.
    """
    message = F.concat(
        F.lit("<"), utc_iso_millis(ts), F.lit("Z> "), F.col(value).cast("string")
    )
    return df.select(F.col(value), F.lit(level).alias("level"), message.alias("message"))


def log_tap(
    df: DataFrame, ts: str, value: str, path: str, level: str = "INFO"
) -> DataFrame:
    """Write the audit messages of ``df`` as a Parquet table at ``path``; return ``df`` unchanged.

    On a stream, use :func:`keelson.live.jobs.audit_batches` in ``foreachBatch``.
    """
    audit_messages(df, ts, value, level).write.mode("errorifexists").parquet(path)
    return df


def lit_row(spark: SparkSession, **values: Column | int | str) -> DataFrame:
    """A one-row DataFrame of literal values (for reporting a scalar result)."""
    return spark.range(1).select(
        *[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in values.items()]
    )
