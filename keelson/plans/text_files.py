"""Jobs over stored text files (``raw_files``: one row per file with its exact bytes).

The line jobs split each body at 0x0A inside the task that read it.  Line
numbers (and the stride sample) come from a prefix sum over per-file line
counts, so lines are never shuffled; sorting uses range buckets so that no
single task sees all lines.  Jobs that write output put it in a fresh folder
under the session's shared work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import utf8_text
from keelson.operators import ordering
from keelson.operators import text as wc
from keelson.session import new_work_dir, read_table
from keelson.sources import lines as L
from keelson.sources import sinks


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every file with its file, position and byte offset."""
    return L.split_lines(raw_files(spark, data_dir), with_offsets=True)


def blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored file as an opaque byte record with its length."""
    return L.binary_records(raw_files(spark, data_dir))


BLOBS_SQL = "SELECT file_id, path, body, CAST(octet_length(body) AS BIGINT) AS n_bytes FROM raw_files"


def sampled_lines(spark: SparkSession, data_dir: str, start: int = 1, skip: int = 3) -> DataFrame:
    """Systematic sample of all lines in (file, position) order."""
    numbered = L.number_file_lines(raw_files(spark, data_dir), name="_n")
    pos = F.col("_n") - F.lit(1)
    kept = numbered.where((pos >= start) & (((pos - F.lit(start)) % F.lit(skip)) == 0))
    return kept.select(pos.alias("pos"), "file_id", "line_pos", "line")


def decoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each body as UTF-8 text, malformed bytes replaced by U+FFFD."""
    return raw_files(spark, data_dir).select("file_id", utf8_text("body").alias("text"))


def copy_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Copy every line of the files, newline-terminated, to a text folder.

    Returns the copied lines; the folder read back at 0x0A holds the same
    multiset of lines.
    """
    path = out or new_work_dir(spark, "copied-lines")
    lines = L.split_lines(raw_files(spark, data_dir))
    sinks.write_lines(lines, "line", path)
    return lines


def _materialize(df: DataFrame, path: str, order: str, text_col: str) -> DataFrame:
    """Write rows as Parquet, then their text lines in ``order``; return the rows."""
    df.write.mode("errorifexists").parquet(f"{path}/rows")
    rows = df.sparkSession.read.parquet(f"{path}/rows")
    sinks.write_lines(rows.orderBy(order), text_col, f"{path}/text")
    return rows


def numbered_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Number all lines from 1 in (file, position) order, as ``nl -ba`` does.

    ``numbered`` is the number, a tab and the line decoded as UTF-8.  The rows
    are written as Parquet and the numbered lines as text under ``out``.
    """
    path = out or new_work_dir(spark, "numbered-lines")
    numbered = L.number_file_lines(raw_files(spark, data_dir), name="n").select(
        "n",
        "file_id",
        "line_pos",
        F.concat(F.col("n").cast("string"), F.lit("\t"), utf8_text("line")).alias("numbered"),
    )
    return _materialize(numbered, path, "n", "numbered")


def sorted_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All lines sorted by their bytes (unsigned), duplicates kept, with positions.

    File and position break ties, so a line repeated a million times is still
    spread over many tasks.
    """
    path = out or new_work_dir(spark, "sorted-lines")
    lines = L.split_lines(raw_files(spark, data_dir))
    ranked = ordering.sort_with_positions(lines, ["line", "file_id", "line_pos"]).select("pos", "line")
    return _materialize(ranked, path, "pos", "line")


def file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased ASCII word over all files."""
    files = raw_files(spark, data_dir).select(utf8_text("body").alias("text"))
    return wc.word_count(files, "text")


def total_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, word and byte totals over all files, as ``wc`` counts them."""
    per_file = wc.file_text_stats(raw_files(spark, data_dir).select("body"))
    return wc.sum_text_stats(per_file)


def per_file_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, words, bytes and the ``wc`` report line."""
    per_file = wc.file_text_stats(raw_files(spark, data_dir), keep=["file_id"])
    return wc.format_text_stats(per_file).select("file_id", "n_lines", "n_words", "n_bytes", "report")


def files_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files ordered by body size, smallest first (file id breaks ties)."""
    sized = raw_files(spark, data_dir).select(
        "file_id", F.octet_length("body").cast("long").alias("n_bytes")
    )
    return ordering.sort_with_positions(sized, ["n_bytes", "file_id"]).select("pos", "file_id", "n_bytes")


FILES_BY_SIZE_SQL = """
SELECT row_number() OVER (ORDER BY n_bytes, file_id) AS pos, file_id, n_bytes
FROM (SELECT file_id, CAST(octet_length(body) AS BIGINT) AS n_bytes FROM raw_files)
"""
