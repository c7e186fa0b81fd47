"""Web-server log files as a table of requests, and requests as such files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import utf8_text
from keelson.functions.time import utc_iso_millis
from keelson.live.runner import BatchFn
from keelson.session import new_work_dir, path_exists, publish, written
from keelson.sources.lines import BYTE_ORDER_MARK

#: A line of the combined log format: three fields, time, request, status, bytes, referrer and user agent.
LOG_LINE = (
    r"\A([^ ]+) [^ ]+ [^ ]+ "
    r"\[(\d\d/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d\d:\d\d:\d\d \+0000)\] "
    r'"([^ "]+) ([^"]+) ([^ "]+)" (\d{3}) (\d{1,18}|-) "([^"]*)" "([^"]*)"\z'
)


def parse_log_lines(lines: DataFrame, rejects: str | None = None) -> DataFrame:
    """Requests of log lines (``file_id``, ``line_pos``, ``line`` as bytes) in combined log format.

    A byte-order mark at the start of a file and a carriage return at the end of a line are
    ignored, bytes that are no UTF-8 become U+FFFD, and ``-`` stands for null.  Lines that do
    not parse are written to the folder ``rejects`` (by default a fresh one in the work
    folder) with ``file_id``, ``line_pos`` and ``line``.
    """
    marked = (F.col("line_pos") == 0) & F.startswith("line", F.lit(BYTE_ORDER_MARK))
    text = utf8_text(F.when(marked, F.substring("line", 4, 2**31 - 1)).otherwise(F.col("line")))
    text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    # One pass of the pattern: a line that fits becomes its fields, which hold no line feed, each on a line.
    fields = F.split(F.regexp_replace(text, LOG_LINE, "$1\n$2\n$3\n$4\n$5\n$6\n$7\n$8\n$9"), "\n", -1)
    parsed = lines.select("file_id", "line_pos", "line", fields.alias("f"))
    at = F.when(F.size("f") == 9, F.try_to_timestamp(F.col("f")[1], F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    parsed = written(parsed.withColumn("ts", at), "log-lines")

    failed = parsed.where("ts is null").select("file_id", "line_pos", "line")
    failed.write.parquet(rejects or new_work_dir(lines.sparkSession, "rejected-lines"))

    def field(place: int, name: str, kind: str = "string"):
        return F.nullif(F.col("f")[place], F.lit("-")).cast(kind).alias(name)

    return parsed.where("ts is not null").select(
        "file_id",
        "line_pos",
        F.col("f")[0].alias("client_ip"),
        "ts",
        F.col("f")[2].alias("method"),
        F.col("f")[3].alias("path"),
        F.col("f")[4].alias("protocol"),
        F.col("f")[5].cast("int").alias("status"),
        field(6, "bytes_sent", "long"),
        field(7, "referrer"),
        field(8, "user_agent"),
    )


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _field(name: str) -> Column:
    r"""A string as it stands in a log line: quotes, backslashes and control characters as ``\xhh``, null as ``-``."""
    runs = F.regexp_extract_all(name, F.lit(r'[^"\\\x00-\x1F\x7F]+|["\\\x00-\x1F\x7F]'), F.lit(0))
    special = r'["\\\x00-\x1F\x7F]'
    escaped = F.array_join(F.transform(runs, lambda x: F.when(x.rlike(special), F.concat(F.lit("\\x"), F.lower(F.hex(x)))).otherwise(x)), "")
    return F.coalesce(F.when(F.col(name).rlike(special), escaped).otherwise(F.col(name)), F.lit("-"))


def log_line() -> Column:
    """A request as a line of the combined log format, its time in UTC whatever the session's zone."""
    iso = utc_iso_millis("ts")
    month = F.element_at(F.array(*map(F.lit, MONTHS)), F.substring(iso, 6, 2).cast("int"))
    at = F.concat(F.substring(iso, 9, 2), F.lit("/"), month, F.lit("/"), F.substring(iso, 1, 4), F.lit(":"), F.substring(iso, 12, 8))
    number = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("-"))
    request = F.concat_ws(" ", _field("method"), _field("path"), _field("protocol"))
    return F.concat(
        _field("client_ip"), F.lit(" - - ["), at, F.lit(' +0000] "'), request, F.lit('" '), number("status"), F.lit(" "),
        number("bytes_sent"), F.lit(' "'), _field("referrer"), F.lit('" "'), _field("user_agent"), F.lit('"'),
    )


def archive_batches(folder: str) -> BatchFn:
    """``foreachBatch`` function that adds each batch of requests to log files apart by host and UTC day.

    A batch's files appear together when all are written, and a batch that is repeated adds
    nothing.  Busy hosts are spread over several files, quiet ones get one a batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch_id={batch_id}"
        if not path_exists(batch.sparkSession, target):
            day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
            lines = batch.select("host", day.alias("day"), log_line().alias("value"))
            publish(lines.hint("rebalance", F.col("host"), F.col("day")), target, "text", ["host", "day"], lineSep="\n")

    return write


def archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that :func:`archive_batches` has written: ``host``, ``day``, ``line``."""
    files = spark.read.schema("value string, batch_id long, host string, day date").option("lineSep", "\n").text(folder)
    # An empty host has no folder name of its own.
    return files.select(F.coalesce("host", F.lit("")).alias("host"), "day", F.col("value").alias("line"))
