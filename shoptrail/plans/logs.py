"""Structured views of the ingest jobs' log files.

Lines read ``yyyy-MM-dd HH:mm:ss,SSS LEVEL logger message`` (UTC). Shipped
files may hold a line twice; each (host, log_file, line_no) is kept once.
Ordered questions (what came before or after a line, running totals) use the
block-wise scans of :mod:`shoptrail.operators.sequence`, so no task has to
hold a whole log file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.latest import latest_per_key
from shoptrail.operators.sequence import DEFAULT_BLOCK_SIZE, neighbour_value, running_sum
from shoptrail.sources import TableSet

_FILE = ("host", "log_file")
_LINE_KEY = ("host", "log_file", "line_no")

# A whole log line: timestamp with milliseconds, level, logger, message.
LINE_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) ([A-Z]+) (\S+) (.*)$"
# The start of a line written by the logger (continuation lines lack it).
PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} [A-Z]+( |$)"

# Batch messages written by the ingest jobs, with the kind each one reports.
WROTE_VALID = r"^Batch (\d+): wrote (\d+) valid rows$"
WROTE_METRIC = r"^Batch (\d+): wrote (\d+) metric rows$"
REJECTED = r"^Batch (\d+): rejected (\d+) rows$"
WRITE_FAILED = r"^Batch (\d+): write failed$"
BATCH_LINE = r"^Batch (\d+):"
START_LINE = r"^Starting job (.+) \(app (.+)\)$"


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (host, log_file, line_no); shipped copies are identical."""
    return latest_per_key(lines, list(_LINE_KEY), ["line"], order=["line"])


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines matching the full pattern, split into logged_at, level, logger and message."""
    matched = unique_lines(lines).where(F.col("line").rlike(LINE_PATTERN))
    stamp = F.regexp_extract("line", LINE_PATTERN, 1)
    logged_at = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss,SSSX"))
    return matched.select(
        *_LINE_KEY,
        logged_at.alias("logged_at"),
        F.regexp_extract("line", LINE_PATTERN, 2).alias("level"),
        F.regexp_extract("line", LINE_PATTERN, 3).alias("logger"),
        F.regexp_extract("line", LINE_PATTERN, 4).alias("message"),
    ).where(F.col("logged_at").isNotNull())


def _number(pattern: str, group: int):
    return F.regexp_extract("message", pattern, group).try_cast("bigint")


def batch_events(lines: DataFrame) -> DataFrame:
    """Rows written, rows rejected and failed writes reported by batch lines."""
    parsed = parsed_lines(lines)
    kind = (
        F.when(F.col("message").rlike(WROTE_VALID), "wrote_valid")
        .when(F.col("message").rlike(WROTE_METRIC), "wrote_metric")
        .when(F.col("message").rlike(REJECTED), "rejected")
        .when(F.col("message").rlike(WRITE_FAILED), "write_failed")
    )
    batch_id = (
        F.when(kind == "wrote_valid", _number(WROTE_VALID, 1))
        .when(kind == "wrote_metric", _number(WROTE_METRIC, 1))
        .when(kind == "rejected", _number(REJECTED, 1))
        .when(kind == "write_failed", _number(WRITE_FAILED, 1))
    )
    row_count = (
        F.when(kind == "wrote_valid", _number(WROTE_VALID, 2))
        .when(kind == "wrote_metric", _number(WROTE_METRIC, 2))
        .when(kind == "rejected", _number(REJECTED, 2))
    )
    return parsed.select(
        *_LINE_KEY, "logged_at", "level", "logger", batch_id.alias("batch_id"), kind.alias("kind"),
        row_count.alias("row_count"),
    ).where(F.col("kind").isNotNull() & F.col("batch_id").isNotNull())


def log_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured batch events parsed from the ingest logs."""
    return batch_events(TableSet(data_dir).log_lines(spark))


def error_summary(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Each ERROR line with the traceback lines that follow it, joined by newlines."""
    unique = unique_lines(lines)
    marked = unique.withColumn("_owner", F.when(F.col("line").rlike(PREFIX_PATTERN), F.col("line_no")))
    owned = neighbour_value(marked, _FILE, "line_no", "_owner", "_prev_owner", block_size=block_size)
    continuation = owned.where(F.col("_owner").isNull() & F.col("_prev_owner").isNotNull())
    traces = continuation.groupBy(*_FILE, F.col("_prev_owner").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    )
    errors = parsed_lines(lines).where(F.col("level") == "ERROR")
    joined = errors.join(traces, list(_LINE_KEY), "left")
    trace = F.coalesce(F.array_join(F.transform("_parts", lambda p: p["line"]), "\n"), F.lit(""))
    return joined.select(
        *_LINE_KEY, "logged_at", "logger", "message",
        F.when(F.col("message").rlike(WRITE_FAILED), _number(WRITE_FAILED, 1)).alias("batch_id"),
        trace.alias("trace"),
    )


def log_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed write (ERROR line) in the ingest logs with its traceback."""
    return error_summary(TableSet(data_dir).log_lines(spark))


def restarts(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Each job start line, classified as first start, resume or reset.

    first: no batch line of the file precedes it; reset: the first batch id
    after it is smaller than the last one before it; otherwise resume.
    """
    parsed = parsed_lines(lines)
    batch_no = F.when(F.col("message").rlike(BATCH_LINE), _number(BATCH_LINE, 1))
    is_start = (F.col("level") == "INFO") & F.col("message").rlike(START_LINE)
    rows = parsed.select(*_LINE_KEY, "logged_at", "message", batch_no.alias("_batch"), is_start.alias("_start"))
    rows = neighbour_value(rows, _FILE, "line_no", "_batch", "last_batch_id", block_size=block_size)
    rows = neighbour_value(rows, _FILE, "line_no", "_batch", "first_batch_id", following=True, block_size=block_size)
    starts = rows.where(F.col("_start"))
    kind = (
        F.when(F.col("last_batch_id").isNull(), "first")
        .when(F.coalesce(F.col("first_batch_id") < F.col("last_batch_id"), F.lit(False)), "reset")
        .otherwise("resume")
    )
    return starts.select(
        *_LINE_KEY,
        F.col("logged_at").alias("started_at"),
        F.regexp_extract("message", START_LINE, 2).alias("app_id"),
        kind.alias("kind"),
        "last_batch_id",
        "first_batch_id",
    )


def job_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts of the ingest jobs: first starts, resumes from a checkpoint, resets that lost it."""
    return restarts(TableSet(data_dir).log_lines(spark))


def volume(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Rows written per batch line (INFO ``wrote ... valid|metric rows``) and the running total per file."""
    parsed = parsed_lines(lines).where(F.col("level") == "INFO")
    wrote = F.coalesce(_number(WROTE_VALID, 2), _number(WROTE_METRIC, 2))
    batch = F.coalesce(_number(WROTE_VALID, 1), _number(WROTE_METRIC, 1))
    rows = parsed.where(F.col("message").rlike(WROTE_VALID) | F.col("message").rlike(WROTE_METRIC)).select(
        *_LINE_KEY, "logged_at", batch.alias("batch_id"), wrote.alias("rows_written")
    )
    return running_sum(rows, _FILE, "line_no", "rows_written", "cumulative_rows", block_size=block_size)


def monitor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written rows per batch and their running total in each ingest log."""
    return volume(TableSet(data_dir).log_lines(spark))


def batch_audit(recorded: DataFrame, lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Rows written and rejected per micro-batch as the sinks recorded them, next to the counts in the log.

    A batch belongs to the run of the job whose start line precedes it. The log
    names rejected rows only where there are some, so no line means 0.
    """
    parsed = parsed_lines(lines)
    started = F.when((F.col("level") == "INFO") & F.col("message").rlike(START_LINE), F.regexp_extract("message", START_LINE, 2))
    runs = neighbour_value(parsed.select(*_LINE_KEY, started.alias("_app")), _FILE, "line_no", "_app", "app_id", block_size=block_size)
    events = batch_events(lines).where("kind <> 'write_failed'").join(runs.select(*_LINE_KEY, "app_id"), list(_LINE_KEY))
    key = ["host", "job", "app_id", "batch_id"]

    def last(wanted: F.Column, name: str) -> F.Column:
        return F.max_by("row_count", F.when(wanted, F.col("line_no"))).alias(name)

    wrote = F.col("kind").startswith("wrote")
    logged = events.withColumnRenamed("logger", "job").groupBy(*key).agg(last(wrote, "log_written"), last(~wrote, "log_rejected"))
    sinks = recorded.distinct().groupBy(*key).agg(
        F.max(F.when(F.col("sink") == "write", F.col("row_count"))).alias("rows_written"),
        F.max(F.when(F.col("sink") == "reject", F.col("row_count"))).alias("rows_rejected"))
    counts = ["rows_written", "rows_rejected", "log_written", "log_rejected"]
    both = sinks.unionByName(logged, allowMissingColumns=True).groupBy(*key).agg(*[F.max(c).alias(c) for c in counts])
    both = both.withColumn("log_rejected", F.coalesce("log_rejected", F.lit(0).cast("bigint")))
    same = (F.col("rows_written") == F.col("log_written")) & (F.col("rows_rejected") == F.col("log_rejected"))
    return both.select(*key, *counts, F.coalesce(same, F.lit(False)).alias("agrees"))


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sinks' own counts of every live micro-batch, checked against the log."""
    tables = TableSet(data_dir)
    return batch_audit(tables.read(spark, "sink_audit"), tables.log_lines(spark))
