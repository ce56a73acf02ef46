"""Reports, checks and exports over the serving tables.

These back the monitoring page: health, headline figures, chart series,
filter options, the filtered events table and the validation snapshot, plus
the warehouse exports. Counts and sums stay on the executors; single values
(row counts, expectations) enter projections as scalar subqueries.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shoptrail.functions import iso_local_text, money_label, read_event_time, read_price, read_whole_number
from shoptrail.functions.formatting import seconds_between
from shoptrail.operators.sequence import total_in_order
from shoptrail.session import new_run_dir
from shoptrail.sources import TableSet

log = logging.getLogger("shoptrail.exports")

SERVING_TABLES = ("events", "source_metrics")

# Defaults of the report parameters.
DEFAULT_FILTER_SOURCE = "web"
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_FRESHNESS_LIMIT_SECONDS = 300
DEFAULT_LOADED_AT = dt.datetime(2026, 3, 16, 6, 0, tzinfo=dt.timezone.utc)


def _tables(data_dir: str) -> TableSet:
    return TableSet(data_dir)


# --- lenient typing -------------------------------------------------------

def _as_double(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return read_price(F.col(name))
    if isinstance(dtype, (IntegralType, FloatType, DoubleType, DecimalType)):
        return F.col(name).cast("double")
    return F.lit(None).cast("double")


def _as_timestamp(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return F.col(name)
    if isinstance(dtype, (TimestampNTZType, DateType)):
        return F.to_utc_timestamp(F.col(name).cast("timestamp"), F.current_timezone())
    if isinstance(dtype, StringType):
        return read_event_time(F.col(name))
    return F.lit(None).cast("timestamp")


def _as_bigint(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, IntegralType):
        return F.col(name).cast("bigint")
    if isinstance(dtype, (FloatType, DoubleType, DecimalType)):
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value) & (value == F.floor(value)), value.try_cast("bigint"))
    if isinstance(dtype, StringType):
        return read_whole_number(F.col(name))
    return F.lit(None).cast("bigint")


def coerce_event_columns(events: DataFrame) -> DataFrame:
    """Type price as DOUBLE and event_time as TIMESTAMP where those columns exist."""
    out = events
    if "price" in events.columns:
        out = out.withColumn("price", _as_double(events, "price"))
    if "event_time" in events.columns:
        out = out.withColumn("event_time", _as_timestamp(events, "event_time"))
    return out


def coerce_metric_columns(metrics: DataFrame) -> DataFrame:
    """Type event_count as BIGINT and total_revenue as DOUBLE where those columns exist."""
    out = metrics
    if "event_count" in metrics.columns:
        out = out.withColumn("event_count", _as_bigint(metrics, "event_count"))
    if "total_revenue" in metrics.columns:
        out = out.withColumn("total_revenue", _as_double(metrics, "total_revenue"))
    return out


def coerce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events table with price and event time leniently typed."""
    return coerce_event_columns(_tables(data_dir).stored_events(spark))


def coerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored source metrics table with count and revenue leniently typed."""
    return coerce_metric_columns(_tables(data_dir).stored_metrics(spark))


# --- headline figures and chart data ---------------------------------------

KPI_TOTALS_SQL = """
SELECT CAST(coalesce(sum(coalesce(event_count, 0)), 0) AS BIGINT) AS total_events,
       coalesce(sum(CASE WHEN total_revenue IS NULL OR isnan(total_revenue) THEN 0.0 ELSE total_revenue END), 0.0)
           AS total_revenue,
       '$' || printf('%.2f', round(CAST(CAST(coalesce(sum(CASE WHEN total_revenue IS NULL OR isnan(total_revenue)
           THEN 0.0 ELSE total_revenue END), 0.0) AS VARCHAR) AS DECIMAL(38, 10)), 2)) AS revenue_label,
       CAST(count(DISTINCT source) AS BIGINT) AS total_sources
FROM stored_source_metrics
"""


def kpi_figures(metrics: DataFrame) -> DataFrame:
    """One row of totals; NULL and NaN count as zero, missing columns too."""
    metrics = coerce_metric_columns(metrics)
    cols = set(metrics.columns)
    events = F.coalesce(F.col("event_count"), F.lit(0)) if "event_count" in cols else F.lit(0)
    if "total_revenue" in cols:
        revenue = F.when(F.col("total_revenue").isNull() | F.isnan("total_revenue"), F.lit(0.0)).otherwise(
            F.col("total_revenue")
        )
    else:
        revenue = F.lit(0.0)
    sources = F.count_distinct(F.col("source")) if "source" in cols else F.lit(0)
    totals = metrics.agg(
        F.coalesce(F.sum(events), F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).cast("double").alias("total_revenue"),
        sources.cast("bigint").alias("total_sources"),
    )
    return totals.select(
        "total_events", "total_revenue", money_label(F.col("total_revenue")).alias("revenue_label"), "total_sources"
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events, total revenue (and its label) and number of sources in the metrics table."""
    return kpi_figures(_tables(data_dir).stored_metrics(spark))


SOURCE_SERIES_SQL = """
SELECT source, 'event_count' AS measure, CAST(event_count AS DOUBLE) AS value FROM stored_source_metrics
UNION ALL
SELECT source, 'total_revenue' AS measure, total_revenue AS value FROM stored_source_metrics
"""


def source_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: event count and revenue by source, one row per source and measure."""
    metrics = coerce_metric_columns(_tables(data_dir).stored_metrics(spark))
    points = F.array(
        F.struct(F.lit("event_count").alias("measure"), F.col("event_count").cast("double").alias("value")),
        F.struct(F.lit("total_revenue").alias("measure"), F.col("total_revenue").cast("double").alias("value")),
    )
    return metrics.select("source", F.inline(points))


def filter_options(events: DataFrame, folder: str) -> DataFrame:
    """``All`` at position 0, then the distinct non-NULL sources in code point order.

    Sources are unvalidated text, so there may be many: they are numbered range by
    range, which are written below ``folder``, a new one.
    """
    distinct = events.where(F.col("source").isNotNull()).select(F.col("source").alias("option")).distinct()
    numbered = total_in_order(distinct.withColumn("one", F.lit(1)), ["option"], "one", "position", folder)
    first = distinct.sparkSession.range(1).select(F.lit(0).cast("int").alias("position"), F.lit("All").alias("option"))
    return first.unionByName(numbered.select(F.col("position").cast("int").alias("position"), "option"))


def source_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choices of the source filter over the stored events table."""
    return filter_options(_tables(data_dir).stored_events(spark), new_run_dir(spark, "source-options"))


EVENTS_BY_SOURCE_SQL = """
SELECT * FROM stored_events WHERE source = 'web'
"""


def filter_by_source(events: DataFrame, source: str = DEFAULT_FILTER_SOURCE) -> DataFrame:
    """Rows of one exact source, or every row for the choice ``All``."""
    return events if source == "All" else events.where(F.col("source") == F.lit(source))


def events_by_source(spark: SparkSession, data_dir: str, source: str = DEFAULT_FILTER_SOURCE) -> DataFrame:
    """The stored events of one traffic source (default ``web``), or all of them for ``All``."""
    return filter_by_source(_tables(data_dir).stored_events(spark), source)


# --- row counts, health and checks ----------------------------------------

def _expected_rows(expected_counts: DataFrame, table_name: str) -> Column:
    lookup = expected_counts.where(F.col("table_name") == F.lit(table_name)).select(F.max("expected_rows"))
    return lookup.scalar()


def _row_count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def _counts_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(data_dir)
    events, metrics, expected = tables.stored_events(spark), tables.stored_metrics(spark), tables.expected_counts(spark)
    rows = []
    for name, df in (("events", events), ("source_metrics", metrics)):
        rows.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", _expected_rows(expected, name).alias("expected_rows")
            )
        )
    return rows[0].unionByName(rows[1])


TABLE_ROW_COUNTS_SQL = """
WITH counts AS (
    SELECT 'events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stored_events
    UNION ALL
    SELECT 'source_metrics', CAST(count(*) AS BIGINT) FROM stored_source_metrics
)
SELECT c.table_name, c.row_count, e.expected_rows, c.row_count - e.expected_rows AS delta
FROM counts c LEFT JOIN expected_counts e ON e.table_name = c.table_name
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each serving table, its expected count and the difference."""
    counts = _counts_frame(spark, data_dir)
    return counts.select("table_name", "row_count", "expected_rows",
                         (F.col("row_count") - F.col("expected_rows")).alias("delta"))


CHECK_ROW_COUNTS_SQL = """
WITH counts AS (
    SELECT 'events' AS table_name, CAST(count(*) AS BIGINT) AS actual FROM stored_events
    UNION ALL
    SELECT 'source_metrics', CAST(count(*) AS BIGINT) FROM stored_source_metrics
)
SELECT c.table_name, c.actual, e.expected_rows AS expected, coalesce(c.actual = e.expected_rows, false) AS passed
FROM counts c LEFT JOIN expected_counts e ON e.table_name = c.table_name
"""


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per serving table: does its row count equal the expected count?"""
    counts = _counts_frame(spark, data_dir)
    return counts.select(
        "table_name",
        F.col("row_count").alias("actual"),
        F.col("expected_rows").alias("expected"),
        F.coalesce(F.col("row_count") == F.col("expected_rows"), F.lit(False)).alias("passed"),
    )


SERVING_HEALTH_SQL = """
WITH c AS (
    SELECT (SELECT count(*) FROM stored_events) AS events_rows,
           (SELECT count(*) FROM stored_source_metrics) AS metrics_rows,
           (SELECT max(expected_rows) FROM expected_counts WHERE table_name = 'events') AS exp_events,
           (SELECT max(expected_rows) FROM expected_counts WHERE table_name = 'source_metrics') AS exp_metrics
)
SELECT CASE WHEN coalesce(events_rows = exp_events, false) AND coalesce(metrics_rows = exp_metrics, false) THEN 'ok'
            WHEN events_rows > 0 OR metrics_rows > 0 THEN 'warning' ELSE 'empty' END AS status,
       CAST(events_rows AS BIGINT) AS events_rows, CAST(metrics_rows AS BIGINT) AS metrics_rows
FROM c
"""


def serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status: ok when both counts match, warning when there is other output, else empty."""
    tables = _tables(data_dir)
    expected = tables.expected_counts(spark)
    counts = tables.stored_events(spark).agg(F.count(F.lit(1)).alias("events_rows")).select(
        "events_rows",
        _row_count(tables.stored_metrics(spark)).alias("metrics_rows"),
        _expected_rows(expected, "events").alias("_exp_events"),
        _expected_rows(expected, "source_metrics").alias("_exp_metrics"),
    )
    ok = F.coalesce(F.col("events_rows") == F.col("_exp_events"), F.lit(False)) & F.coalesce(
        F.col("metrics_rows") == F.col("_exp_metrics"), F.lit(False)
    )
    status = F.when(ok, "ok").when((F.col("events_rows") > 0) | (F.col("metrics_rows") > 0), "warning").otherwise(
        "empty"
    )
    return counts.select(status.alias("status"), "events_rows", "metrics_rows")


CHECK_SOURCE_EXPECTATIONS_SQL = """
SELECT e.source,
       CASE WHEN m.source IS NULL THEN 'missing'
            WHEN m.event_count = e.expected_count AND NOT isnan(m.total_revenue)
             AND round(CAST(CAST(m.total_revenue AS VARCHAR) AS DECIMAL(38, 10)), 2)
               = round(CAST(CAST(e.expected_revenue AS VARCHAR) AS DECIMAL(38, 10)), 2) THEN 'match'
            ELSE 'mismatch' END AS status,
       m.event_count AS actual_count, m.total_revenue AS actual_revenue,
       e.expected_count, e.expected_revenue
FROM expected_sources e LEFT JOIN stored_source_metrics m ON m.source = e.source
"""


def source_checks(metrics: DataFrame, expected: DataFrame) -> DataFrame:
    """Per expected source: match, mismatch or missing, with actual and expected figures.

    Revenue is compared at two decimals, rounded half away from zero on the
    shortest decimal form (2.675 gives 2.68). NULL or NaN actual values never match.
    """
    one_per_source = metrics.groupBy("source").agg(
        F.min_by(F.struct("event_count", "total_revenue"), F.struct("event_count", "total_revenue")).alias("_m")
    )
    actual = one_per_source.select(
        F.col("source").alias("_src"),
        F.col("_m.event_count").alias("actual_count"),
        F.col("_m.total_revenue").alias("actual_revenue"),
        F.lit(True).alias("_present"),
    )
    joined = expected.join(actual, expected["source"] == actual["_src"], "left")
    matches = (
        (F.col("actual_count") == F.col("expected_count"))
        & ~F.isnan("actual_revenue")
        & (F.round("actual_revenue", 2) == F.round("expected_revenue", 2))
    )
    status = F.when(F.col("_present").isNull(), "missing").when(F.coalesce(matches, F.lit(False)), "match").otherwise(
        "mismatch"
    )
    return joined.select(
        "source", status.alias("status"), "actual_count", "actual_revenue", "expected_count", "expected_revenue"
    )


def check_source_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each expected source, whether the stored metrics match, differ or are missing."""
    tables = _tables(data_dir)
    return source_checks(tables.stored_metrics(spark), tables.expected_sources(spark))


def replay_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count checks, per-source checks and overall health as one list of named checks."""
    rows = check_row_counts(spark, data_dir).select(
        F.concat(F.lit("row_count:"), F.col("table_name")).alias("check_name"),
        F.when(F.col("passed"), "pass").otherwise("fail").alias("status"),
    )
    sources = check_source_expectations(spark, data_dir).select(
        F.concat(F.lit("source:"), F.col("source")).alias("check_name"), "status"
    )
    health = serving_health(spark, data_dir).select(F.lit("health").alias("check_name"), "status")
    return rows.unionByName(sources).unionByName(health)


# --- freshness and reconciliation -----------------------------------------

def monitor_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      limit_seconds: float = DEFAULT_FRESHNESS_LIMIT_SECONDS) -> DataFrame:
    """How far the newest stored event time lags ``as_of`` and whether it exceeds the limit."""
    events = coerce_event_columns(_tables(data_dir).stored_events(spark))
    newest = events.agg(F.max("event_time").alias("newest_event_time"))
    lag = seconds_between(F.lit(as_of).cast("timestamp"), F.col("newest_event_time"))
    return newest.select(
        "newest_event_time",
        lag.alias("lag_seconds"),
        F.coalesce(lag > F.lit(limit_seconds), F.lit(True)).alias("stale"),
    )


MONITOR_RECONCILE_SQL = """
WITH recomputed AS (
    SELECT source, CAST(count(*) AS BIGINT) AS recomputed_count, sum(price) AS recomputed_revenue
    FROM stored_events WHERE source IS NOT NULL GROUP BY source
)
SELECT coalesce(m.source, r.source) AS source,
       m.event_count AS stored_count, r.recomputed_count,
       coalesce(m.event_count, 0) - coalesce(r.recomputed_count, 0) AS count_diff,
       m.total_revenue AS stored_revenue, r.recomputed_revenue,
       coalesce(m.total_revenue, 0.0) - coalesce(r.recomputed_revenue, 0.0) AS revenue_diff
FROM stored_source_metrics m FULL OUTER JOIN recomputed r ON m.source = r.source
"""


def compare_totals(left: DataFrame, right: DataFrame, left_names: tuple[str, str],
                   right_names: tuple[str, str]) -> DataFrame:
    """Full outer join of two per-source totals with count and revenue differences (NULL as 0)."""
    lc, lr = left_names
    rc, rr = right_names
    joined = left.join(right, "source", "full_outer")
    return joined.select(
        "source",
        lc,
        rc,
        (F.coalesce(F.col(lc), F.lit(0)) - F.coalesce(F.col(rc), F.lit(0))).alias("count_diff"),
        lr,
        rr,
        (F.coalesce(F.col(lr), F.lit(0.0)) - F.coalesce(F.col(rr), F.lit(0.0))).alias("revenue_diff"),
    )


def monitor_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored source metrics against count and revenue recomputed from the stored events."""
    tables = _tables(data_dir)
    events = tables.stored_events(spark)
    recomputed = events.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("recomputed_count"), F.sum("price").alias("recomputed_revenue")
    )
    stored = tables.stored_metrics(spark).select(
        "source", F.col("event_count").alias("stored_count"), F.col("total_revenue").alias("stored_revenue")
    )
    return compare_totals(stored, recomputed, ("stored_count", "stored_revenue"),
                          ("recomputed_count", "recomputed_revenue"))


# --- warehouse exports -----------------------------------------------------

def run_stamp(loaded_at: dt.datetime | str) -> str:
    """One load time per run as ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``."""
    if isinstance(loaded_at, str):
        loaded_at = dt.datetime.fromisoformat(loaded_at)
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=dt.timezone.utc)
    return loaded_at.astimezone(dt.timezone.utc).isoformat()


def shape_event_export(events: DataFrame, loaded_at: dt.datetime | str = DEFAULT_LOADED_AT) -> DataFrame:
    """Events as exported: float price, ISO-8601 event time text, one load stamp."""
    events = coerce_event_columns(events)
    return events.select(
        "event_id", "user_id", "event_type", "product_id",
        F.col("price").cast("double").alias("price"),
        iso_local_text(F.col("event_time")).alias("event_time"),
        "source",
        F.lit(run_stamp(loaded_at)).alias("loaded_at"),
    )


def shape_metric_export(metrics: DataFrame, loaded_at: dt.datetime | str = DEFAULT_LOADED_AT) -> DataFrame:
    """Metrics as exported: NULL count 0, NULL revenue 0.0 (NaN stays NaN), one load stamp."""
    metrics = coerce_metric_columns(metrics)
    return metrics.select(
        "source",
        F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
        F.lit(run_stamp(loaded_at)).alias("loaded_at"),
    )


def load_export(shaped: DataFrame, target: str) -> DataFrame:
    """Append to the warehouse table at ``target``, log the number of rows, and return the table."""
    rows = append_export(shaped, target)
    log.info("Loaded %d rows into %s", rows, target)
    return shaped.sparkSession.read.parquet(target) if rows else shaped


def events_export(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | str = DEFAULT_LOADED_AT,
                  target: str | None = None) -> DataFrame:
    """Append the whole events table to the warehouse table at ``target``, by default a new one; return the table."""
    return load_export(shape_event_export(_tables(data_dir).stored_events(spark), loaded_at),
                       target or new_run_dir(spark, "events-export"))


def source_metrics_export(spark: SparkSession, data_dir: str,
                          loaded_at: dt.datetime | str = DEFAULT_LOADED_AT, target: str | None = None) -> DataFrame:
    """Append the source metrics table to the warehouse table at ``target``, by default a new one; return the table."""
    return load_export(shape_metric_export(_tables(data_dir).stored_metrics(spark), loaded_at),
                       target or new_run_dir(spark, "metrics-export"))


def append_export(shaped: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Append every row of ``shaped`` to the warehouse table at ``target``.

    Skips the load when there is nothing to write (returns 0). The row count
    is observed during the write itself, so the table is read once. Any write
    error propagates and fails the run. Each call appends the whole input
    again, as a full-table export does.
    """
    if shaped.isEmpty():
        return 0
    seen = Observation("export")
    writer = shaped.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(target)
    return int(seen.get["rows"])


# --- the whole page in one run --------------------------------------------

def dashboard_snapshot(spark: SparkSession, data_dir: str, source: str = "All") -> DataFrame:
    """Everything the monitoring page shows, as ``(section, item, value)`` text rows.

    Sections: health, kpi, series, options, events (the filtered table, one
    JSON row per event) and checks (the validation snapshot).
    """
    tables = _tables(data_dir)

    def rows(df: DataFrame, section: str, item: Column, value: Column) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         value.cast("string").alias("value"))

    health = serving_health(spark, data_dir)
    kpis = kpi_figures(tables.stored_metrics(spark))
    kpi_items = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in kpis.columns])
    series = source_series(spark, data_dir)
    options = source_options(spark, data_dir)
    events = filter_by_source(tables.stored_events(spark), source)
    checks = replay_validation_report(spark, data_dir)
    parts = [
        rows(health, "health", F.lit("status"), F.col("status")),
        rows(health, "health", F.lit("events_rows"), F.col("events_rows")),
        rows(health, "health", F.lit("metrics_rows"), F.col("metrics_rows")),
        rows(kpis.select(F.inline(kpi_items)), "kpi", F.col("k"), F.col("v")),
        rows(series, "series", F.concat_ws(":", F.col("measure"), F.col("source")), F.col("value")),
        rows(options, "options", F.col("position"), F.col("option")),
        rows(events, "events", F.col("event_id"), F.to_json(F.struct(*events.columns))),
        rows(checks, "checks", F.col("check_name"), F.col("status")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
