"""Failures that need a person, gathered from the monitoring reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans.data_quality import monitor_error_rate
from shoptrail.plans.logs import log_batch_events
from shoptrail.plans.serving import DEFAULT_AS_OF, DEFAULT_FRESHNESS_LIMIT_SECONDS, monitor_freshness, monitor_reconcile
from shoptrail.sources import TableSet


def stopped_queries(offsets: DataFrame, as_of: dt.datetime, limit_seconds: float) -> DataFrame:
    """Streaming queries whose last commit lies more than ``limit_seconds`` before ``as_of``: ``(query_name, committed_at)``."""
    silent = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("committed_at") > limit_seconds * 1_000_000
    return offsets.groupBy("query_name").agg(F.max("committed_at").alias("committed_at")).where(silent)


def alert_conditions(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     limit_seconds: float = DEFAULT_FRESHNESS_LIMIT_SECONDS) -> DataFrame:
    """Six conditions, each with the number of cases found; one fires when there is any.

    * ``no_store_updates``: the newest stored event is older than the limit;
    * ``metrics_not_updated``: events are stored, but no totals;
    * ``invalid_rows``: topic records that can't be stored;
    * ``duplicate_totals``: sources whose stored count exceeds that of the stored events;
    * ``write_failures``: failed writes in the logs;
    * ``queries_stopped``: streaming queries without a recent commit.
    """
    tables = TableSet(data_dir)
    events, totals = (df.limit(1).agg(F.count("*").alias("n")) for df in (tables.stored_events(spark), tables.stored_metrics(spark)))
    cases = {
        "no_store_updates": monitor_freshness(spark, data_dir, as_of, limit_seconds).select(F.count_if("stale")),
        "metrics_not_updated": events.select((F.col("n") - totals.scalar()).alias("n")).select(F.greatest("n", F.lit(0))),
        "invalid_rows": monitor_error_rate(spark, data_dir).where("rule_set = 'raw'").select("rejected"),
        "duplicate_totals": monitor_reconcile(spark, data_dir).select(F.count_if(F.col("count_diff") > 0)),
        "write_failures": log_batch_events(spark, data_dir).select(F.count_if(F.col("kind") == "write_failed")),
        "queries_stopped": stopped_queries(tables.query_offsets(spark), as_of, limit_seconds).select(F.count("*")),
    }
    rows = F.array(*[F.struct(F.lit(name).alias("alert"), found.scalar().cast("bigint").alias("cases")) for name, found in cases.items()])
    return spark.range(1).select(F.inline(rows)).select("*", (F.col("cases") > 0).alias("fired"))
