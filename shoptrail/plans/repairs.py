"""Recovering rejected events and adding them to the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import decode_utf8, reject_reasons
from shoptrail.operators.repair import recovered_events, repair_events
from shoptrail.plans.streams import ingest_events
from shoptrail.schema import DEFAULT_TOPIC, DELIVERY_ORDER, WIRE_FIELDS
from shoptrail.session import new_run_dir
from shoptrail.sources import TableSet, read_records_stream
from shoptrail.streaming.keyed_table import write_batch_partition


def repair_into(records: DataFrame, events_table: str, run_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Add the recoverable events of ``records`` to the events table; return them with the fields repaired.

    ``<run_dir>/recovered`` lists them. Records that no repair makes valid stay in quarantine, in
    ``<run_dir>/quarantine``, with the reasons that remain. Running a repair again replaces
    the rows that the last one added to the events table.
    """
    spark, repaired = records.sparkSession, repair_events(records, topic)
    recovered_events(repaired).write.parquet(f"{run_dir}/recovered")
    recovered = spark.read.parquet(f"{run_dir}/recovered")
    write_batch_partition(recovered.drop("repaired"), events_table, 0, "repaired")
    repaired.where(~F.col("stored") & ~F.col("recovered")).select(
        "partition_id", "msg_offset", "publish_time", decode_utf8(F.col("msg_value")).alias("json_text"), reject_reasons().alias("reasons"),
    ).write.parquet(f"{run_dir}/quarantine")
    return recovered.drop(*DELIVERY_ORDER).select(*WIRE_FIELDS, "repaired")


def quarantine_repair(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, run_dir: str | None = None) -> DataFrame:
    """Ingest the topic into an events table, then add the rejected events whose fault is only one of spelling."""
    run_dir, tables = run_dir or new_run_dir(spark, "repair"), TableSet(data_dir)
    ingest_events(spark, read_records_stream(spark, tables.path("topic_messages")), run_dir, topic)
    return repair_into(tables.topic(spark), f"{run_dir}/tables/events", run_dir, topic)
