"""Streaming ingest jobs over the event topic.

Every job reads records (Kafka via :func:`shoptrail.sources.kafka_records`
or Parquet dumps via :func:`shoptrail.sources.read_records_stream`), parses
and types them with the batch operators, and keeps a checkpoint so that a
restart resumes from the recorded offsets without loss or double writes.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.formatting import utc_hour
from shoptrail.operators import prepare as prep
from shoptrail.schema import DEFAULT_TOPIC, WIRE_FIELDS
from shoptrail.streaming.sinks import EventsUpsertSink, FirstDeliverySink, RunningTotalsSink


@dataclass(frozen=True)
class Trigger:
    """How a job runs: ``available_now`` drains what is there and stops; else every ``interval``."""

    available_now: bool = True
    interval: str = "30 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


DRAIN = Trigger(available_now=True)


def await_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for queries started with ``availableNow`` to finish; one that fails ends the others and is raised.

    There is no time limit unless the caller sets one.
    """
    until = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while running := [q for q in queries if q.isActive]:
            running[0].awaitTermination(1)
            _raise_failure(queries)
            if until is not None and time.monotonic() > until:
                raise TimeoutError(f"streaming query {running[0].name or running[0].id} did not finish in time")
        _raise_failure(queries)
    finally:
        _stop(queries)


def await_any(queries: list[StreamingQuery], until_caught_up: bool = False) -> None:
    """Keep continuous queries running as one service: when any of them ends, end the others.

    One that fails is raised. With ``until_caught_up`` the service also ends once no
    query has records left to read.
    """
    try:
        while all(q.isActive for q in queries):
            if until_caught_up and all(q.status["message"] == "Waiting for data to arrive" for q in queries):
                break
            queries[0].awaitTermination(1)
        _raise_failure(queries)
    finally:
        _stop(queries)


def _raise_failure(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def _stop(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def start_raw_ingest(records: DataFrame, table_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                     trigger: Trigger = DRAIN, audit_path: str | None = None) -> StreamingQuery:
    """Validate records with the raw rule and upsert them into the events table."""
    prepared = prep.prepare_events(records, topic)
    writer = prepared.writeStream.foreachBatch(EventsUpsertSink(table_path, audit_path)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_metrics_ingest(records: DataFrame, table_path: str, checkpoint_root: str, topic: str = DEFAULT_TOPIC,
                         trigger: Trigger = DRAIN, base: DataFrame | None = None, audit_path: str | None = None) -> list[StreamingQuery]:
    """Keep running count and revenue per source, on top of ``base``; count rejected records per batch.

    The checkpoint holds the offsets and the running totals. Each batch is parsed and
    combined once, which gives both its totals and its rejected records.
    """
    prepared = prep.prepare_events(records, topic, keep=("partition_id", "msg_offset"))
    sink = RunningTotalsSink(table_path, f"{checkpoint_root}/running-totals", base, audit_path)
    writer = prepared.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_root}/offsets")
    return [trigger.apply(writer).start()]


def start_typed_preview(records: DataFrame, sink_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                        trigger: Trigger = DRAIN) -> StreamingQuery:
    """Every identified event with typed price and time, appended to a Parquet sink (exactly once)."""
    typed = prep.event_rows(prep.filter_identified(prep.prepare_events(records, topic, keep=())))
    writer = typed.writeStream.outputMode("append").format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint
    )
    return trigger.apply(writer).start()


FIRST_COLUMNS = [*WIRE_FIELDS, "partition_id", "msg_offset", "publish_time"]


def start_first_delivery(records: DataFrame, sink_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                         trigger: Trigger = DRAIN) -> StreamingQuery:
    """Pass each raw-valid event id through once, at its earliest delivery.

    The ids that passed are the table itself, so no state is kept per id.
    """
    prepared = prep.prepare_events(records, topic, keep=("partition_id", "msg_offset", "publish_time"))
    valid = prep.type_event_time(prep.valid_raw_events(prepared)).select(*FIRST_COLUMNS)
    writer = valid.writeStream.foreachBatch(FirstDeliverySink(sink_path, FIRST_COLUMNS)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_watermarked_hourly(records: DataFrame, sink_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                             watermark: str = "2 hours", ahead: str = "1 hour", trigger: Trigger = DRAIN) -> StreamingQuery:
    """Hourly count and revenue per source by event time, each hour emitted once when final.

    Events older than the watermark (greatest event time seen minus
    ``watermark``) are dropped; an hour is written once the watermark passes
    its end, and its state is then evicted, so state stays bounded.

    An event dated more than ``ahead`` after it was published would move the
    watermark past events that are on time. Such events are set aside; the
    query's progress reports their number as ``ahead`` of ``times``.
    """
    prepared = prep.with_event_ts(prep.valid_metric_events(prep.prepare_events(records, topic, keep=("publish_time",))))
    possible = F.col("event_ts") <= F.col("publish_time") + F.expr(f"interval {ahead}")
    timed = (prepared.where(F.col("event_ts").isNotNull()).observe("times", F.count_if(~possible).alias("ahead"))
             .where(possible).withWatermark("event_ts", watermark))
    hourly = timed.groupBy(F.window("event_ts", "1 hour").alias("w"), "source").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("price").alias("total_revenue")
    ).select("source", utc_hour(F.col("w.start")).alias("hour"), "event_count", "total_revenue")
    writer = hourly.writeStream.outputMode("append").format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint
    )
    return trigger.apply(writer).start()
