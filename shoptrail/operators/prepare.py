"""Decode, parse, type and validate topic records.

``parse_events`` places the JSON parse in a generator (``inline`` over a
one-element array). Predicates on parsed fields then stay above the parse
instead of being pushed below it with a copy of ``from_json`` per predicate,
so each payload is tokenised once however many rules look at it, while the
topic filter and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import (
    decode_utf8,
    metric_rule,
    parse_wire,
    raw_rule,
    read_event_time,
    read_price,
)
from shoptrail.schema import DEFAULT_TOPIC, RECORD_META, WIRE_FIELDS
from shoptrail.sources.topic import records_of_topic


def decode_payload(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Each record's value as text (``json_text``), all topics by default."""
    return records_of_topic(records, topic).select(
        "topic", "partition_id", "msg_offset", decode_utf8(F.col("msg_value")).alias("json_text")
    )


def parse_events(records: DataFrame, topic: str | None = DEFAULT_TOPIC,
                 keep: tuple[str, ...] = RECORD_META) -> DataFrame:
    """Records of ``topic`` with the seven wire fields parsed as text.

    One row per record; redeliveries stay separate rows. ``keep`` names the
    record columns carried next to the parsed fields.
    """
    return records_of_topic(records, topic).select(*keep, F.inline(F.array(parse_wire(F.col("msg_value")))))


def cast_price(parsed: DataFrame) -> DataFrame:
    """Prepared events: price text read as DOUBLE, unreadable text NULL."""
    return parsed.withColumn("price", read_price(F.col("price")))


def prepare_events(records: DataFrame, topic: str | None = DEFAULT_TOPIC,
                   keep: tuple[str, ...] = RECORD_META) -> DataFrame:
    """parse_events followed by cast_price."""
    return cast_price(parse_events(records, topic, keep))


def with_event_ts(df: DataFrame, name: str = "event_ts") -> DataFrame:
    """Add the event time read as a timestamp (NULL when unreadable)."""
    return df.withColumn(name, read_event_time(F.col("event_time")))


def type_event_time(df: DataFrame) -> DataFrame:
    """Replace the event time text by its timestamp reading."""
    return df.withColumn("event_time", read_event_time(F.col("event_time")))


def filter_identified(parsed: DataFrame) -> DataFrame:
    """Parsed events that carry an event id (empty strings count as ids)."""
    return parsed.where(F.col("event_id").isNotNull())


def valid_raw_events(prepared: DataFrame) -> DataFrame:
    return prepared.where(raw_rule())


def invalid_raw_events(prepared: DataFrame) -> DataFrame:
    """Rows whose raw rule is FALSE; rows with a NULL rule are in neither output."""
    return prepared.where(~raw_rule())


def valid_metric_events(prepared: DataFrame) -> DataFrame:
    return prepared.where(metric_rule())


def invalid_metric_events(prepared: DataFrame) -> DataFrame:
    """Rows whose metric rule is FALSE; rows with a NULL rule are in neither output."""
    return prepared.where(~metric_rule())


def event_rows(prepared: DataFrame) -> DataFrame:
    """Prepared events as stored: received text, price DOUBLE, event time TIMESTAMP."""
    return type_event_time(prepared).select(*WIRE_FIELDS)
