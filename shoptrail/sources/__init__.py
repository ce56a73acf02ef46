"""Readers for the event topic and the serving tables."""

from shoptrail.sources.topic import (
    kafka_records,
    read_records,
    read_records_stream,
    records_of_topic,
)
from shoptrail.sources.tables import TableSet

__all__ = ["kafka_records", "read_records", "read_records_stream", "records_of_topic", "TableSet"]
