"""Builders for small record frames used across tests."""

from __future__ import annotations

import datetime as dt
import json

from shoptrail.schema import RECORD_SCHEMA, WIRE_FIELDS

BASE_TIME = dt.datetime(2026, 4, 15, 18, 0, 0, tzinfo=dt.timezone.utc)


def event(event_id, user_id, event_type, product_id, price, event_time, source):
    return dict(zip(WIRE_FIELDS, (event_id, user_id, event_type, product_id, price, event_time, source)))


def record(payload, offset, partition=0, seconds=None, topic="storefront-events"):
    """One broker record; ``payload`` is a dict (JSON-encoded), bytes or text."""
    if isinstance(payload, dict):
        value = json.dumps(payload).encode("utf-8")
    elif isinstance(payload, str):
        value = payload.encode("utf-8")
    else:
        value = payload
    published = BASE_TIME + dt.timedelta(seconds=offset if seconds is None else seconds)
    return (None, value, topic, partition, offset, published, 0)


def records_frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
