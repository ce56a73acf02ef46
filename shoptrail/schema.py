"""Names, schemas and constants shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven fields a producer writes into each JSON message, in wire order.
WIRE_FIELDS = ("event_id", "user_id", "event_type", "product_id", "price", "event_time", "source")

# Declared schema of a message payload: every field arrives as text.
WIRE_SCHEMA = StructType([StructField(name, StringType(), True) for name in WIRE_FIELDS])

# Event types accepted by both validation rule sets, compared exactly.
ALLOWED_EVENT_TYPES = ("view", "add_to_cart", "purchase")

# The production topic; other topics (staging) share the broker.
DEFAULT_TOPIC = "storefront-events"

# A broker record as the batch and streaming readers expose it.
RECORD_SCHEMA = StructType(
    [
        StructField("msg_key", BinaryType(), True),
        StructField("msg_value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition_id", IntegerType(), True),
        StructField("msg_offset", LongType(), True),
        StructField("publish_time", TimestampType(), True),
        StructField("time_type", IntegerType(), True),
    ]
)

# Record metadata kept next to parsed fields.
RECORD_META = ("topic", "partition_id", "msg_offset", "publish_time")

# Total order of deliveries: the latest delivery of an event wins.
DELIVERY_ORDER = ("publish_time", "partition_id", "msg_offset")

# Columns of the serving events table, keyed by event_id.
EVENT_COLUMNS = WIRE_FIELDS

# Columns of the serving source metrics table, keyed by source.
METRIC_COLUMNS = ("source", "event_count", "total_revenue")

# Streaming query names as they appear in checkpoint offset logs.
EVENTS_VALID_QUERY = "events_valid"
EVENTS_REJECTS_QUERY = "events_rejects"
METRICS_TOTALS_QUERY = "metrics_totals"
METRICS_REJECTS_QUERY = "metrics_rejects"
