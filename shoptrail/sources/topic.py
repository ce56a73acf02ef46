"""The event topic as batch and streaming DataFrames.

A broker source exposes one row per record. The Kafka source names its
columns ``key, value, topic, partition, offset, timestamp, timestampType``;
the jobs use ``msg_key, msg_value, topic, partition_id, msg_offset,
publish_time, time_type`` so that no column is an SQL keyword. Retained topic
dumps in Parquet already use the job names and serve as a replayable stand-in
for the broker in batch jobs, tests and local streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schema import DEFAULT_TOPIC, RECORD_SCHEMA

_KAFKA_RENAMES = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "partition_id",
    "offset": "msg_offset",
    "timestamp": "publish_time",
    "timestampType": "time_type",
}


def normalize_kafka(df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the record layout used by every job."""
    return df.select(*[F.col(src).alias(dst) for src, dst in _KAFKA_RENAMES.items()])


def kafka_records(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                  starting_offsets: str = "earliest", stream: bool = True, max_offsets_per_trigger: int = 10_000_000,
                  options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka package on the classpath).

    ``starting_offsets`` is ``earliest`` (replay retained history), ``latest``
    (only later records) or a JSON map of per-partition offsets, as written by
    a checkpoint. A restarted query with a checkpoint ignores it and resumes.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return normalize_kafka(reader.load())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Retained topic records from Parquet (columns as in ``RECORD_SCHEMA``)."""
    return spark.read.parquet(path)


def _as_stream_path(path: str) -> str:
    # A file stream watches a folder or a glob; a single dump file is watched
    # through a glob that matches exactly that file.
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Topic records from a folder of Parquet dumps (or one dump file), as a stream.

    Each new file is picked up once; the checkpoint remembers which files were
    processed, so a restarted query resumes without loss or double reads. A
    micro-batch takes files up to a number or, without one, a size, so that a long
    history is not one batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(_as_stream_path(path))


def records_of_topic(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Keep one topic's records (all topics for ``None``); the filter reaches the scan."""
    return records if topic is None else records.where(F.col("topic") == F.lit(topic))
