"""Serving and operational tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSet:
    """Locates the tables of one deployment: ``<root>/<name>.parquet``.

    ``topic_messages`` is the retained topic, ``stored_events`` and
    ``stored_source_metrics`` the serving tables, ``expected_counts`` and
    ``expected_sources`` the replay expectations, ``query_offsets`` the
    checkpoint offset logs and ``log_lines`` the shipped job logs.
    """

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def topic(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "topic_messages")

    def stored_events(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "stored_events")

    def stored_metrics(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "stored_source_metrics")

    def expected_counts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "expected_counts")

    def expected_sources(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "expected_sources")

    def query_offsets(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "query_offsets")

    def log_lines(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "log_lines")
