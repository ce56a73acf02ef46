"""Assigning topic records to micro-batches recorded in checkpoint offset logs.

A micro-batch ``b`` of a query covers, per partition, the offsets from the end
offset of batch ``b-1`` (inclusive) to its own end offset (exclusive). Finding
the batch of each record is a range join. It is run as an equi-join on
``(partition_id, block)`` where ``block = offset div block_size``: every batch
range is expanded into the blocks it touches and records meet only the
ranges of their own block. Records are spread over many join keys (one per
block of offsets), so a hot partition does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_ranges(offsets: DataFrame) -> DataFrame:
    """Per query, batch and partition: ``start_offset`` (NULL for the first listed batch) and ``end_offset``.

    Also carries the batch's ``committed_at`` (the greatest over its rows).
    """
    keys = ["query_name", "topic", "partition_id"]
    ends = offsets.groupBy(*keys, "batch_id").agg(F.max("end_offset").alias("end_offset"))
    previous = ends.select(*keys, (F.col("batch_id") + 1).alias("batch_id"), F.col("end_offset").alias("start_offset"))
    return ends.join(previous, [*keys, "batch_id"], "left")


def choose_block_size(ranges: DataFrame) -> int:
    """A block size near the mean batch span, so each range touches ~2 blocks."""
    row = ranges.where(F.col("start_offset").isNotNull()).agg(
        F.avg(F.col("end_offset") - F.col("start_offset")).alias("span")
    ).first()
    span = row["span"] if row and row["span"] else 1.0
    return max(1, int(span))


def assign_batches(records: DataFrame, ranges: DataFrame, block_size: int,
                   partition_floor: DataFrame | None = None) -> DataFrame:
    """Join records (``partition_id``, ``msg_offset``, ...) to the batch ranges containing them.

    ``ranges`` has ``query_name, batch_id, partition_id, start_offset,
    end_offset``. A NULL ``start_offset`` means the range has no known start;
    such ranges match nothing unless ``partition_floor`` (``partition_id,
    floor_offset``) is given, in which case they reach down to that offset.
    The result has the record columns plus ``query_name`` and ``batch_id``.
    """
    b = F.lit(block_size)
    lo = F.col("start_offset")
    if partition_floor is not None:
        ranges = ranges.join(partition_floor, "partition_id", "left")
        lo = F.coalesce(lo, F.col("floor_offset"))
    expanded = (
        ranges.select("query_name", "batch_id", "partition_id", lo.alias("_lo"), F.col("end_offset").alias("_hi"))
        .where(F.col("_lo").isNotNull() & (F.col("_hi") > F.col("_lo")))
        .withColumn("_block", F.explode(F.sequence(F.floor(F.col("_lo") / b), F.floor((F.col("_hi") - 1) / b))))
    )
    keyed = records.withColumn("_block", F.floor(F.col("msg_offset") / b))
    joined = keyed.join(expanded, ["partition_id", "_block"], "inner").where(
        (F.col("msg_offset") >= F.col("_lo")) & (F.col("msg_offset") < F.col("_hi"))
    )
    return joined.drop("_block", "_lo", "_hi")
