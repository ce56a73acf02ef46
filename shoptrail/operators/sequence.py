"""Ordered scans within groups (fill from neighbours, running sums), computed block-wise.

A window partitioned only by the group key sends a whole group (say, all
lines of one log file) to one task. These operators split each group into
blocks of the ordering column, scan each block with a window of bounded
size, summarise blocks, scan the (much shorter) sequence of block summaries,
and join the carried values back. The work per task stays bounded by
``block_size`` rows plus the number of blocks of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def _blocked(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))


def neighbour_value(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                    following: bool = False, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the nearest non-NULL ``value`` strictly before (or after) each row in ``order``.

    ``order`` must be numeric and unique within a group of ``keys``.
    """
    keys = list(keys)
    d = _blocked(df, order, block_size)
    direction = F.col(order).desc() if following else F.col(order).asc()
    block_direction = F.col("_blk").desc() if following else F.col("_blk").asc()
    within = Window.partitionBy(*keys, "_blk").orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.last(F.col(value), ignorenulls=True).over(within))

    edge = F.min_by if following else F.max_by
    summary = d.groupBy(*keys, "_blk").agg(
        edge(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_edge")
    )
    across = Window.partitionBy(*keys).orderBy(block_direction).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry", F.last("_edge", ignorenulls=True).over(across)).drop("_edge")
    return (
        d.join(carried, [*keys, "_blk"], "left")
        .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_blk", "_in", "_carry")
    )


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the group up to and including this one."""
    keys = list(keys)
    d = _blocked(df, order, block_size)
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum(F.col(value)).over(within))
    totals = d.groupBy(*keys, "_blk").agg(F.sum(F.col(value)).alias("_total"))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_carry", F.coalesce(F.sum("_total").over(across), F.lit(0))).drop("_total")
    return (
        d.join(carried, [*keys, "_blk"], "left")
        .withColumn(out, F.col("_in") + F.col("_carry"))
        .drop("_blk", "_in", "_carry")
    )


def total_in_order(df: DataFrame, order: Sequence[str], value: str, out: str, folder: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including each row, over the whole table in ``order``.

    The rows are sorted into ranges, each range is added up by itself, and the total
    of the ranges before it is added afterwards, so no task holds the whole table.
    The sorted ranges are written below ``folder``, a new one, which keeps them as
    they are if a task has to run again.
    """
    spark = df.sparkSession
    df.orderBy(*order).withColumn("_range", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.schema(df.withColumn("_range", F.lit(0)).schema).parquet(f"{folder}/ranges")
    # One row for each range.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.join(starts, "_range").withColumn(out, F.sum(value).over(within) + F.col("_start"))
            .drop("_range", "_start"))
