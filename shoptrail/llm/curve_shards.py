"""Shards of documents along a Hilbert curve through their metadata.

Documents that are alike in several columns lie close together on the curve, so
every file holds a small range of each column. A reader that filters on any of them
skips most files by the column statistics that Parquet keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.operators.sequence import total_in_order
from shoptrail.session import new_run_dir

#: Each column is cut into 2 ** BITS ranges of about equally many documents.
BITS = 4
SHARDS = 16
#: A shard consists of about so many runs at least, and a run of at most about so many bytes of text. Each is a file.
RUNS_OF_SHARD, RUN_BYTES = 16, 128 << 20
DIMENSIONS = ("source", "lang", "n_chars")
_OWN = ("shard", "run", "slot")


def curve_positions(codes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``codes``, whole numbers below ``2 ** bits``.

    From the highest bit down, the cube is halved along each axis, and the part that
    a point lies in is turned so that the curve enters and leaves it at the right corners.
    """
    axes = codes.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            upper, exchange = axis & bit != 0, (axes[0] ^ axis) & (bit - 1)
            axes[0] ^= np.where(upper, bit - 1, exchange)
            axis ^= np.where(upper, 0, exchange)
    axes = np.bitwise_xor.accumulate(axes)
    turn = np.zeros_like(axes[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[-1] & bit, bit - 1, 0)
    place = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in axes ^ turn:
            place = place << 1 | axis >> b & 1
    return place


def quantile_code(table: DataFrame, name: str, bits: int, folder: str) -> Column:
    """Which of ``2 ** bits`` ranges, about equal in rows, the value of a column lies in; null is in the lowest.

    Works for text and numbers alike. A value is never split, however frequent. Only
    the ends of the ranges come to the driver.
    """
    parts = 1 << bits
    values = table.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    totals = total_in_order(values, ["value"], "n", "up_to", folder)
    rows = totals.agg(F.max("up_to")).first()[0] or 1
    share = lambda total: F.floor(total * parts / rows)
    ends = totals.where((share(F.col("up_to")) > share(F.col("up_to") - F.col("n"))) & (F.col("up_to") < rows)).select("value").collect()
    return sum((F.when(F.col(name) > F.lit(end.value), 1).otherwise(0) for end in ends), F.lit(0))


def _on_curve(bits: int):
    @F.pandas_udf("long")
    def place(*codes: pd.Series) -> pd.Series:
        return pd.Series(curve_positions(np.column_stack(codes), bits))
    return place


def write_shards(docs: DataFrame, folder: str, dimensions: Sequence[str] = DIMENSIONS, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Write every row of ``docs`` to one of ``shards`` folders, in the order of the curve, and return the written table.

    Shards differ by at most one row. The result has the columns of ``docs``, then
    ``shard``, ``run`` (a file: a stretch of the curve) and ``slot``, the row's place in
    its shard from 0 on. Columns of ``docs`` with these names are replaced.

    Where many documents share one place on the curve, their order there follows a
    hash of ``doc_id``, which also cuts the place into several runs. Null values of a
    dimension sort lowest; null texts, null ids and repeated rows are kept as they are.
    """
    spark = docs.sparkSession
    docs = docs.drop(*_OWN)
    tie, size = F.xxhash64("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    docs.select(*dimensions, tie.alias("tie"), size.cast("long").alias("size")).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    codes = [quantile_code(measured, name, bits, f"{folder}/values-{i}") for i, name in enumerate(dimensions)]
    curve = _on_curve(bits)(*codes)

    rows, total = measured.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    # A row counts half by its text and half as a row, so that no run has far more of either than the others.
    mean = total // max(rows, 1)
    run_bytes = min(RUN_BYTES, -(-2 * total // (RUNS_OF_SHARD * shards)))
    placed = measured.select("tie", (F.col("size") + mean).alias("size"), curve.alias("curve"))
    # At most 2 ** (bits * dimensions) places; one with more text than a run holds is cut into pieces.
    places = placed.groupBy("curve").agg(F.ceil(F.sum("size") / run_bytes).alias("pieces"))
    piece = F.pmod("tie", "pieces").alias("piece")
    pieces = placed.join(places, "curve").groupBy("curve", "pieces", piece).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    before = Window.orderBy("curve", "piece").rowsBetween(Window.unboundedPreceding, -1)
    (pieces.select("curve", "pieces", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                   F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / run_bytes).alias("run"))
     .withColumn("first", F.min("first").over(Window.partitionBy("run"))).write.parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")

    place = F.row_number().over(Window.partitionBy("run").orderBy("curve", "piece", "tie")) - 1 + F.col("first")
    shard = F.floor(F.col("place") * shards / F.lit(max(rows, 1)))
    (docs.select(F.struct("*").alias("doc"), tie.alias("tie"), curve.alias("curve"))
     .join(runs.select("curve", "pieces").distinct(), "curve").withColumn("piece", F.pmod("tie", "pieces"))
     .join(runs.drop("pieces"), ["curve", "piece"])
     .withColumn("place", place).withColumn("shard", shard.cast("int"))
     .select("doc.*", "shard", "run", (F.col("place") - F.ceil(F.col("shard") * F.lit(rows) / shards)).alias("slot"))
     .sortWithinPartitions("shard", "run", "slot")
     .write.partitionBy("shard", "run").option("compression", "zstd").parquet(f"{folder}/shards"))
    schema = docs.withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0), "run": F.lit(0).cast("long")}).schema
    return spark.read.schema(schema).parquet(f"{folder}/shards")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document of ``documents`` went, with the size and checksum of its text as read back from the shards."""
    written = write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "run")
