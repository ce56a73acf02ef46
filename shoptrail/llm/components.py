"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Map each linked node to the smallest node it can reach: ``(node, component)``.

    ``links`` has long columns ``a`` and ``b``. Each step points every node's
    neighbours at the smallest of them, in both directions, until only stars are
    left; this takes a number of steps that grows with the logarithm of the
    longest chain. The links of each step are written below ``folder``, so no
    step depends on the memory of an executor.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, step = None, 0
    while True:
        links.write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = least.select("a", F.col("m").alias("b")).unionByName(smaller).distinct()
