"""Shards along the curve; the rows are made up for the tests."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from shoptrail.llm import curve_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, curve string"


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 5), (3, 4), (4, 2)):
        codes = np.indices([1 << bits] * axes).reshape(axes, -1).T
        places = curve_shards.curve_positions(codes, bits)
        assert sorted(places) == list(range(len(codes)))
        steps = np.abs(np.diff(codes[np.argsort(places)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def rows():
    made = [(i, "é" * (i % 97) if i % 3 else "the same text", ["en", "de", "fr", None][i % 4], "web" if i % 5 < 2 else f"s{i * 7 % 40}", i * 31 % 1000, "old", "c")
            for i in range(3000)]
    return [*made, (None, None, None, None, None, None, None), (5, "long " * 400_000, "en", "web", 2_000_000, None, None), made[7], made[7]]


def test_every_row_lands_once_in_shards_of_equal_length(spark, scratch):
    made = rows()
    written = curve_shards.write_shards(spark.createDataFrame(made, SCHEMA), f"{scratch}/a")
    found = written.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))), "curve", "shard", "slot").collect()
    assert sorted((repr(r[0]), r[1], repr(r[2])) for r in found) == sorted((repr(r[0]), zlib.crc32((r[1] or "").encode()), repr(r[6])) for r in made)
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_a_filter_on_any_dimension_meets_few_files(spark, scratch):
    """Values are independent of each other, so that an order by one column would not help with the others."""
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), *[(F.pmod(F.xxhash64("id", F.lit(name)), F.lit(64))).alias(name) for name in ("x", "y", "z")])
    written = curve_shards.write_shards(docs, f"{scratch}/b", dimensions=("x", "y", "z"))
    files = written.groupBy("run").agg(*[f(c).alias(f.__name__ + c) for c in ("x", "y", "z") for f in (F.min, F.max)]).collect()
    assert len(files) >= 200
    for name in ("x", "y", "z"):
        met = sum(f[f"min{name}"] <= 20 <= f[f"max{name}"] for f in files)
        assert met < 0.35 * len(files)


def test_fewer_rows_than_shards_and_none(spark, scratch):
    few = curve_shards.write_shards(spark.createDataFrame(rows()[:3], SCHEMA), f"{scratch}/c")
    assert {(r.slot) for r in few.collect()} == {0} and few.select("shard").distinct().count() == 3
    assert curve_shards.write_shards(spark.createDataFrame([], SCHEMA), f"{scratch}/d").collect() == []
