"""Latest-per-key, merges, range assignment and block-wise scans against brute force."""

import random

from pyspark.sql import functions as F

from shoptrail.operators.latest import latest_per_key, merge_versions
from shoptrail.operators.ranges import assign_batches, batch_ranges
from shoptrail.operators.sequence import neighbour_value, running_sum


def test_latest_per_key_with_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = "" if i % 3 == 0 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(5), rng.randrange(3), i, f"v{i}"))
    rows.append((None, 9, 9, 9999, "null-key"))
    df = spark.createDataFrame(rows, "k string, t int, p int, o int, v string").repartition(4)
    got = {r.k: r.v for r in latest_per_key(df, "k", ["v"], order=["t", "p", "o"]).collect()}
    want = {}
    for k, t, p, o, v in rows:
        if k not in want or (t, p, o) > want[k][0]:
            want[k] = ((t, p, o), v)
    assert got == {k: v for k, (_, v) in want.items()}


def test_merge_versions_replaces_wholesale_and_is_idempotent(spark):
    base = spark.createDataFrame([("a", 1.0, "x"), ("b", None, "y"), ("c", float("nan"), None)],
                                 "id string, price double, s string")
    updates = spark.createDataFrame(
        [("a", None, None, 5, 0, 1), ("a", 2.0, "late", 6, 0, 1), ("d", 3.0, "new", 1, 0, 1)],
        "id string, price double, s string, publish_time int, partition_id int, msg_offset int",
    )
    once = merge_versions(base, updates, "id", ["id", "price", "s"])
    twice = merge_versions(once, updates, "id", ["id", "price", "s"])
    rows = {r.id: (r.price, r.s) for r in once.collect()}
    assert rows["a"] == (2.0, "late") and rows["b"] == (None, "y") and rows["d"] == (3.0, "new")
    assert rows["c"][0] != rows["c"][0]
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_assign_batches_matches_brute_force(spark):
    rng = random.Random(3)
    offsets, records = [], []
    for part in range(3):
        end = 100 * part + rng.randrange(10)
        first_end = end
        for batch in range(4, 15):
            end += rng.randrange(0, 30)
            offsets.append(("q", batch, "t", part, end))
        records += [(part, o) for o in range(first_end - 20, end + 20)]
    off = spark.createDataFrame(offsets, "query_name string, batch_id long, topic string, partition_id int, end_offset long")
    rec = spark.createDataFrame(records, "partition_id int, msg_offset long")
    ranges = batch_ranges(off)
    for block in (1, 7, 1000):
        got = sorted((r.partition_id, r.msg_offset, r.batch_id) for r in assign_batches(rec, ranges, block).collect())
        want = []
        ends = {}
        for _, b, _, p, e in offsets:
            ends.setdefault(p, []).append((b, e))
        for p, o in records:
            series = sorted(ends[p])
            for (b0, e0), (b1, e1) in zip(series, series[1:]):
                if e0 <= o < e1:
                    want.append((p, o, b1))
        assert got == sorted(want)


def test_block_scans_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for f in ("a", "b"):
        for line in range(1, 120):
            if rng.random() < 0.8:
                rows.append((f, line, rng.choice([None, None, rng.randrange(50)])))
    df = spark.createDataFrame(rows, "f string, line long, v long")
    for block in (5, 64, 1 << 16):
        out = neighbour_value(df, ["f"], "line", "v", "prev", block_size=block)
        out = neighbour_value(out, ["f"], "line", "v", "next", following=True, block_size=block)
        out = running_sum(out.withColumn("w", F.coalesce("v", F.lit(0))), ["f"], "line", "w", "cum", block_size=block)
        got = {(r.f, r.line): (r.prev, r.next, r.cum) for r in out.collect()}
        for f in ("a", "b"):
            seq = sorted((line, v) for g, line, v in rows if g == f)
            for i, (line, v) in enumerate(seq):
                prev = next((x for _, x in reversed(seq[:i]) if x is not None), None)
                nxt = next((x for _, x in seq[i + 1:] if x is not None), None)
                cum = sum((x or 0) for _, x in seq[: i + 1])
                assert got[(f, line)] == (prev, nxt, cum), (block, f, line)
