"""Versions of events and silences of sources against going through all records in order. Rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest

from shoptrail.plans import history
from tests.helpers import BASE_TIME

DELIVERIES = ("event_id string, user_id string, event_type string, product_id string, price double, event_time timestamp, source string, "
              "publish_time timestamp, partition_id int, msg_offset long")


def _at(seconds):
    return (BASE_TIME + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_versions(spark, scratch, block):
    rng = random.Random(6)
    rows = [("" if i % 2 else f"e{rng.randrange(60)}", "ann", "view", rng.choice([None, "lamp"]), rng.choice([1.0, float("nan")]), None, "web",
             _at(rng.randrange(80)), i % 3, i) for i in range(500)]
    expected = []
    for event_id, of_event in groupby(sorted(rows, key=lambda r: (r[0], *r[7:])), key=lambda r: r[0]):
        versions = [list(g) for _, g in groupby(of_event, key=lambda r: repr(r[1:7]))]
        for n, version in enumerate(versions, 1):
            end = versions[n][0][7] if n < len(versions) else None
            expected.append((event_id, n, *version[0][1:7], version[0][7], end, len(version)))
    found = history.event_versions(spark.createDataFrame(rows, DELIVERIES), scratch, block).collect()
    assert sorted(repr(tuple(r)) for r in found) == sorted(map(repr, expected))


def test_only_events_delivered_again_are_put_in_order(spark, scratch):
    rows = [(f"e{i}", "ann", "view", None, float(i), None, "web", _at(i), 0, i) for i in range(50)]
    again = [("e3", "ann", "view", None, 9.5, None, "web", _at(60), 0, 60), ("e4", "ann", "view", None, 4.0, None, "web", _at(61), 0, 61)]
    found = {(r.event_id, r.version): r for r in history.event_versions(spark.createDataFrame(rows + again, DELIVERIES), scratch).collect()}
    assert len(found) == 51
    assert (found["e3", 1].valid_to, found["e3", 2].price, found["e4", 1].deliveries, found["e5", 1].deliveries) == (_at(60), 9.5, 2, 1)
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/ranges").collect()) == ["e3", "e3", "e4", "e4"]


def test_versions_of_rows_without_id_time_or_values(spark, scratch):
    empty = (None,) * 6
    rows = [(None, *empty, _at(1), 0, 1), ("a", *empty, None, 0, 2), ("b", *empty, None, 0, 3), ("b", "ann", *empty[1:], None, 0, 4), ("b", "ann", *empty[1:], _at(5), 0, 5)]
    for name, made, unnumbered in (("one", rows, 1), ("two", [*rows, (None, "ann", *empty[1:], _at(6), 0, 6)], 2)):
        found = history.event_versions(spark.createDataFrame(made, DELIVERIES), f"{scratch}/{name}").collect()
        assert sorted((repr(r.event_id), r.version, r.user_id, r.valid_from, r.valid_to, r.deliveries) for r in found) == [
            ("'a'", 1, None, None, None, 1), ("'b'", 1, None, None, _at(5), 1), ("'b'", 2, "ann", _at(5), None, 2), ("None", None, None, _at(1), None, unnumbered)]
    assert history.event_versions(spark.createDataFrame([], DELIVERIES), f"{scratch}/none").collect() == []


@pytest.mark.parametrize("block", [5, 1 << 16])
def test_silences(spark, scratch, block):
    rng = random.Random(9)
    rows = [(rng.choice(["web"] * 6 + ["app", "shop", "", None]), _at(rng.randrange(150))) for _ in range(400)] + [("early", _at(-5)), ("late", _at(500))]
    times, expected = defaultdict(list), {}
    for source, at in rows:
        if source is not None:
            times[source].append(at)
    for source, own in times.items():
        others = [at for other in times if other != source for at in times[other]]
        moments = sorted(set(own))
        gaps = [(sum(a < at and (b is None or at < b) for at in others), a, b) for a, b in zip(moments, [*moments[1:], None])]
        size, begin, end = min(gaps, key=lambda g: (-g[0], g[1]))
        expected[source] = (len(own), begin, end, size, pytest.approx(size * len(own) / len(others)))
    found = history.longest_silences(spark.createDataFrame(rows, "source string, publish_time timestamp"), scratch, block)
    assert {r.source: tuple(r)[1:] for r in found.collect()} == expected


def test_one_source_and_none(spark, scratch):
    find = lambda rows, name: [tuple(r) for r in history.longest_silences(spark.createDataFrame(rows, "source string, publish_time timestamp"), f"{scratch}/{name}").collect()]
    assert find([("web", _at(0)), ("web", _at(9))], "a") == [("web", 2, _at(0), _at(9), 0, 0.0)]
    assert find([(None, _at(0))], "b") == []
