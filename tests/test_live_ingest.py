"""The live service, its audit, merged tables and restarts at recorded offsets. All messages are made up for the tests."""

import datetime as dt
import json
import tempfile
import time

import pytest
from shoptrail.sources import read_records_stream
from shoptrail.streaming import jobs
from tests.helpers import event, record, records_frame


def _sale(event_id, price="1.00", kind="view", source="web", user="ann"):
    return event(event_id, user, kind, "lamp", price, "2026-04-15T18:00:00", source)


BATCHES = [
    [record(_sale("a"), 0), record(_sale("b", "free"), 1), record(_sale("c", kind=None), 0, partition=1)],
    [record("oops", 2), record(None, 3)],
    [record(_sale("a", "5.00"), 4), record(_sale("d", source="app", user=None), 7, partition=1), record(_sale("z"), 0, topic="other")],
]


@pytest.fixture(scope="module")
def topic(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(BATCHES):
        records_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{i}")
    return f"{folder}/*"


def test_service_ends_when_one_query_ends(spark, topic, scratch):
    live = jobs.Trigger(available_now=False, interval="0 seconds")
    start = lambda name: jobs.start_raw_ingest(read_records_stream(spark, topic), f"{scratch}/{name}", f"{scratch}/checkpoint-{name}", trigger=live)
    first, second = start("a"), start("b")
    while second.lastProgress is None:
        time.sleep(0.2)
    second.stop()
    jobs.await_any([first, second])
    assert not first.isActive

    def broken(batch, batch_id):
        raise ValueError("made up")
    first = start("c")
    failing = read_records_stream(spark, topic).writeStream.foreachBatch(broken).option("checkpointLocation", f"{scratch}/broken").start()
    with pytest.raises(RuntimeError, match="made up"):
        jobs.await_any([first, failing])
    assert not first.isActive
