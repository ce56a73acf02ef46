"""What must hold when jobs restart, clocks are wrong or messages are broken. All inputs are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import parse_wire
from shoptrail.functions.parsing import read_event_time
from shoptrail.plans import logs
from shoptrail.sources import read_records_stream
from shoptrail.streaming import jobs
from tests.helpers import event, record, records_frame


def _one(name, source="web", price="1.00", time="2026-04-15T18:00:00"):
    return event(name, "ann", "view", "lamp", price, time, source)


def _stream(spark, folder, rows):
    """Each row in a file of its own, so each is a micro-batch."""
    for i, row in enumerate(rows):
        records_frame(spark, [row]).coalesce(1).write.mode("append").parquet(f"{folder}/{i:03}")
    return read_records_stream(spark, f"{folder}/*", 1)


@pytest.mark.parametrize("text, expected", [
    ('{"event_id":"1"}', "1"), (' {"event_id":"1"} \n', "1"), ('{"event_id":"1"}{"event_id":"2"}', None), ('{"event_id":"1"}}', None),
    ('{"event_id":"1"} junk {}', None), ('{"event_id":"1"},{"event_id":"2"}', None), ('{"event_id":"1"}] [{}', None), ('{"event_id":"1"', None)])
def test_only_one_whole_object_is_accepted(spark, text, expected):
    assert spark.range(1).select(parse_wire(F.lit(text.encode()))["event_id"]).first()[0] == expected


def test_time_may_end_in_a_line_break(spark):
    text = spark.createDataFrame([("2026-03-02T00:10:39Z\n",), ("2026-03-02T00:10:39Z\nx",)], "t string")
    assert [r[0] is not None for r in text.select(read_event_time(F.col("t"))).collect()] == [True, False]


def test_future_date_does_not_drop_events_on_time(spark, scratch):
    rows = [record(_one(str(i), time=f"2026-04-15T{18 + i}:00:00"), i, seconds=3600 * i) for i in range(5)]
    rows.insert(1, record(_one("future", time="2026-04-19T00:00:00"), 99, seconds=60))
    jobs.await_all([jobs.start_watermarked_hourly(_stream(spark, f"{scratch}/in", rows), f"{scratch}/out", f"{scratch}/checkpoint")])
    found = spark.read.parquet(f"{scratch}/out").groupBy().sum("event_count").first()[0]
    assert found == 2  # the hours that the watermark has passed; the future date would have left one


def test_batches_of_sinks_and_log_are_compared(spark):
    stamp = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
    recorded = spark.createDataFrame(
        [("h", "raw-ingest", "a1", b, sink, n, stamp) for b, sink, n in [(0, "write", 5), (0, "write", 5), (0, "reject", 0), (1, "write", 7), (1, "reject", 2)]],
        "host string, job string, app_id string, batch_id long, sink string, row_count long, recorded_at timestamp")
    texts = ["Batch 9: wrote 1 valid rows", "Starting job raw-ingest (app a1)", "Batch 0: wrote 5 valid rows", "Batch 1: wrote 7 valid rows", "Batch 1: rejected 3 rows"]
    lines = spark.createDataFrame([("h", "raw_ingest.log", i, f"2026-04-15 18:00:0{i},000 {'WARNING' if 'rejected' in t else 'INFO'} raw-ingest {t}")
                                   for i, t in enumerate(texts)], "host string, log_file string, line_no long, line string")
    found = {(r.app_id, r.batch_id): tuple(r)[4:] for r in logs.batch_audit(recorded, lines).collect()}
    assert found == {("a1", 0): (5, 0, 5, 0, True), ("a1", 1): (7, 2, 7, 3, False), (None, 9): (None, None, 1, 0, False)}
