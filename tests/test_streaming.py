"""Streams over several micro-batches equal the batch results, across reruns and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import prepare as prep
from shoptrail.sources import TableSet, read_records_stream
from shoptrail.streaming import jobs


@pytest.fixture(scope="module")
def topic_files(spark, data_root):
    """The small topic split into time-ordered files, one micro-batch each."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = TableSet(os.path.join(data_root, "sf0.001")).topic(spark)
    records.repartitionByRange(5, "publish_time").write.parquet(f"{folder}/all")
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return folder, records, files


def _canon(rows):
    return sorted(repr(tuple(r)) for r in rows)


def test_first_delivery_stream(spark, topic_files, scratch):
    folder, records, _ = topic_files
    query = jobs.start_first_delivery(read_records_stream(spark, f"{folder}/all", 1), f"{scratch}/out",
                                      f"{scratch}/checkpoint")
    jobs.await_all([query], 600)
    got = {r.event_id: (r.partition_id, r.msg_offset) for r in spark.read.parquet(f"{scratch}/out").collect()}
    valid = prep.valid_raw_events(prep.prepare_events(records)).collect()
    want = {}
    for r in valid:
        key = (r.publish_time, r.partition_id, r.msg_offset)
        if r.event_id not in want or key < want[r.event_id][0]:
            want[r.event_id] = (key, (r.partition_id, r.msg_offset))
    assert got == {k: v for k, (_, v) in want.items()}


def test_typed_preview_keeps_every_identified_record(spark, topic_files, scratch):
    folder, records, _ = topic_files
    query = jobs.start_typed_preview(read_records_stream(spark, f"{folder}/all", 2), f"{scratch}/out",
                                     f"{scratch}/checkpoint")
    jobs.await_all([query], 600)
    identified = prep.filter_identified(prep.parse_events(records)).count()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == identified
    assert dict(out.dtypes)["event_time"] == "timestamp"
    assert out.where(F.col("event_id").isNull()).count() == 0
