import math

from pyspark.sql import functions as F

from shoptrail.functions import decode_utf8, parse_wire, read_event_time, read_price
from shoptrail.operators import prepare as prep
from tests.helpers import record, records_frame


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_reading(spark):
    texts = ["7.25", " 7.25 ", "-4.99", "1e3", ".5", "0", "5.", "NaN", "infinity", "-Infinity", "",
             "$12.50", "12,50", "12.5.1", "free", "١٢.00", "1d", "0x1p3", None]
    got = _one(spark, read_price, texts)
    assert got[:6] == [7.25, 7.25, -4.99, 1000.0, 0.5, 0.0]
    assert got[6] == 5.0
    assert math.isnan(got[7]) and got[8] == float("inf") and got[9] == float("-inf")
    assert got[10:] == [None] * 9


def test_event_time_reading(spark):
    texts = [
        "2026-03-02T00:10:39",
        "2026-03-02 00:10:39.5",
        "2026-03-02T00:10:39.123456Z",
        "2026-03-02T01:10:39+01:00",
        "2026-03-02",
        "2026-03-02Z",
        "  2026-03-02T00:10:39 ",
        "2026-03-02T00:10:39.1234567",
        "2026-13-45T99:00:00",
        "03/04/2026 10:00",
        "1772417747622",
        "soon",
        "",
        None,
    ]
    got = _one(spark, read_event_time, texts)
    as_text = [None if g is None else g.strftime("%Y-%m-%d %H:%M:%S.%f") for g in got]
    assert as_text[:7] == [
        "2026-03-02 00:10:39.000000",
        "2026-03-02 00:10:39.500000",
        "2026-03-02 00:10:39.123456",
        "2026-03-02 00:10:39.000000",
        "2026-03-02 00:00:00.000000",
        "2026-03-02 00:00:00.000000",
        "2026-03-02 00:10:39.000000",
    ]
    assert as_text[7:] == [None] * 7


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, lambda c: F.unix_seconds(read_event_time(c)), ["2026-03-02T00:00:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1772409600]


def test_decode_matches_python_replacement(spark):
    # Deliberately broken byte sequences, made up for this test.
    samples = [b"a\xffb", b"a\xe2\x82", b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b" x ", b""]
    got = _one(spark, decode_utf8, [bytearray(s) for s in samples], "binary")
    assert got == [s.decode("utf-8", "replace") for s in samples]


def test_parse_wire(spark):
    # Payloads made up for this test, covering each malformed shape.
    payloads = [
        '{"event_id": "1", "price": 10.02, "source": "web", "extra": {"a": 1}}',
        "{'event_id': 'x', 'user_id': 'u'}",
        '{"Event_ID": "1", "event_id": null, "source": ""}',
        '[{"event_id": "1"}]',
        "null",
        "",
        '{"event_id": "1", "user_id"',
        '{"event_id": "1"}garbage',
        '{"event_type": true, "product_id": {"k": [1, 2]}}',
    ]
    rows = [(bytearray(p.encode()),) for p in payloads] + [(bytearray(b'{"event_id": "\xff"}'),), (None,)]
    df = spark.createDataFrame(rows, "v binary").select(parse_wire(F.col("v")).alias("w")).select("w.*")
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("1", None, None, None, "10.02", None, "web")
    assert got[1] == ("x", "u", None, None, None, None, None)
    assert got[2] == (None, None, None, None, None, None, "")
    assert all(g == (None,) * 7 for g in got[3:8])
    assert got[8] == (None, None, "true", '{"k":[1,2]}', None, None, None)
    assert got[9] == (None,) * 7 and got[10] == (None,) * 7


def test_parse_runs_json_once_per_record(spark):
    records = records_frame(spark, [record({"event_id": "1"}, 1)])
    valid = prep.valid_raw_events(prep.prepare_events(records))
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def _plain_python_time(text):
    import datetime as dt
    import re

    if text is None:
        return None
    t = text.strip()
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?",
                     t, re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def test_event_time_matches_plain_python_on_topic_texts(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        records = spark.read.parquet(f"{folder}/topic_messages.parquet")
        texts = prep.parse_events(records).select("event_time").distinct()
        rows = texts.select("event_time", F.unix_micros(read_event_time(F.col("event_time"))).alias("us")).collect()
        for row in rows:
            want = _plain_python_time(row.event_time)
            want_us = None if want is None else int((want - __import__("datetime").datetime(1970, 1, 1))
                                                    .total_seconds() * 1_000_000)
            assert row.us == want_us, row.event_time
