"""Follow-up of rejected events, and each alert condition in both states. The inputs are made up for the tests."""

import datetime as dt

from shoptrail.operators.prepare import prepare_events
from shoptrail.plans.alerts import alert_conditions
from tests.helpers import BASE_TIME, event, record, records_frame


def _sale(event_id, price="1.00", kind="view", source="web"):
    return event(event_id, "ann", kind, "lamp", price, "2026-04-15T18:00:00", source)


def _tables(spark, folder, healthy):
    stored = [("1", "ann", "view", "lamp", 1.0, BASE_TIME, "web")]
    tables = {
        "topic_messages": records_frame(spark, [record(_sale("1"), 0), *([] if healthy else [record(_sale("2", "free"), 1), record("oops", 2)])]),
        "stored_events": spark.createDataFrame(stored, "event_id string, user_id string, event_type string, product_id string, price double, event_time timestamp, source string"),
        "stored_source_metrics": spark.createDataFrame([("web", 1 if healthy else 5, 1.0), ("app", 0 if healthy else 2, 0.0)], "source string, event_count long, total_revenue double"),
        "query_offsets": spark.createDataFrame([("a", 0, "t", 0, 1, BASE_TIME), ("a", 1, "t", 0, 1, BASE_TIME + dt.timedelta(seconds=200)), ("b", 0, "t", 0, 1, BASE_TIME)],
                                               "query_name string, batch_id long, topic string, partition_id int, end_offset long, committed_at timestamp"),
        "log_lines": spark.createDataFrame([("h", "f", i, f"2026-04-15 18:00:00,000 {text}") for i, text in enumerate(
            ["INFO raw-ingest Batch 1: wrote 1 valid rows", *([] if healthy else ["ERROR raw-ingest Batch 2: write failed"])])],
            "host string, log_file string, line_no long, line string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return tables


def test_alerts_fire_when_they_should(spark, scratch):
    _tables(spark, f"{scratch}/good", healthy=True)
    _tables(spark, f"{scratch}/bad", healthy=False)
    cases = lambda name, seconds: {r.alert: r.cases for r in alert_conditions(spark, f"{scratch}/{name}", BASE_TIME + dt.timedelta(seconds=seconds)).collect() if r.fired}
    assert cases("good", 300) == {}
    assert cases("good", 301) == {"no_store_updates": 1, "queries_stopped": 1}
    assert cases("bad", 600) == {"no_store_updates": 1, "invalid_rows": 2, "duplicate_totals": 2, "write_failures": 1, "queries_stopped": 2}


def test_events_without_totals(spark, scratch):
    tables = _tables(spark, f"{scratch}/all", healthy=True)
    for name, table in tables.items():
        table.limit(0 if name == "stored_source_metrics" else 100).write.parquet(f"{scratch}/none/{name}.parquet")
    found = {r.alert: (r.cases, r.fired) for r in alert_conditions(spark, f"{scratch}/none", BASE_TIME).collect()}
    assert len(found) == 6 and found["metrics_not_updated"] == (1, True) and found["write_failures"] == (0, False)
