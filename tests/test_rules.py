"""Which events each rule lets through, and why others fail."""

import pytest

from shoptrail.functions import reject_reasons
from shoptrail.operators import prepare as prep
from tests.helpers import event, record, records_frame

GOOD = {"user_id": "ann", "event_type": "add_to_cart", "product_id": "lamp", "price": "7.25",
        "event_time": "2026-01-05T09:30:00", "source": "kiosk"}
# What is changed in a good event, and where it then belongs: stored, counted, and the reasons for rejecting it.
CLAUSES = {
    "nothing": ({}, True, True, []),
    "no product": ({"product_id": None}, True, True, []),
    "empty texts": ({"user_id": "", "source": ""}, True, True, []),
    "unreadable time": ({"event_time": "soon"}, True, True, []),
    "no user": ({"user_id": None}, False, True, ["missing_user_id"]),
    "no time": ({"event_time": None}, False, True, ["missing_event_time"]),
    "no source": ({"source": None}, False, False, ["missing_source"]),
    "price in words": ({"price": "free"}, False, False, ["bad_price"]),
    "other case": ({"event_type": "Add_To_Cart"}, False, False, ["bad_event_type"]),
    "no type": ({"event_type": None}, None, None, ["bad_event_type"]),
    "no type or price": ({"event_type": None, "price": None}, False, False, ["bad_event_type", "bad_price"]),
}


@pytest.fixture(scope="module")
def prepared(spark):
    rows = [event(name, **(GOOD | change)) for name, (change, *_) in CLAUSES.items()] + [event(None, **GOOD)]
    return prep.prepare_events(records_frame(spark, [record(e, i) for i, e in enumerate(rows)]))


def _ids(df):
    return {r.event_id for r in df.collect()}


def test_each_clause_decides_where_an_event_goes(prepared):
    for place, valid, invalid in ((1, prep.valid_raw_events, prep.invalid_raw_events), (2, prep.valid_metric_events, prep.invalid_metric_events)):
        assert _ids(valid(prepared)) == {name for name, clause in CLAUSES.items() if clause[place]}
        assert _ids(invalid(prepared)) == {name for name, clause in CLAUSES.items() if clause[place] is False} | {None}


def test_reasons_name_every_cause(prepared):
    found = {r.event_id: r.reasons for r in prepared.select("event_id", reject_reasons().alias("reasons")).collect()}
    assert found == {name: clause[3] for name, clause in CLAUSES.items()} | {None: ["missing_event_id"]}
