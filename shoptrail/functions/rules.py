"""Validation rules for parsed and prepared events.

Each cause for which an event can fail is defined once, in :data:`CAUSES`; the
rules, the reasons given to producers and the quality report all derive from it.

A test of the event type is NULL for a NULL type. An event that fails nothing
else then has a NULL rule and lands in neither the valid nor the invalid output,
as filters keep TRUE only.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schema import ALLOWED_EVENT_TYPES, WIRE_FIELDS


def type_allowed(event_type: Column | None = None) -> Column:
    """Exact, case-sensitive allow-list test; NULL for a NULL type."""
    column = F.col("event_type") if event_type is None else event_type
    return column.isin(*ALLOWED_EVENT_TYPES)


#: Cause of failure -> test that is TRUE where an event fails, in the order in which reasons are listed.
#: Empty strings count as present, and event_time is not read, so unreadable time text passes.
CAUSES = {
    "missing_event_id": lambda: F.isnull("event_id"),
    "missing_user_id": lambda: F.isnull("user_id"),
    "bad_event_type": lambda: ~type_allowed(),
    "missing_event_time": lambda: F.isnull("event_time"),
    "missing_source": lambda: F.isnull("source"),
    "bad_price": lambda: F.isnull("price"),
}
#: Causes that do not keep an event out of the source metrics.
STORE_ONLY_CAUSES = ("missing_user_id", "missing_event_time")


def _passes(causes: list[str]) -> Column:
    return ~reduce(or_, [CAUSES[name]() for name in causes])


def raw_rule() -> Column:
    """Rule an event must pass before it is stored: it fails for no cause."""
    return _passes(list(CAUSES))


def metric_rule() -> Column:
    """Looser rule for counting toward source metrics: user and time may be NULL."""
    return _passes([name for name in CAUSES if name not in STORE_ONLY_CAUSES])


def fails(cause: str) -> Column:
    """TRUE or FALSE; a NULL event type counts as a bad one."""
    return F.coalesce(CAUSES[cause](), F.lit(True))


def all_fields_null() -> Column:
    """TRUE when none of the seven wire fields was recovered from the payload."""
    return F.coalesce(*[F.col(name).cast("string") for name in WIRE_FIELDS]).isNull()


def reject_reasons() -> Column:
    """Every cause for which a prepared event fails the raw rule.

    An unparseable record (all seven fields NULL) lists only ``unparseable``.
    """
    found = F.array_compact(F.array(*[F.when(fails(cause), F.lit(cause)) for cause in CAUSES]))
    return F.when(all_fields_null(), F.array(F.lit("unparseable"))).otherwise(found)
