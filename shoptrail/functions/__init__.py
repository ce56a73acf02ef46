"""Column expressions: decoding, parsing, typing, validation rules, formatting.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from shoptrail.functions.decode import decode_utf8, is_utf8_text
from shoptrail.functions.parsing import (
    is_wire_object,
    parse_wire,
    read_event_time,
    read_price,
    read_whole_number,
    wire_entries,
)
from shoptrail.functions.rules import (
    all_fields_null,
    metric_rule,
    raw_rule,
    fails,
    reject_reasons,
    type_allowed,
)

__all__ = [
    "decode_utf8",
    "is_utf8_text",
    "is_wire_object",
    "parse_wire",
    "read_event_time",
    "read_price",
    "read_whole_number",
    "wire_entries",
    "all_fields_null",
    "metric_rule",
    "raw_rule",
    "fails",
    "reject_reasons",
    "type_allowed",
]
