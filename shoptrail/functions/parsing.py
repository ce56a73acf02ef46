"""Reading the wire format: JSON payloads, prices and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.schema import WIRE_FIELDS, WIRE_SCHEMA

# White space JSON allows around a document.
_JSON_SPACE = " \t\r\n"

# ASCII white space trimmed around a price text.
ASCII_SPACE = " \t\n\r\x0b\x0c"

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent. Java's \d and [0-9] match ASCII digits only.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Non-finite spellings read as numbers, in any letter case.
_SPECIAL_NUMBERS = ("nan", "infinity", "-infinity")

# White space trimmed around an event time: Unicode white space and separators.
_ANY_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# ISO-8601 layouts accepted for event times: a date, optionally followed by T or
# one space and a time with up to six fraction digits, optionally a zone.
_ISO_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


# The JSON reader rewrites unquoted numbers (10.020 to 10.02, 1e3 to 1000.0). To keep
# them as written they are read as text between two of this character, which Unicode
# reserves for use inside programs.
_MARK = "\ufdd0"

# A number that may be rewritten: it has a fraction, an exponent, a sign or many digits, or is NaN or infinite.
_REWRITABLE = r"[:\[,]\s*+(?:[-+NI]|[0-9]++[.eE]|[0-9]{10})"

# What lies between two numbers outside of strings, then a number. Each match begins where the last one ended.
_NEXT_NUMBER = (
    r"""\G((?:[^"'\-+0-9NI]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')*+)"""
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|NaN|[-+]?(?:INF|Infinity))(?=[\s,}\]])"
)


_FRAME = T.StructType([T.StructField("marked", T.BooleanType()), T.StructField("only", T.ArrayType(WIRE_SCHEMA)), T.StructField("end", T.BooleanType())])


def _as_written(value: Column) -> Column:
    """A value with its marked numbers as they stood in the payload."""
    return F.regexp_replace(value, f'"?{_MARK}([^{_MARK}]*){_MARK}"?', "$1")


def _null_wire_struct() -> Column:
    return F.struct(*[F.lit(None).cast("string").alias(name) for name in WIRE_FIELDS])


def _framed(value: Column) -> Column:
    """A value that may be a JSON object as the only element of a list with a field after it, else NULL."""
    text = value.cast("string")
    body = F.btrim(text, F.lit(_JSON_SPACE))
    is_object = F.is_valid_utf8(text) & body.startswith("{") & body.endswith("}")
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"')
    frame = lambda begin, body: F.concat(F.lit(begin), body, F.lit('],"end":true}'))
    return F.when(is_object, F.when(text.rlike(_REWRITABLE), frame('{"marked":true,"only":[', marked)).otherwise(frame('{"only":[', text)))


def _read_wire(value: Column) -> Column:
    """The wire fields of a value that is one JSON object and nothing else, else NULL.

    The reader ignores what follows a complete document, so the text is read as the
    only element of a list with a field after it: text behind the object then breaks
    the document or leaves another number of elements.
    """
    read = F.from_json(_framed(value), _FRAME)

    def fields(found: Column) -> Column:
        only = F.get(found["only"], F.lit(0))
        written = F.struct(*[_as_written(only[name]).alias(name) for name in WIRE_FIELDS])
        return F.when(found["end"] & (F.size(found["only"]) == 1), F.when(found["marked"] & only.isNotNull(), written).otherwise(only))

    return F.get(F.transform(F.array(read), fields), F.lit(0))


def wire_entries(value: Column) -> Column:
    """All keys and values of a message as :func:`parse_wire` reads them, in their order; NULL where it accepts no object."""
    only = "array<map<string,string>>"
    read = F.from_json(_framed(value), f"marked boolean, only {only}, end boolean")
    entries = F.map_entries(F.get(read["only"], F.lit(0)))
    written = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), _as_written(e["value"]).alias("value")))
    return F.when(read["end"] & (F.size(read["only"]) == 1), written)


def is_wire_object(value: Column) -> Column:
    """Whether :func:`parse_wire` accepts a message value as a JSON object."""
    return _read_wire(value).isNotNull()


def parse_wire(value: Column) -> Column:
    """Parse a binary message value into a struct of the seven wire fields.

    The value must be well-formed UTF-8 holding one JSON object. Keys match
    exactly; a missing key or JSON null gives NULL; strings keep their
    unescaped text; numbers and booleans keep their JSON text as written, and so do
    nested values but for the white space between their parts.
    Single-quoted strings and keys are accepted. Anything else (NULL, empty,
    malformed, non-UTF-8, arrays, scalars) gives a struct of seven NULLs.
    """
    return F.coalesce(_read_wire(value), _null_wire_struct())


def read_price(text: Column) -> Column:
    """Price text as DOUBLE; text that is not a plain decimal number gives NULL.

    Leading and trailing ASCII white space is ignored. NaN, Infinity and
    -Infinity (any case) read as those values; negative and zero prices are
    kept. Currency signs, decimal commas, words and non-ASCII digits give NULL.
    """
    trimmed = F.btrim(text, F.lit(ASCII_SPACE))
    readable = trimmed.rlike(_DECIMAL_NUMBER) | F.lower(trimmed).isin(*_SPECIAL_NUMBERS)
    return F.when(readable, trimmed.try_cast("double"))


def read_whole_number(text: Column) -> Column:
    """Whole-number text as BIGINT (ASCII white space ignored), else NULL."""
    trimmed = F.btrim(text, F.lit(ASCII_SPACE))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def read_event_time(text: Column) -> Column:
    """Event time text as a TIMESTAMP instant, NULL when not recognised.

    Accepts ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd`` then ``T`` or a space
    then ``HH:mm:ss`` with an optional 1-6 digit fraction; either may end in
    ``Z`` or ``+HH:mm``/``-HH:mm``. Surrounding white space is ignored. Text
    without a zone is UTC, whatever the session time zone. Impossible dates,
    other layouts and epoch digits give NULL.

    Most texts match the layout as they are, so one pattern test decides; the
    white-space trim runs only for the rest.
    """
    trimmed = F.regexp_replace(text, rf"^{_ANY_SPACE}+|{_ANY_SPACE}+$", "")
    candidate = F.when(text.rlike(_ISO_TIME), text).when(trimmed.rlike(_ISO_TIME), trimmed)
    # A matching text of at most 16 characters is a bare date, maybe with a zone.
    is_date = F.length(candidate) <= 16
    date_part = F.substring(candidate, 1, 10)
    zone_part = F.substring(candidate, 11, 6)
    with_time = F.when(is_date, F.concat(date_part, F.lit("T00:00:00"), zone_part)).otherwise(candidate)
    has_zone = with_time.endswith("Z") | F.substring(with_time, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(candidate.isNotNull(), zoned.try_cast("timestamp"))
