"""Turning message bytes into text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_utf8_text(value: Column) -> Column:
    """TRUE when the binary value is well-formed UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(value.cast("string"))


def decode_utf8(value: Column) -> Column:
    """Decode a binary value as UTF-8, replacing each ill-formed sequence by U+FFFD.

    Valid text, white space and the empty value are kept exactly; NULL stays NULL.
    """
    return F.make_valid_utf8(value.cast("string"))
