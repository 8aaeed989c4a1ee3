"""Byte and text helpers for message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_or_null(raw: Column) -> Column:
    """The bytes decoded as UTF-8 text, null when they are not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_utf8(raw: Column) -> Column:
    """True for valid UTF-8 bytes, false for invalid ones, null for null."""
    return F.is_valid_utf8(raw.cast("string"))
