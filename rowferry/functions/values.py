"""Conversions between strings, external types and declared types. Values are never truncated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, TimestampNTZType

from rowferry.functions.times import round_to_millis, time_text
from rowferry.layouts import Field


def utf16_length(text: Column | str) -> Column:
    """Count UTF-16 code units. Unlike Spark's ``length``, this counts an emoji as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def convert_value(value: Column, field: Field) -> Column:
    """Cast a value to the field's type and precision, or return null if it does not fit."""
    converted = _cast_within_limits(value, field)
    return (
        round_to_millis(converted)
        if isinstance(field.type, TimestampNTZType)
        else converted
    )


def parse_value(text: Column, field: Field) -> Column:
    """Parse a string as the field's type, or return null if it is malformed or does not fit.

    A plain cast is too lenient: it trims whitespace, accepts exponents and drops extra decimals.
    """
    parsed = _cast_within_limits(text, field)
    pattern = _format_pattern(field)
    return F.when(text.rlike(rf"\A{pattern}\z"), parsed) if pattern else parsed


def format_value(value: Column, field: Field) -> Column:
    """Format a value as a string that round-trips through :func:`parse_value`."""
    return (
        time_text(value)
        if isinstance(field.type, TimestampNTZType)
        else value.cast("string")
    )


def _cast_within_limits(value: Column, field: Field) -> Column:
    converted = value.try_cast(field.type.simpleString())
    if field.max_length is None:
        return converted
    return F.when(utf16_length(converted) <= field.max_length, converted)


def _format_pattern(field: Field) -> str | None:
    match field.type:
        case IntegralType() | DecimalType(scale=0):
            return r"-?\d+"
        case DecimalType(scale=scale):
            return rf"-?\d+(\.\d{{1,{scale}}})?"
        case TimestampNTZType():
            return r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?"
    return None
