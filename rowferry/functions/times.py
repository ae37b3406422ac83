"""Arithmetic and formatting for timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` all convert through the
session time zone and shift timestamps that fall in a DST gap. These functions do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime | None) -> Column:
    return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def time_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds."""
    text = time.cast("string")
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 3, "0")
    )


def format_month(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def timestamp_at_hour(date: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``date``."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_start(time: Column) -> Column:
    return timestamp_at_hour(time.cast("date"), F.hour(time))


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)") * 1000).cast("long")


def round_to_millis(time: Column) -> Column:
    """Round a timestamp to the nearest millisecond, with ties rounded up."""
    shifted = time + F.expr("INTERVAL 500 MICROSECONDS")
    remainder = F.date_part(F.lit("SECOND"), shifted) % F.expr("0.001")
    return shifted - F.make_dt_interval(secs=remainder)
