"""Detect changed rows by their modification timestamp.

A watermark here is the high-water mark: the latest timestamp that a load has copied. It is
unrelated to Structured Streaming watermarks, which drop late rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.times import timestamp_literal, time_text
from rowferry.layouts import Layout
from rowferry.operators.changes import (
    DELETE,
    LOG_ORDER,
    has_op,
    get_latest_changes,
    get_table_log_rows,
)

# Sentinel watermark stored when a table is empty.
EMPTY_TABLE_WATERMARK = datetime(1900, 1, 1)


def is_after(column: str, watermark: datetime | None) -> Column:
    """Check whether ``column`` is after the watermark. Always true if there is no watermark."""
    return (
        F.lit(True)
        if watermark is None
        else F.col(column) > timestamp_literal(watermark)
    )


def next_watermark(layout: Layout) -> Column:
    """Return the aggregate expression for the next watermark to store."""
    return F.coalesce(F.max(layout.stamp), timestamp_literal(EMPTY_TABLE_WATERMARK))


def watermark_window(
    df: DataFrame, layout: Layout, low: datetime | None, high: datetime
) -> DataFrame:
    """Return the rows with a modification timestamp in ``(low, high]``.

    The upper bound defers rows written during the load to the next run's window.
    """
    return df.where(is_after(layout.stamp, low) & ~is_after(layout.stamp, high))


def watermark_status(
    df: DataFrame, layout: Layout, stored_watermark: datetime | None
) -> DataFrame:
    """Return one row with the source, next and stored watermarks and the pending row count."""
    return df.agg(
        time_text(F.max(layout.stamp)).alias("source_watermark"),
        time_text(next_watermark(layout)).alias("next_watermark"),
        time_text(timestamp_literal(stored_watermark)).alias("stored_watermark"),
        F.count_if(is_after(layout.stamp, stored_watermark)).alias("waiting_rows"),
    )


def find_missed_changes(
    log: DataFrame, target: DataFrame, layout: Layout, stored_watermark: datetime | None
) -> DataFrame:
    """Return the keys last changed after the stored watermark that a watermark load would miss.

    The reason is ``deleted`` for a deleted row that is still in the target, and
    ``stale_stamp`` for an insert or update with a timestamp at or before the watermark.
    """
    changes = get_table_log_rows(log, layout).select(
        *LOG_ORDER, layout.key, "commit_time", layout.stamp
    )
    recent = get_latest_changes(changes, [layout.key]).where(
        is_after("commit_time", stored_watermark)
    )
    missed = recent.where(has_op(DELETE) | ~is_after(layout.stamp, stored_watermark))
    target_keys = target.select(layout.key, F.lit(True).alias("in_target"))
    return (
        missed.join(target_keys, layout.key, "left")
        .where(~has_op(DELETE) | F.col("in_target"))
        .select(
            F.col(layout.key).alias("row_key"),
            F.when(has_op(DELETE), "deleted").otherwise("stale_stamp").alias("reason"),
            "commit_time",
            layout.stamp,
        )
    )
