"""Seasonal forecasting and anomaly detection for hourly change volumes.

The log is aggregated to hourly counts once. Their size depends on the date range, not data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.times import timestamp_at_hour, hour_start
from rowferry.layouts import Layout
from rowferry.operators.changes import DELETE, INSERT, UPDATE, distinct_changes

_HOUR_OF_DAY = "hour(hour_start) AS hour_of_day"
_WEEKDAY = "weekday(hour_start) AS weekday"
_SERIES_KEY = ["table_name", "op_code", "hour_of_day"]


def hourly_counts(log: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Count ``changes`` per table, operation and hour. Hours with no changes are omitted."""
    hour = hour_start(F.col("commit_time")).alias("hour_start")
    grouped = distinct_changes(log, layouts, "commit_time").groupBy(
        "table_name", "op_code", hour
    )
    return grouped.agg(F.count("*").alias("changes"))


def fit_seasonality(
    counts: DataFrame, layouts: Sequence[Layout], start: date, weeks: int
) -> DataFrame:
    """Fit each table's hourly volume as a level plus hour-of-day and weekday effects.

    Over complete weeks, every (weekday, hour) pair occurs equally often. The least-squares effects
    are therefore the group means minus the overall mean, and no solver is needed.
    """
    hourly = _hourly_table_counts(counts, layouts, start, 7 * weeks).selectExpr(
        "*", _HOUR_OF_DAY, _WEEKDAY
    )
    group_means = hourly.groupBy("table_name", "weekday", "hour_of_day").agg(
        F.avg("changes").alias("mean")
    )
    level = F.avg("mean").over(Window.partitionBy("table_name"))
    return group_means.select(
        "table_name",
        "weekday",
        "hour_of_day",
        level.alias("level"),
        *(
            (
                F.avg("mean").over(Window.partitionBy("table_name", factor)) - level
            ).alias(f"{factor}_effect")
            for factor in ("weekday", "hour_of_day")
        ),
    )


def forecast(
    seasonality: DataFrame,
    counts: DataFrame,
    layouts: Sequence[Layout],
    start: date,
    days: int,
) -> DataFrame:
    """Return the hourly ``predicted`` volume for a date range, with ``actual`` volume to date."""
    hourly = _hourly_table_counts(counts, layouts, start, days).selectExpr(
        "*", _HOUR_OF_DAY, _WEEKDAY
    )
    return hourly.join(
        seasonality, ["table_name", "weekday", "hour_of_day"]
    ).selectExpr(
        "table_name",
        "hour_start",
        "round(greatest(level + weekday_effect + hour_of_day_effect, 0D), 4) AS predicted",
        "changes AS actual",
    )


def fit_baselines(counts: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Compute baseline change counts per table, operation and hour of day.

    ``usual`` is the median and ``spread`` is the median absolute deviation (MAD), both robust to
    outliers. The spread is floored at 1 so that a single change in an otherwise inactive hour is
    not flagged as a burst.
    """
    days = counts.selectExpr("date(hour_start) AS day").distinct()
    operations = F.explode(F.lit([DELETE, INSERT, UPDATE]))
    zero_counts = _zero_count_grid(days, layouts).withColumn("op_code", operations)
    hourly = _fill_missing_hours(counts, zero_counts).selectExpr("*", _HOUR_OF_DAY)
    with_median = hourly.withColumn(
        "usual", F.median("changes").over(Window.partitionBy(_SERIES_KEY))
    )
    return with_median.groupBy(_SERIES_KEY).agg(
        F.first("usual").alias("usual"),
        F.expr("greatest(median(abs(changes - usual)), 1D) AS spread"),
    )


def detect_bursts(
    counts: DataFrame, baselines: DataFrame, mad_threshold: float = 6.0
) -> DataFrame:
    """Return the hours whose count is more than ``mad_threshold`` MADs above the median."""
    with_baselines = counts.selectExpr("*", _HOUR_OF_DAY).join(baselines, _SERIES_KEY)
    return with_baselines.where(f"changes > usual + {mad_threshold}D * spread").select(
        "table_name", "op_code", "hour_start", "changes", "usual", "spread"
    )


def _hourly_table_counts(
    counts: DataFrame, layouts: Sequence[Layout], start: date, days: int
) -> DataFrame:
    """Return hourly change counts per table for a date range, filling missing hours with zero."""
    end = start + timedelta(days=days - 1)
    date_range = counts.sparkSession.sql(
        f"SELECT explode(sequence(DATE '{start}', DATE '{end}')) AS day"
    )
    counts_in_range = counts.where(
        f"date(hour_start) BETWEEN DATE '{start}' AND DATE '{end}'"
    )
    return _fill_missing_hours(counts_in_range, _zero_count_grid(date_range, layouts))


def _zero_count_grid(days: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Build a zero-count row for every table and every hour of the given days."""
    hours = days.selectExpr("day", "explode(sequence(0, 23)) AS hour")
    return hours.select(
        F.explode(F.lit([layout.name for layout in layouts])).alias("table_name"),
        timestamp_at_hour(F.col("day"), F.col("hour")).alias("hour_start"),
        F.expr("0L AS changes"),
    )


def _fill_missing_hours(counts: DataFrame, zero_counts: DataFrame) -> DataFrame:
    combined = zero_counts.unionByName(counts.select(zero_counts.columns))
    return combined.groupBy(zero_counts.drop("changes").columns).agg(
        F.sum("changes").alias("changes")
    )
