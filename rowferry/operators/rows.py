"""SQL-style row operations (lookup, update, delete, insert) as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.times import timestamp_literal
from rowferry.functions.values import convert_value
from rowferry.layouts import Layout
from rowferry.operators.merge import split_conflicts

Assignments = Mapping[str, Column]


def lookup(
    table: DataFrame, layout: Layout, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select the key and ``columns`` of the rows matching ``keys``, returning each row once."""
    lookup_keys = keys.select(layout.key).distinct()
    return table.select(layout.key, *columns).join(lookup_keys, layout.key, "left_semi")


def update_rows(
    table: DataFrame,
    layout: Layout,
    condition: Column,
    assignments: Assignments,
    now: datetime,
) -> DataFrame:
    """Update the rows matching ``condition``, evaluating all assignments on the original row.

    The modification timestamp is set to ``now`` even if no value changes, unless it is assigned
    explicitly. This lets the watermark load detect the updated rows.
    """
    updates = {layout.stamp: timestamp_literal(now), **assignments}
    return table.withColumns(
        {
            name: F.when(condition, value.cast(layout.field(name).type)).otherwise(
                F.col(name)
            )
            for name, value in updates.items()
        }
    )


def update_keyed_rows(
    table: DataFrame,
    layout: Layout,
    keys: DataFrame,
    assignments: Assignments,
    now: datetime,
) -> DataFrame:
    """Apply :func:`update_rows` to the rows whose key is in ``keys``."""
    update_keys = keys.select(layout.key, F.lit(True).alias("_wanted")).distinct()
    flagged = table.join(update_keys, layout.key, "left")
    return update_rows(flagged, layout, F.col("_wanted"), assignments, now).select(
        table.columns
    )


def delete_rows(table: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows matching ``condition``. As in SQL, rows where it is null are kept."""
    return table.where(~condition.eqNullSafe(True))


def with_defaults(df: DataFrame, layout: Layout, now: datetime) -> DataFrame:
    """Add missing columns: ``now`` for the modification timestamp, null for optional fields."""
    defaults = {}
    for field in layout.fields:
        if field.name in df.columns:
            continue
        if field.name == layout.stamp:
            defaults[field.name] = timestamp_literal(now)
        elif field.required:
            raise ValueError(
                f"{layout.name}.{field.name} is required and has no default"
            )
        else:
            defaults[field.name] = F.lit(None).cast(field.type)
    return df.withColumns(defaults)


def validate_inserts(
    table: DataFrame, layout: Layout, new_rows: DataFrame, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``new_rows`` into valid inserts and rejected rows with a ``reason``."""
    unknown_columns = set(new_rows.columns).difference(layout.columns)
    if unknown_columns:
        raise ValueError(
            f"{layout.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    key = layout.key
    conformed = with_defaults(new_rows, layout, now).to(layout.schema)
    deduped, conflicts = split_conflicts(conformed, key)
    existing_keys = lookup(table, layout, conformed, [])
    conflict_reason = F.when(F.isnull(key), "null_key").otherwise("conflicting_rows")
    rejected = conflicts.withColumn("reason", conflict_reason).unionByName(
        deduped.rows.join(existing_keys, key, "left_semi").withColumn(
            "reason", F.lit("key_exists")
        )
    )
    return deduped.rows.join(existing_keys, key, "left_anti"), rejected


def conform_to_layout(
    df: DataFrame,
    layout: Layout,
    now: datetime,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Conform external rows to the layout's column names, types and defaults.

    Values that fail conversion become null. ``failed_column`` names the first column that failed
    conversion or is missing a required value, and ``original`` holds the unmodified input row.
    """
    renamed = df.withColumn("original", F.struct(*df.columns)).withColumnsRenamed(
        renames or {}
    )
    typed_columns, error_checks = [], []
    for field in layout.fields:
        value = convert_value(F.col(field.name), field)
        expects_value = F.lit(True) if field.required else F.isnotnull(field.name)
        typed_columns.append(value.alias(field.name))
        error_checks.append(F.when(value.isNull() & expects_value, field.name))
    failed_column = F.coalesce(*error_checks).alias("failed_column")
    return with_defaults(renamed, layout, now).select(
        *typed_columns, failed_column, "original"
    )
