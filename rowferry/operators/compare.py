"""Row-level reconciliation of source and target tables.

Comparisons are exact and null-safe: case, whitespace and Unicode normalization form all matter.
"""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.functions.times import timestamp_literal
from rowferry.layouts import Field, Layout
from rowferry.operators.changes import (
    BEFORE_UPDATE,
    DELETE,
    FLAG_COLUMN,
    INSERT,
    LOG_ORDER,
    UPDATE,
    is_change,
    get_table_log_rows,
)

_MISMATCH_CLASSES = ("equal", "null", "space", "case", "other")


def compare_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with both row counts and their difference, without reading any columns."""
    combined = source.selectExpr("true AS is_source").union(target.selectExpr("false"))
    return combined.selectExpr(
        "count_if(is_source) AS source_rows",
        "count_if(NOT is_source) AS target_rows",
        "count_if(is_source) - count_if(NOT is_source) AS difference",
    )


def compare_rows(source: DataFrame, target: DataFrame, layout: Layout) -> DataFrame:
    """Full outer join on the key, returning rows as nullable ``source`` and ``target`` structs.

    ``difference`` is ``missing`` (source only), ``extra`` (target only), ``different`` or null.
    """

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.col(layout.key).alias("row_key"), F.struct(*layout.columns).alias(side)
        )

    difference = F.expr(
        "CASE WHEN target IS NULL THEN 'missing' WHEN source IS NULL THEN 'extra' "
        "WHEN source != target THEN 'different' END"
    )
    joined = pack_rows(source, "source").join(
        pack_rows(target, "target"), "row_key", "full"
    )
    return joined.withColumn("difference", difference)


def find_mismatched_rows(
    source: DataFrame, target: DataFrame, layout: Layout
) -> DataFrame:
    return compare_rows(source, target, layout).where("difference IS NOT NULL")


def differences(source: DataFrame, target: DataFrame, layout: Layout) -> DataFrame:
    """Return ``row_key``, ``difference`` and, for keys on both sides, ``differing_columns``."""
    diff_names = [
        F.expr(f"if(source.{c} <=> target.{c}, NULL, '{c}')")
        for c in layout.columns[1:]
    ]
    columns = F.when(F.expr("difference = 'different'"), F.concat_ws(",", *diff_names))
    mismatches = find_mismatched_rows(source, target, layout)
    return mismatches.select(
        "row_key", "difference", columns.alias("differing_columns")
    )


def count_column_mismatches(
    source: DataFrame, target: DataFrame, layout: Layout
) -> DataFrame:
    """Count matches and null, space, case and other mismatches per column, for shared keys."""
    fields = layout.fields[1:]
    joined = source.alias("source").join(target.alias("target"), layout.key)
    classified = joined.select(
        *(_mismatch_class(field).alias(field.name) for field in fields)
    )
    column_counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("compared"),
            *(
                F.expr(f"count_if({field.name} = '{c}') AS {c}_rows")
                for c in _MISMATCH_CLASSES
            ),
        )
        for field in fields
    ]
    return classified.agg(F.array(*column_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def diff_to_log_rows(mismatches: DataFrame) -> DataFrame:
    """Convert mismatches to the log rows (``op_code`` and image) that sync target to source."""
    images = F.expr(
        f"stack(2, if(source IS NULL, {DELETE}, {BEFORE_UPDATE}), target, "
        f"if(target IS NULL, {INSERT}, {UPDATE}), source) AS (op_code, image)"
    )
    passthrough_columns = mismatches.drop(
        "row_key", "source", "target", "difference"
    ).columns
    return (
        mismatches.select(*passthrough_columns, images)
        .where("image IS NOT NULL")
        .select(*passthrough_columns, "op_code", "image.*")
    )


def build_repair_batch(
    source: DataFrame, target: DataFrame, layout: Layout
) -> DataFrame:
    """Build the batch of flagged changes that makes the target match the source."""
    flag = "CASE difference WHEN 'missing' THEN 'I' WHEN 'extra' THEN 'D' ELSE 'U' END"
    mismatches = find_mismatched_rows(source, target, layout)
    flagged = mismatches.selectExpr(
        "coalesce(source, target) AS image", f"{flag} AS {FLAG_COLUMN}"
    )
    return flagged.select("image.*", FLAG_COLUMN)


def drift_causes(
    source: DataFrame,
    target: DataFrame,
    pending: DataFrame,
    layout: Layout,
    log_end_time: datetime | None,
) -> DataFrame:
    """Classify each difference as ``pending_change``, ``newer_than_log`` or ``unexplained``.

    ``pending`` is the log after the table's checkpoint and ``log_end_time`` its last commit time.
    Only unexplained differences need a repair; subsequent loads resolve the others.
    """
    changes = (
        get_table_log_rows(pending, layout)
        .where(is_change())
        .select(*LOG_ORDER, layout.key)
    )
    pending_counts = (
        changes.distinct().groupBy(F.col(layout.key).alias("row_key")).count()
    )
    cause = (
        F.when(F.isnotnull("count"), "pending_change")
        .when(
            F.col(f"source.{layout.stamp}") > timestamp_literal(log_end_time),
            "newer_than_log",
        )
        .otherwise("unexplained")
    )
    drift = find_mismatched_rows(source, target, layout).join(
        pending_counts, "row_key", "left"
    )
    return drift.select(
        "row_key",
        "difference",
        cause.alias("cause"),
        F.zeroifnull("count").alias("pending_changes"),
    )


def sample_by_key(df: DataFrame, layout: Layout, modulus: int) -> DataFrame:
    """Sample about 1 in ``modulus`` keys by hash, so every copy and run selects the same keys."""
    return df.where(F.xxhash64(layout.key) % modulus == 0)


def _mismatch_class(field: Field) -> Column:
    a = f"source.{field.name}"
    b = f"target.{field.name}"
    cases = [
        f"WHEN {a} <=> {b} THEN 'equal'",
        f"WHEN {a} IS NULL OR {b} IS NULL THEN 'null'",
    ]
    if isinstance(field.type, StringType):
        normalized = [
            f"translate(trim({v}), '{ascii_uppercase}', '{ascii_lowercase}')"
            for v in (a, b)
        ]
        cases.append(f"WHEN trim({a}) = trim({b}) THEN 'space'")
        cases.append(f"WHEN {' = '.join(normalized)} THEN 'case'")
    return F.expr(f"CASE {' '.join(cases)} ELSE 'other' END")
