"""DML operations and ad hoc merges on a stored table. Each rewrites only the affected files."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame

from rowferry.layouts import Layout
from rowferry.operators.merge import MergeRule, split_conflicts
from rowferry.operators.rows import (
    Assignments,
    delete_rows,
    lookup,
    validate_inserts,
    update_keyed_rows,
    update_rows,
)
from rowferry.plans.run import Metrics
from rowferry.plans.steps import apply_batch, quarantine_rows
from rowferry.sources.tables import FILE, StoredTable

logger = logging.getLogger(__name__)


def update_where(
    table: StoredTable,
    layout: Layout,
    condition: Column,
    assignments: Assignments,
    now: datetime,
) -> int:
    """Update and timestamp the rows matching ``condition``, and return the row count."""
    updated_count = table.read().where(condition).count()
    table.rewrite(
        lambda df: df.where(condition),
        lambda df: update_rows(df, layout, condition, assignments, now),
    )
    return _log_row_count(updated_count, "updated", table)


def update_by_keys(
    table: StoredTable,
    layout: Layout,
    keys: DataFrame,
    assignments: Assignments,
    now: datetime,
) -> None:
    """Update and timestamp the rows whose key is in ``keys``."""
    table.rewrite(
        lambda df: lookup(df, layout, keys, [FILE]),
        lambda df: update_keyed_rows(df, layout, keys, assignments, now),
    )


def delete_where(table: StoredTable, condition: Column) -> int:
    """Delete the rows matching ``condition``, without cascading, and return the row count."""
    deleted_count = table.read().where(condition).count()
    table.rewrite(lambda df: df.where(condition), lambda df: delete_rows(df, condition))
    return _log_row_count(deleted_count, "deleted", table)


def insert(
    table: StoredTable,
    layout: Layout,
    incoming_df: DataFrame,
    quarantine: StoredTable,
    now: datetime,
) -> Metrics:
    """Insert rows with defaults for omitted columns, quarantining existing or conflicting keys."""
    valid_df, rejected_df = validate_inserts(table.read(), layout, incoming_df, now)
    return {
        "rows_quarantined": quarantine_rows(quarantine, rejected_df, now),
        "rows_inserted": _log_row_count(table.append(valid_df), "inserted", table),
    }


def merge_staged(
    table: StoredTable,
    layout: Layout,
    staged_df: DataFrame,
    rule: MergeRule,
    quarantine: StoredTable,
    now: datetime,
) -> Metrics:
    """Deduplicate and merge a batch. Keys with conflicting rows are quarantined, not applied."""
    deduplicated, conflicts_df = split_conflicts(rule.considered(staged_df), layout.key)
    quarantined_count = quarantine_rows(quarantine, conflicts_df, now)
    return {
        "rows_quarantined": quarantined_count,
        **apply_batch(table, deduplicated, rule),
    }


def _log_row_count(row_count: int, action: str, table: StoredTable) -> int:
    logger.info("%d rows %s in %s", row_count, action, table.path)
    return row_count
