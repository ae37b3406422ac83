"""Reconstruct row history from the change log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import lsn_literal, lsn_to_hex
from rowferry.functions.times import timestamp_literal
from rowferry.functions.values import format_value
from rowferry.layouts import Layout
from rowferry.operators.changes import (
    BEFORE_UPDATE,
    DELETE,
    INSERT,
    LOG_ORDER,
    LOG_TIMES,
    UPDATE,
    has_op,
    is_change,
    get_latest_changes,
    log_order_struct,
    get_table_log_rows,
)
from rowferry.operators.ordered import NearestNonNull, OrderedGroups, RunningCount


def rank_by_recency(log: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate a table's log rows and number them in ``position``, newest first."""
    table_log = log.where(F.col("table_name") == layout.name)
    deduped = table_log.select("table_name", *LOG_ORDER, *layout.columns).distinct()
    position = RunningCount(F.lit(True), backwards=True)
    ranked = OrderedGroups(table_log, ["table_name"], LOG_ORDER).scan(
        deduped, position=position
    )
    return ranked.select("position", *LOG_ORDER, *layout.columns).withColumn(
        "start_lsn", lsn_to_hex("start_lsn")
    )


def build_row_versions(log: DataFrame, layout: Layout) -> DataFrame:
    """Return every committed row version with its validity interval in LSNs and timestamps.

    Only a row's last change in each transaction is used, since earlier ones were never visible.
    """
    table_log = get_table_log_rows(log, layout).drop("captured_at")
    versions = OrderedGroups(table_log, [layout.key], ["start_lsn"]).scan(
        get_latest_changes(table_log, [layout.key, "start_lsn"]),
        version_no=RunningCount(~has_op(DELETE)),
        successor=_successor(),
    )
    return versions.where(~has_op(DELETE)).select(
        *layout.columns,
        "version_no",
        *_validity_columns(),
        F.isnull("successor").alias("is_current"),
    )


def build_scd2_periods(
    table_log: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods in which a row existed with unchanged ``tracked_columns``.

    ``table_log`` holds one table's log rows. Changes to other columns do not start a new period.
    """
    states = get_latest_changes(table_log, [key, "start_lsn"]).withColumn(
        "_state", F.struct(has_op(DELETE).alias("_deleted"), *tracked_columns)
    )
    groups = OrderedGroups(table_log, [key], ["start_lsn"])
    with_previous = groups.scan(states, _before=NearestNonNull(F.col("_state")))
    transitions = with_previous.where("NOT (_state <=> _before)").drop(
        "_state", "_before"
    )
    periods = groups.scan(transitions, successor=_successor())
    return periods.where(~has_op(DELETE)).select(
        key, *tracked_columns, *_validity_columns()
    )


def column_changes(log: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings.

    Excludes the ``layout.stamp`` column and updates that lack a before- or after-image.
    """

    def get_image(op_code: int) -> Column:
        return F.max(
            F.when(has_op(op_code), F.struct("commit_time", *layout.columns[1:]))
        )

    images = get_table_log_rows(log, layout).where(has_op(BEFORE_UPDATE, UPDATE))
    updates = (
        images.groupBy("start_lsn", "seqval", layout.key)
        .agg(get_image(BEFORE_UPDATE).alias("old"), get_image(UPDATE).alias("new"))
        .where("old IS NOT NULL AND new IS NOT NULL")
    )
    diffs = [
        F.when(
            F.expr(f"NOT (old.{field.name} <=> new.{field.name})"),
            F.struct(
                F.lit(field.name).alias("column_name"),
                format_value(F.col(f"old.{field.name}"), field).alias("old_value"),
                format_value(F.col(f"new.{field.name}"), field).alias("new_value"),
            ),
        )
        for field in layout.fields[1:]
        if field.name != layout.stamp
    ]
    exploded = updates.withColumn("entry", F.explode(F.array(*diffs))).where(
        "entry IS NOT NULL"
    )
    return exploded.select(
        lsn_to_hex("start_lsn").alias("start_lsn"),
        "seqval",
        "entry.column_name",
        F.lit(layout.name).alias("table_name"),
        F.col(layout.key).alias("row_key"),
        "new.commit_time",
        "entry.old_value",
        "entry.new_value",
    )


def reconstruct_snapshot(
    table: DataFrame, log: DataFrame, layout: Layout, as_of: datetime
) -> DataFrame:
    """Reconstruct the table as it was immediately before ``as_of``.

    A key's first log row at or after that time gives its prior state: deletes and before-images
    contain the old values, and an insert means the row did not exist.
    """
    recent = get_table_log_rows(log, layout).where(
        F.col("commit_time") >= timestamp_literal(as_of)
    )
    undo_log = recent.where(has_op(DELETE, INSERT, BEFORE_UPDATE)).drop(*LOG_TIMES)
    key = layout.key
    earliest = undo_log.groupBy(key).agg(
        F.min(log_order_struct(undo_log, [key])).alias("first")
    )
    restored = (
        earliest.select(key, "first.*").where(~has_op(INSERT)).select(layout.columns)
    )
    return table.join(earliest.select(key), key, "left_anti").unionByName(restored)


def compact(log: DataFrame, layout: Layout, checkpoint: str | None) -> DataFrame:
    """Keep each key's latest change at or before the checkpoint, plus all log rows after it.

    Each unprocessed row forms its own group, so one aggregation both compacts and deduplicates.
    """
    table_log = get_table_log_rows(log, layout)
    is_processed = (F.col("start_lsn") <= lsn_literal(checkpoint)).eqNullSafe(True)
    pending_position = F.when(~is_processed, F.struct(*LOG_ORDER)).alias("unread_row")
    groups = table_log.where(~is_processed | is_change()).groupBy(
        layout.key, pending_position
    )
    compacted = groups.agg(
        F.max(log_order_struct(table_log, [layout.key])).alias("last")
    )
    return compacted.select(layout.key, "last.*").select(table_log.columns)


def join_as_of(
    events: DataFrame, log: DataFrame, parent: Layout, values: Mapping[str, Column]
) -> DataFrame:
    """Add ``values`` from the parent row as of each event's log position.

    ``events`` are another table's log rows containing the parent key; duplicates are dropped. The
    values are null if the parent has no earlier state in the log or was deleted. Events and parent
    changes are unioned and scanned in order, which avoids join fan-out.
    """
    state = F.struct(
        *(F.when(~has_op(DELETE), v).alias(name) for name, v in values.items())
    )
    changes = get_table_log_rows(log, parent).where(is_change())
    parent_states = changes.select(parent.key, *LOG_ORDER, state.alias("_state"))
    timeline = events.unionByName(parent_states, allowMissingColumns=True)
    forward_filled = OrderedGroups(timeline, [parent.key], LOG_ORDER).scan(
        timeline.distinct(), _found=NearestNonNull(F.col("_state"))
    )
    return forward_filled.where("_state IS NULL").select(*events.columns, "_found.*")


def _successor() -> NearestNonNull:
    return NearestNonNull(F.struct("start_lsn", "commit_time"), backwards=True)


def _validity_columns() -> list[Column]:
    """Return the validity interval from a change to its ``successor``, as LSNs and timestamps."""
    return [
        lsn_to_hex("start_lsn").alias("from_lsn"),
        lsn_to_hex("successor.start_lsn").alias("to_lsn"),
        F.col("commit_time").alias("valid_from"),
        F.col("successor.commit_time").alias("valid_to"),
    ]
