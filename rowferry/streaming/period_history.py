"""An SCD Type 2 history table that handles out-of-order changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import lsn_to_binary, lsn_literal, lsn_to_hex
from rowferry.layouts import Layout
from rowferry.operators.changes import (
    INSERT,
    LOG_ORDER,
    get_latest_changes,
    get_table_log_rows,
)
from rowferry.operators.history import build_scd2_periods
from rowferry.operators.joins import skew_join
from rowferry.sources.files import materialize
from rowferry.sources.readers import empty_log
from rowferry.sources.warehouse import Warehouse


class Scd2History:
    """Maintain SCD Type 2 validity periods for a table's tracked columns.

    A late change can split a period or merge two, so the changes are also stored, projected to the
    tracked columns. Each batch rebuilds a key's history from that key's earliest new change. The
    period active just before that change provides the initial state, so older history is never
    replayed. Processing is idempotent: a retried batch only adds duplicates, which have no effect.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: Layout,
        tracked_cols: Sequence[str],
    ):
        self._layout = layout
        self._tracked = tracked_cols
        empty_changes = self._own_changes(empty_log(warehouse.spark, [layout]))
        self._changes = warehouse.table("state", f"{name}_changes").create(
            empty_changes.schema
        )
        self._staging = warehouse.table("staging", name)
        self.table = warehouse.table("history", name, layout.key)
        if not self.table.exists():
            self.table.create(
                build_scd2_periods(empty_changes, layout.key, tracked_cols).schema
            )

    def absorb(self, batch: DataFrame, batch_name: str) -> None:
        if change_count := self._staging.replace(self._own_changes(batch)):
            changes = self._staging.read()
            self._changes.append(changes)
            self._redo(changes, change_count)

    def _redo(self, changes: DataFrame, change_count: int) -> None:
        key = self._layout.key
        min_lsn_expr = lsn_to_hex(F.min("start_lsn")).alias("since")
        start_lsns = changes.groupBy(key).agg(min_lsn_expr)
        min_lsn = changes.agg(min_lsn_expr).first().since

        def join_start_lsns(
            df: DataFrame, condition: Column, how: str = "left_semi"
        ) -> DataFrame:
            return skew_join(
                df, start_lsns, [key], how, condition=condition, right_size=change_count
            )

        existing_periods = self.table.read_ranges(changes)
        is_outdated = F.expr("to_lsn IS NULL OR to_lsn >= since")
        active_periods = join_start_lsns(
            existing_periods, is_outdated & F.expr("from_lsn < since")
        )
        recent_changes = self._changes.read().where(
            F.col("start_lsn") >= lsn_literal(min_lsn)
        )
        changes_to_replay = join_start_lsns(
            recent_changes, lsn_to_hex("start_lsn") >= F.col("since")
        )
        replay_df = materialize(
            changes_to_replay.unionByName(self._as_changes(active_periods)),
            "replayed-changes",
        )

        new_periods = build_scd2_periods(replay_df, key, self._tracked)
        self.table.rewrite_ranges(
            changes,
            lambda df: join_start_lsns(df, is_outdated, "left_anti").unionByName(
                new_periods
            ),
        )

    def _own_changes(self, log: DataFrame) -> DataFrame:
        key = self._layout.key
        df = get_table_log_rows(log, self._layout).select(
            key, *LOG_ORDER, "commit_time", *self._tracked
        )
        return get_latest_changes(df, [key, "start_lsn"])

    def _as_changes(self, periods: DataFrame) -> DataFrame:
        """Convert each period to a synthetic insert that opens it."""
        return periods.select(
            self._layout.key,
            lsn_to_binary(F.col("from_lsn")).alias("start_lsn"),
            F.lit(0).alias("seqval"),
            F.lit(INSERT).alias("op_code"),
            F.col("valid_from").alias("commit_time"),
            *self._tracked,
        )
