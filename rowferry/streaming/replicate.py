"""Streaming replication to target tables that tolerates out-of-order rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.layouts import Layout
from rowferry.operators.changes import (
    FLAG_COLUMN,
    LOG_ORDER,
    LOG_TIMES,
    TABLE_AND_KEY,
    is_pending,
    get_stacked_log_rows,
    get_latest_changes,
    operation_flag,
)
from rowferry.operators.joins import broadcast_if_small
from rowferry.operators.merge import CONVERGENT, UPSERT, Batch
from rowferry.operators.rows import lookup
from rowferry.parallel import MAX_PARALLEL_TABLES, run_in_parallel
from rowferry.plans.steps import apply_batch, read_staged_batch
from rowferry.sources.warehouse import Warehouse

_POSITIONS_SCHEMA = "table_name string, row_key bigint, start_lsn binary, seqval bigint, op_code int, batch string"


class LatestRowUpsert:
    """Upsert a stream of full rows so that an older row never overwrites a newer one.

    Rows are ordered by modification timestamp, then ``tie_breakers``, then the remaining columns.
    This is a total order, so the upsert is idempotent and independent of arrival order.
    """

    def __init__(
        self, warehouse: Warehouse, layout: Layout, tie_breakers: Sequence[str] = ()
    ):
        self._layout = layout
        self._target = warehouse.target(layout)
        self._staging = warehouse.staging("newest_row_wins", layout)
        self._ranking = list(
            dict.fromkeys([layout.stamp, *tie_breakers, *layout.columns[1:]])
        )

    def absorb(self, batch: DataFrame, batch_name: str) -> None:
        key = self._layout.key
        sort_key = F.struct(*self._ranking)
        latest_df = batch.groupBy(key).agg(F.max(sort_key).alias("offered"))
        current_df = lookup(
            self._target.read_ranges(batch), self._layout, batch, self._ranking
        )
        joined_df = latest_df.join(
            current_df.select(key, sort_key.alias("held")), key, "left"
        )
        upserts_df = joined_df.where("held IS NULL OR offered > held")
        self._staging.replace(upserts_df.select(key, "offered.*"))
        apply_batch(self._target, read_staged_batch(self._staging, key), UPSERT)


class LogReplication:
    """Apply the change log to all targets, starting after the checkpoints in the control table.

    A state table, range-partitioned by key like the targets, stores the log position of each key's
    last applied change, including deletes. Late or duplicate rows at or before that position are
    dropped, so they never revert a newer change. Because rows can arrive late, there is no single
    high-water mark. Checkpoints are not advanced; the control table flags the targets as ahead.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tables = warehouse.controlled_tables()
        self._targets = {layout: warehouse.target(layout) for layout in self._tables}
        self._staging = warehouse.table("staging", "log_replication")
        self.positions = warehouse.table("state", "applied_positions", "row_key")
        self.positions.create(StructType.fromDDL(_POSITIONS_SCHEMA))
        for layout in self._tables:
            warehouse.control.mark_ahead(layout.name)

    def absorb(self, batch: DataFrame, batch_name: str) -> None:
        metrics = Observation()
        counts = [
            F.count_if(F.col("table_name") == t.name).alias(t.name)
            for t in self._tables
        ]
        row_count = self._staging.replace(
            self._news(batch, batch_name).observe(metrics, *counts)
        )
        if not row_count:
            return
        staged_df = self._staging.read()

        def apply_changes(layout: Layout) -> None:
            df = staged_df.where(f"table_name = '{layout.name}'")
            target = self._targets[layout]
            apply_batch(
                target, Batch(df, layout.key, metrics.get[layout.name]), CONVERGENT
            )

        def upsert_positions(df: DataFrame) -> DataFrame:
            keys = broadcast_if_small(staged_df.select(*TABLE_AND_KEY), row_count)
            return df.join(keys, keys.columns, "left_anti").union(
                staged_df.select(df.columns)
            )

        writes = [partial(self.positions.rewrite_ranges, staged_df, upsert_positions)]
        writes += [
            partial(apply_changes, t) for t in self._tables if metrics.get[t.name]
        ]
        run_in_parallel(self._warehouse.spark, call, writes, MAX_PARALLEL_TABLES + 1)

    def _news(self, batch: DataFrame, batch_name: str) -> DataFrame:
        """Return the batch's latest change per key, unless it or a later one was already applied.

        Changes recorded by this same batch are reapplied, as that attempt may have failed partway.
        """
        checkpoints = {
            t.name: entry.last_processed_lsn for t, entry in self._tables.items()
        }
        pending_df = get_stacked_log_rows(
            batch.where(is_pending(checkpoints)), list(self._tables)
        )
        latest_df = get_latest_changes(pending_df.drop(*LOG_TIMES), TABLE_AND_KEY)

        position = F.struct(*LOG_ORDER)
        applied_position = F.col("applied")
        state_df = self.positions.read_ranges(pending_df)
        state_df = state_df.select(*TABLE_AND_KEY, position.alias("applied"), "batch")
        is_retry = (position == applied_position) & (F.col("batch") == batch_name)
        changes_df = latest_df.join(state_df, list(TABLE_AND_KEY), "left").where(
            applied_position.isNull() | (position > applied_position) | is_retry
        )
        metadata_columns = {FLAG_COLUMN: operation_flag(), "batch": F.lit(batch_name)}
        return changes_df.drop("applied").withColumns(metadata_columns)
