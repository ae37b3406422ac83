"""Specialized CDC loads. Each one applies the latest change per key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import ZERO_LSN, lsn_to_hex
from rowferry.layouts import Layout, group_by_dependency_level
from rowferry.operators.changes import (
    DELETE,
    FLAG_COLUMN,
    has_op,
    is_change,
    lsn_window,
    get_table_log_rows,
)
from rowferry.operators.constraints import validate_changes
from rowferry.operators.joins import broadcast_if_small
from rowferry.operators.merge import CONVERGENT, Batch, merge
from rowferry.operators.stacking import union_all
from rowferry.plans.cdc_load import ConvergentLoad, Tables
from rowferry.plans.run import Metrics, Run, RunOptions
from rowferry.plans.steps import read_staged_batch
from rowferry.sources.tables import StoredTable
from rowferry.sources.warehouse import IS_DELETED, Warehouse

# Default soft-delete column values for rows written by other load types.
_SOFT_DELETE_DEFAULTS = {
    IS_DELETED: "false",
    "deleted_at": "cast(NULL AS timestamp_ntz)",
    "last_lsn": "cast(NULL AS string)",
}


class ValidatedLoad(ConvergentLoad):
    """Enforce the declared constraints, quarantining invalid changes instead of applying them.

    Parent tables load first, so child rows are validated against the updated parents.
    Quarantined changes are revalidated on every run. A change leaves quarantine when its parent
    row arrives or a later change to the same key supersedes it.
    """

    pipeline = "validated_cdc_load"

    def outcomes(self, layout: Layout) -> StoredTable:
        """Return the table of the last run's changes, each with its validation ``outcome``."""
        return self.warehouse.table("reports/validated_changes", layout.folder)

    def quarantine(self, layout: Layout) -> StoredTable:
        """Return the quarantined changes with their values, ``outcome`` and failing column."""
        return self.warehouse.quarantine(self.pipeline, layout)

    def _due(self, run: Run, tables: Tables, high_lsn: str) -> Tables:
        """Treat quarantined changes as an open window, so their table loads without new changes."""
        tables = dict(tables)
        for layout, entry in tables.items():
            quarantine = self.quarantine(layout)
            low_lsn = entry.last_processed_lsn
            if (
                low_lsn
                and not entry.open_lsn
                and quarantine.exists()
                and quarantine.size()
            ):
                tables[layout] = replace(entry, open_lsn=max(low_lsn, high_lsn))
        return super()._due(run, tables, high_lsn)

    def _load(self, run: Run, tables: Tables, high_lsn: str) -> None:
        for level in group_by_dependency_level(tables):
            super()._load(run, {layout: tables[layout] for layout in level}, high_lsn)

    def _changes(self, window: DataFrame, layout: Layout) -> DataFrame:
        if self.quarantine(layout).exists():
            quarantined_df = self._still_held(layout).withColumn(
                "table_name", F.lit(layout.name)
            )
            window = union_all([window, quarantined_df])
        return super()._changes(window, layout)

    def _still_held(self, layout: Layout) -> DataFrame:
        """Return quarantined changes, except those superseded in a window another load consumed."""
        quarantine = self.quarantine(layout)
        checkpoint = self._tables[layout].last_processed_lsn
        validated_lsn = quarantine.notes().get("lsn", ZERO_LSN)
        if validated_lsn >= checkpoint:
            return quarantine.read()
        missed_df = get_table_log_rows(
            lsn_window(self.log, validated_lsn, checkpoint), layout
        ).where(is_change())
        return quarantine.read().join(
            missed_df.select(layout.key).distinct(), layout.key, "left_anti"
        )

    def _apply(self, run: Run, layout: Layout, staged: Batch, end_lsn: str) -> None:
        validated = run.step(layout, "validate", self._judge, layout, staged)
        is_quarantined = F.col("outcome").startswith("held")

        # Merge before updating the quarantine, so a failure cannot lose a released change.
        super()._apply(run, layout, validated.where(~is_quarantined), end_lsn)
        write_quarantine = partial(
            self.quarantine(layout).replace, notes={"lsn": end_lsn}
        )
        run.step(
            layout,
            "quarantine",
            lambda: {
                "rows_held": write_quarantine(validated.rows.where(is_quarantined))
            },
        )

    def _judge(self, layout: Layout, staged: Batch) -> Batch:
        warehouse = self.warehouse
        outcomes = self.outcomes(layout)
        outcomes.replace(
            validate_changes(staged, layout, warehouse.live_rows, warehouse.layouts)
        )
        return read_staged_batch(outcomes, layout.key)


class SoftDeleteLoad(ConvergentLoad):
    """Retain deleted rows with their last values, flagged by ``is_deleted`` and ``deleted_at``.

    ``last_lsn`` is the LSN of a row's latest change. A later insert reactivates a deleted row. The
    first run adds the three columns to the targets.
    """

    pipeline = "soft_delete_cdc_load"

    def _prepare(self, run: Run, layouts: Iterable[Layout]) -> None:
        def add_soft_delete_columns(layout: Layout) -> None:
            target = self.warehouse.target(layout)
            target_df = target.read()
            if IS_DELETED not in target_df.columns:
                # A strict merge would match a soft-deleted row and ignore a reinsert of its key.
                self.warehouse.control.mark_ahead(layout.name)
                add_columns = partial(target.reshape, derived=_SOFT_DELETE_DEFAULTS)
                run.step(layout, "add_delete_marks", add_columns, target_df)

        run.for_each(layouts, add_soft_delete_columns)

    def _changes(self, window: DataFrame, layout: Layout) -> DataFrame:
        changes = super()._changes(window, layout)
        return changes.select(
            *layout.columns,
            has_op(DELETE).alias("is_deleted"),
            F.when(has_op(DELETE), F.col("commit_time")).alias("deleted_at"),
            lsn_to_hex("start_lsn").alias("last_lsn"),
            F.lit("U").alias(FLAG_COLUMN),
        )


class MonthPartitionedLoad(ConvergentLoad):
    """Partition targets by month and rewrite only the partitions that a batch affects.

    ``month_of`` maps each partitioned table to its time column; rows where it is null go to the
    ``unknown`` partition. A batch's partitions are published atomically, so a row that changes
    month never appears in two of them. The first run repartitions the targets by month.
    """

    pipeline = "monthly_cdc_load"

    def __init__(
        self,
        log: DataFrame,
        warehouse: Warehouse,
        month_of: Mapping[Layout, str],
        options: RunOptions = RunOptions(),
    ):
        super().__init__(log, warehouse, options)
        self.month_of = month_of

    def month_column(self, layout: Layout) -> str:
        """Return the partition column name, e.g. ``order_month`` for ``order_date``."""
        return self.month_of[layout].removesuffix("_date") + "_month"

    def store_by_month(self, layout: Layout) -> None:
        target = self.warehouse.target(layout)
        partition_column = self.month_column(layout)
        target_df = target.read()
        if partition_column not in target_df.columns:
            month_expr = (
                f"coalesce(left(string({self.month_of[layout]}), 7), 'unknown')"
            )
            target.reshape(
                target_df,
                derived={partition_column: month_expr},
                partition_by=partition_column,
            )

    def _prepare(self, run: Run, layouts: Iterable[Layout]) -> None:
        run.step_each(self.month_of, "store_by_month", self.store_by_month)

    def _apply(self, run: Run, layout: Layout, staged: Batch, end_lsn: str) -> None:
        if layout in self.month_of:
            run.step(layout, "merge", self._merge_months, layout, staged)
        else:
            super()._apply(run, layout, staged, end_lsn)

    def _merge_months(self, layout: Layout, staged: Batch) -> Metrics:
        target = self.warehouse.target(layout)
        partition_column = self.month_column(layout)
        batch = Batch(target.with_derived(staged.rows), layout.key, staged.size)
        keys = broadcast_if_small(batch.rows.select(layout.key), batch.size)
        old_months_df = (
            target.read().join(keys, layout.key, "left_semi").select(partition_column)
        )
        new_months_df = batch.rows.where(~has_op(DELETE)).select(partition_column)
        months = [
            value
            for (value,) in old_months_df.union(new_months_df).distinct().collect()
        ]
        target.rewrite(
            lambda df: df.where(F.col(partition_column).isin(months)),
            lambda df: merge(df, batch, CONVERGENT),
        )
        return {"months_rewritten": len(months)}
