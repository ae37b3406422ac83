"""Repair and maintenance jobs for target tables. None of them changes a checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.layouts import Layout
from rowferry.operators.changes import (
    is_change,
    lsn_window,
    get_table_log_rows,
    with_operation_flag,
)
from rowferry.operators.compare import build_repair_batch
from rowferry.operators.constraints import orphans
from rowferry.operators.history import reconstruct_snapshot
from rowferry.operators.merge import CONVERGENT, STRICT, Batch
from rowferry.operators.stacking import by_table, union_all
from rowferry.plans.run import Metrics, Reports, Run, RunOptions, start_run
from rowferry.plans.steps import apply_batch, quarantine_rows, read_staged_batch
from rowferry.plans.validation import get_comparison_inputs
from rowferry.sources.files import materialize
from rowferry.sources.readers import Source
from rowferry.sources.warehouse import Warehouse

REPAIR = "repair"
PRUNE = "prune_orphans"


def repair_target_tables(
    source: Source,
    log: DataFrame | Callable[[], DataFrame],
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    *,
    digests_first: bool = False,
) -> Reports:
    """Resync the targets with the source, skipping keys that have pending CDC changes.

    With ``digests_first``, only rows in key ranges with mismatched digests are joined. For a live
    source, pass a function that reads its log. It is called after the comparison, so concurrent
    changes are not mistaken for corruption.
    """
    with start_run(warehouse, REPAIR, options) as run:
        tables = warehouse.controlled_tables()

        def repair_table(layout: Layout) -> None:
            repairs_df = build_repair_batch(
                *get_comparison_inputs(source, warehouse, layout, digests_first), layout
            )
            changes = log
            if callable(log):
                repairs_df = materialize(repairs_df, "differences")
                changes = log()
            pending_df = get_table_log_rows(
                lsn_window(changes, tables[layout].last_processed_lsn), layout
            )
            pending_keys = pending_df.where(is_change()).select(layout.key).distinct()
            apply_repairs(
                run,
                warehouse,
                layout,
                repairs_df.join(pending_keys, layout.key, "left_anti"),
            )

        run.for_each(tables, repair_table)
    return run.reports


def apply_repairs(
    run: Run, warehouse: Warehouse, layout: Layout, repairs_df: DataFrame
) -> None:
    """Stage and merge a batch with operation flags. The staged batch remains as an audit record."""
    staging = warehouse.staging(REPAIR, layout)
    run.step(
        layout,
        "stage",
        lambda: {"rows_written": staging.replace(repairs_df)},
        retry=True,
    )
    staged = read_staged_batch(staging, layout.key)
    if staged.size:
        warehouse.control.mark_ahead(layout.name)
    run.step(layout, "merge", apply_batch, warehouse.target(layout), staged, CONVERGENT)


def restore_targets(
    log: DataFrame,
    warehouse: Warehouse,
    restore_time: datetime,
    destination: Warehouse,
    options: RunOptions = RunOptions(),
) -> Reports:
    """Restore the targets into another warehouse as they were just before ``restore_time``."""

    def restore_table(layout: Layout) -> Metrics:
        snapshot_df = reconstruct_snapshot(
            warehouse.target(layout).read(), log, layout, restore_time
        )
        return {"rows_written": destination.target(layout).replace(snapshot_df)}

    with start_run(destination, "restore", options) as run:
        run.step_each(warehouse.layouts, "restore", restore_table)
    return run.reports


def recluster_targets(warehouse: Warehouse, options: RunOptions = RunOptions()) -> None:
    """Rewrite each target into balanced key ranges. Useful after many appends or deletes."""

    def recluster_table(layout: Layout) -> None:
        target = warehouse.target(layout)
        target.reshape(target.read())

    with start_run(warehouse, "recluster", options) as run:
        run.step_each(warehouse.layouts, "recluster", recluster_table)


def prune_orphans(
    warehouse: Warehouse, options: RunOptions = RunOptions()
) -> DataFrame:
    """Move orphaned rows to quarantine, cascading to their descendants until no orphans remain.

    Returns each removed key with its violating ``column_name`` and iteration (``round_no``).
    """
    child_layouts = [layout for layout in warehouse.layouts if layout.foreign_keys]
    if not child_layouts:
        raise ValueError("none of the tables declares a foreign key")
    with start_run(warehouse, PRUNE, options) as run:
        orphans_by_table = _find_orphaned_rows(run, warehouse, child_layouts)

        def prune_table(layout: Layout) -> Metrics:
            key, target = layout.key, warehouse.target(layout)
            orphan_keys = orphans_by_table[layout].withColumnRenamed("row_key", key)
            quarantine = warehouse.quarantine(PRUNE, layout)
            quarantine_rows(quarantine, target.read().join(orphan_keys, key), run.now)
            deletes_df = with_operation_flag(orphan_keys.to(layout.schema), "D")
            return apply_batch(
                target, Batch(deletes_df, key, orphan_keys.count()), STRICT
            )

        run.step_each(child_layouts, "prune", prune_table)
    return by_table(child_layouts, orphans_by_table.get)


def _find_orphaned_rows(
    run: Run, warehouse: Warehouse, child_layouts: Collection[Layout]
) -> dict[Layout, DataFrame]:
    """Compute all cascading deletes from key columns alone, so each table is rewritten only once.

    After the first pass, only children of tables that lost rows in the previous pass are checked.
    """
    remaining = {
        layout: warehouse.target(layout).read() for layout in warehouse.layouts
    }
    orphans_by_table: dict[Layout, list[DataFrame]] = {
        layout: [] for layout in child_layouts
    }

    def find_orphan_keys(layout: Layout) -> DataFrame:
        column_position = F.array_position(F.lit(layout.columns), F.col("column_name"))
        violations_by_key = orphans(remaining.get, warehouse.layouts, layout).groupBy(
            "row_key"
        )
        first_violation_df = violations_by_key.agg(
            F.min_by("column_name", column_position).alias("column_name")
        )
        return materialize(first_violation_df, "orphans")

    layouts_to_check = child_layouts
    for round_no in count(1):
        new_orphans = run.step_each(layouts_to_check, "find", find_orphan_keys)
        for layout, keys in new_orphans.items():
            orphans_by_table[layout].append(
                keys.selectExpr("row_key", f"{round_no} round_no", "column_name")
            )
            removed_keys = keys.selectExpr(f"row_key AS {layout.key}")
            remaining[layout] = remaining[layout].join(
                removed_keys, layout.key, "left_anti"
            )
        pruned_tables = {
            layout.name for layout, keys in new_orphans.items() if not keys.isEmpty()
        }
        layouts_to_check = [
            c
            for c in child_layouts
            if any(field.parent in pruned_tables for field in c.foreign_keys)
        ]
        if not layouts_to_check:
            return {layout: union_all(dfs) for layout, dfs in orphans_by_table.items()}
