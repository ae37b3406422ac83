"""Jobs that generate or compact a change log, or build history tables from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import lsn_literal
from rowferry.functions.times import timestamp_literal
from rowferry.layouts import Layout
from rowferry.operators.compare import diff_to_log_rows, find_mismatched_rows
from rowferry.operators.history import compact, build_row_versions
from rowferry.operators.stacking import by_table
from rowferry.parallel import run_in_parallel
from rowferry.plans.run import Metrics, Reports, RunOptions, start_run
from rowferry.sources.files import materialize
from rowferry.sources.readers import Source, log_schema
from rowferry.sources.tables import StoredTable
from rowferry.sources.warehouse import Warehouse


def history_table(warehouse: Warehouse, layout: Layout) -> StoredTable:
    return warehouse.table("history", layout.folder)


def capture_snapshot_changes(
    old_snapshot: Source,
    new_snapshot: Source,
    layouts: Sequence[Layout],
    log: StoredTable,
    lsn: str,
    now: datetime,
) -> int:
    """Append the diff of two snapshots to a change log as a single transaction at ``lsn``.

    This enables CDC loads for a source without native change capture. Unlike a real log, it omits
    intermediate changes between the snapshots. Returns the number of rows appended.
    """

    def diff_table(layout: Layout) -> DataFrame:
        mismatches_df = find_mismatched_rows(
            new_snapshot.read(layout), old_snapshot.read(layout), layout
        )

        # Assign IDs after materializing to files, so they are deterministic across task retries.
        seqval = F.monotonically_increasing_id() * len(layouts) + layouts.index(layout)
        return diff_to_log_rows(
            materialize(mismatches_df, "changed-rows").withColumn("seqval", seqval)
        )

    log_df = by_table(
        layouts, run_in_parallel(log.spark, diff_table, layouts).get
    ).withColumns(
        {
            "start_lsn": lsn_literal(lsn),
            "commit_time": timestamp_literal(now),
            "captured_at": timestamp_literal(now),
        }
    )
    return log.create(log_schema(layouts)).append(log_df)


def build_history(
    log: DataFrame, warehouse: Warehouse, options: RunOptions = RunOptions()
) -> Reports:
    """Overwrite each history table with all row versions found in the change log."""

    def build_table_history(layout: Layout) -> Metrics:
        return {
            "rows_written": history_table(warehouse, layout).replace(
                build_row_versions(log, layout)
            )
        }

    with start_run(warehouse, "build_history", options) as run:
        run.step_each(warehouse.layouts, "build", build_table_history)
    return run.reports


def compact_log(
    log: DataFrame,
    output_table: StoredTable,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
) -> Metrics:
    """Write the log partitioned by table, dropping superseded changes the CDC load has consumed.

    ``log`` may be the current contents of ``output_table``, which stays readable throughout.
    """

    def write_compacted_log() -> Metrics:
        tables = warehouse.controlled_tables()
        compacted_df = by_table(
            tables,
            lambda layout: compact(log, layout, tables[layout].last_processed_lsn),
        )
        rows_kept = output_table.replace(
            compacted_df.to(log_schema(tables)), partition_by="table_name"
        )
        return {"rows_kept": rows_kept, "rows_dropped": log.count() - rows_kept}

    with start_run(warehouse, "compact_log", options) as run:
        return run.step(None, "compact", write_compacted_log)
