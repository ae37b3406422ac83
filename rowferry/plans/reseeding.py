"""Jobs that resync individual tables or columns of an existing replication from the source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import checked_lsn, lsn_literal
from rowferry.layouts import Layout
from rowferry.operators.changes import parse_column_list
from rowferry.operators.compare import build_repair_batch
from rowferry.plans.cdc_load import CdcLoad, find_log_end
from rowferry.plans.full_load import full_load, capture_baseline
from rowferry.plans.repair import apply_repairs
from rowferry.plans.run import Metrics, Reports, RunOptions, start_run, utc_now
from rowferry.sources.control import BASELINE
from rowferry.sources.frames import create_small_df
from rowferry.sources.readers import Source
from rowferry.sources.warehouse import Warehouse

_BACKFILLED_COLUMNS = "backfilled_columns"


def reload_table(
    table_name: str,
    source: Source,
    log_df: DataFrame,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
) -> Reports:
    """Fully load one declared table, new or existing, and initialize only its control row."""
    scoped_warehouse = warehouse.limited_to(warehouse.layout(table_name))
    [baseline] = capture_baseline(
        source, log_df, scoped_warehouse, options.now or utc_now()
    )
    reports = full_load(source, scoped_warehouse, options)
    warehouse.control.put(baseline)
    return reports


def load_or_repair(
    source: Source,
    log_df: DataFrame,
    min_lsns: Mapping[str, str],
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    load_cls: type[CdcLoad] = CdcLoad,
) -> DataFrame:
    """Run a CDC load, first repairing from the source any table whose unread changes were purged.

    ``min_lsns`` maps each table to the lowest LSN from which its log is complete. This cannot be
    inferred from the log, because gaps between LSNs are normal. Returns a report of the expired
    tables, each with its previous checkpoint and its minimum LSN.
    """
    for name, lsn in min_lsns.items():
        log_df = log_df.where(
            (F.col("table_name") != name) | (F.col("start_lsn") >= lsn_literal(lsn))
        )

    with start_run(warehouse, "expired_log_repair", options) as run:
        tables = warehouse.controlled_tables()
        end_lsn = max(
            [find_log_end(run, log_df, tables), *map(checked_lsn, min_lsns.values())]
        )
        expired = {
            layout: entry
            for layout, entry in tables.items()
            if _has_expired(entry.last_processed_lsn, min_lsns.get(layout.name))
        }
        rows = [
            (t.name, entry.last_processed_lsn, min_lsns[t.name])
            for t, entry in expired.items()
        ]
        schema = "table_name string, last_processed_lsn string, min_lsn string"
        expired_df = create_small_df(warehouse.spark, rows, schema)
        report_df = warehouse.publish_report("expired_logs", expired_df)

        def repair_table(layout: Layout) -> None:
            repairs = build_repair_batch(
                source.read(layout), warehouse.live_rows(layout), layout
            )
            apply_repairs(run, warehouse, layout, repairs)
            baseline = replace(
                expired[layout],
                last_processed_lsn=end_lsn,
                last_run_status=BASELINE,
                last_run_time=run.now,
                open_lsn=None,
                may_be_ahead=True,
            )
            run.step(layout, "checkpoint", warehouse.control.put, baseline)

        run.for_each(expired, repair_table)
    load_cls(log_df, warehouse, options).run(end_lsn)
    return report_df


def backfill_columns(
    source: Source, warehouse: Warehouse, options: RunOptions = RunOptions()
) -> Reports:
    """Start replicating declared columns that are missing from a target, without a full reload.

    Values come from the source row with the same key, or are null if there is no match. Existing
    values and checkpoints are unchanged. The added columns are recorded in the target's notes, so
    a rerun after an interruption still extends the column list.
    """
    with start_run(warehouse, "backfill_columns", options) as run:
        tables = warehouse.controlled_tables()

        def add_missing_columns(layout: Layout) -> Metrics:
            target = warehouse.target(layout)
            target_df = target.read()
            missing = [name for name in layout.columns if name not in target_df.columns]
            if missing:
                source_df = source.read(layout).select(layout.key, *missing)
                joined_df = target_df.join(source_df, layout.key, "left")
                columns = list(dict.fromkeys([*layout.columns, *target_df.columns]))
                target.reshape(
                    joined_df.select(columns),
                    notes={_BACKFILLED_COLUMNS: " ".join(missing)},
                )
            return {"columns_added": len(missing)}

        def backfill_table(layout: Layout) -> None:
            run.step(layout, "widen", add_missing_columns, layout, retry=True)
            columns = parse_column_list(layout, tables[layout].column_list)
            columns += (
                warehouse.target(layout).notes().get(_BACKFILLED_COLUMNS, "").split()
            )
            column_list = ", ".join(name for name in layout.columns if name in columns)
            run.step(
                layout,
                "list_columns",
                warehouse.control.list_columns,
                layout.name,
                column_list,
            )

        run.for_each(tables, backfill_table)
    return run.reports


def _has_expired(checkpoint: str | None, min_lsn: str | None) -> bool:
    return bool(checkpoint and min_lsn) and int(min_lsn, 16) > int(checkpoint, 16) + 1
