"""End-to-end jobs for each migration phase: setup, synchronization and cutover."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from math import inf

from pyspark.sql import DataFrame

from rowferry.layouts import Layout
from rowferry.operators.changes import FLAG_COLUMN
from rowferry.parallel import run_in_parallel
from rowferry.plans.cdc_load import CdcLoad, ConvergentLoad
from rowferry.plans.full_load import full_load_with_baseline
from rowferry.plans.imports import bulk_load
from rowferry.plans.repair import repair_target_tables
from rowferry.plans.run import Reports, RunOptions, utc_now
from rowferry.plans.validation import reconcile
from rowferry.plans.watermark_load import WatermarkLoad
from rowferry.sources.frames import create_small_df
from rowferry.sources.readers import FolderSource, Source
from rowferry.sources.warehouse import Warehouse


def set_up(
    folder: str,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Create source, target, staging and control tables from CSV files, and report on each table.

    The control table is written last. Until it exists a rerun starts over, which is safe because
    every stage overwrites its output. Once it exists a rerun only returns the report.
    """
    spark = warehouse.spark
    if not warehouse.control.exists():
        bulk_load(folder, warehouse, options, multi_line=multi_line)
        for layout in warehouse.layouts:
            for pipeline in (WatermarkLoad.pipeline, CdcLoad.pipeline):
                warehouse.staging(pipeline, layout).create(
                    layout.schema.add(FLAG_COLUMN, "string")
                )
        full_load_with_baseline(
            FolderSource(spark, warehouse.source_path),
            None,
            warehouse,
            options,
            still=True,
        )

    tables = warehouse.controlled_tables()

    def summarize_table(layout: Layout) -> tuple:
        source = warehouse.source(layout)
        entry = tables[layout]
        load_metrics = source.notes()
        return (
            layout.name,
            load_metrics.get("records_read"),
            load_metrics.get("records_rejected"),
            source.count(),
            warehouse.target(layout).count(),
            entry.last_watermark,
            entry.last_processed_lsn,
            entry.last_run_status,
        )

    return create_small_df(
        spark,
        run_in_parallel(spark, summarize_table, tables).values(),
        "table_name string, records_read bigint, records_rejected bigint, source_rows bigint, "
        "target_rows bigint, last_watermark timestamp_ntz, last_processed_lsn string, "
        "last_run_status string",
    )


def synchronize(
    source: Source,
    log: DataFrame,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    *,
    load: type[CdcLoad] = ConvergentLoad,
    digests_first: bool = False,
) -> DataFrame:
    """Run the watermark load, then a CDC load, and report the keys that still differ.

    The watermark load puts targets ahead of the log, so only a convergent load ensures they match.
    """
    WatermarkLoad(source, warehouse, options).run()
    load(log, warehouse, options).run()
    return reconcile(source, warehouse, options, digests_first=digests_first)


def cut_over(
    source: Source,
    read_log: Callable[[], DataFrame],
    stop_writes: Callable[[], None],
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    *,
    allowed_downtime: timedelta = timedelta.max,
) -> DataFrame:
    """Migrate a live source and report cutover readiness for each table.

    The LSN is captured before the copy, so the catch-up overlaps the copy and leaves no gap.
    Catch-up passes repeat while the backlog shrinks, and differences not captured in the log are
    repaired while writes continue. Then ``stop_writes`` is called; it must block until the source
    is quiesced and its log is complete. One final pass and a comparison of range digests follow,
    and only rows in mismatched ranges are joined.

    If the repair and last pass before the stop exceed ``allowed_downtime``, writes continue and no
    table is ``ready``. Calling again resumes from the checkpoints without another full load.
    """
    if not warehouse.control.exists():
        full_load_with_baseline(source, read_log(), warehouse, options)
    initial_entries = warehouse.control.entries()
    counts_by_pass: list[Counter] = []

    def catch_up(log: DataFrame) -> int:
        counts_by_pass.append(
            _rows_written(ConvergentLoad(log, warehouse, options).run())
        )
        return counts_by_pass[-1].total()

    def repair(log: DataFrame | Callable[[], DataFrame]) -> Counter:
        return _rows_written(
            repair_target_tables(source, log, warehouse, options, digests_first=True)
        )

    backlog = inf
    while 0 < (change_count := catch_up(read_log())) < backlog:
        backlog = change_count
    rehearsal_start = utc_now()
    repair_counts, mismatch_counts = repair(read_log), {}
    catch_up(read_log())

    if utc_now() - rehearsal_start <= allowed_downtime:
        stop_writes()
        final_log = read_log()
        catch_up(final_log)
        final_repair_counts = repair(final_log)
        repair_counts, mismatch_counts = (
            repair_counts + final_repair_counts,
            dict.fromkeys(initial_entries, 0),
        )
        if final_repair_counts.total():
            mismatches_df = reconcile(source, warehouse, options, digests_first=True)
            mismatch_counts.update(
                mismatches_df.groupBy("table_name").count().collect()
            )

    is_ready = bool(mismatch_counts) and not any(mismatch_counts.values())
    report = create_small_df(
        warehouse.spark,
        [
            (
                name,
                initial_entries[name].last_processed_lsn,
                entry.last_processed_lsn,
                len(counts_by_pass),
                sum(counts[name] for counts in counts_by_pass),
                repair_counts[name],
                mismatch_counts.get(name),
                is_ready,
            )
            for name, entry in warehouse.control.entries().items()
        ],
        "table_name string, from_lsn string, to_lsn string, passes int, changes_applied bigint, "
        "rows_repaired bigint, differences_left bigint, ready boolean",
    )
    return warehouse.publish_report("cutover", report)


def _rows_written(reports: Reports) -> Counter:
    return Counter(
        {name: report.figures["rows_written"] for name, report in reports.items()}
    )
