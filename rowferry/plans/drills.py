"""Recovery drills: fail a real load between merge and checkpoint, rerun it and check the result."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.layouts import Layout
from rowferry.operators.compare import compare_rows
from rowferry.parallel import run_in_parallel
from rowferry.plans.cdc_load import CdcLoad
from rowferry.plans.run import Reports, RunOptions
from rowferry.plans.watermark_load import WatermarkLoad
from rowferry.sources.frames import create_small_df
from rowferry.sources.readers import Source
from rowferry.sources.warehouse import Warehouse


class PlannedFailure(RuntimeError):
    """A failure injected by a recovery drill."""


def with_injected_failure(options: RunOptions, layout: Layout, step: str) -> RunOptions:
    """Return options that fail the first attempt at ``step`` for the given table."""
    pending_failures = {(layout.name, step)}

    def before_step(*table_and_step: str | None) -> None:
        if table_and_step in pending_failures:
            pending_failures.clear()
            raise PlannedFailure(f"a drill stopped step {step} of {layout.name}")

    return replace(options, before_step=before_step)


def stop_before_checkpoint(
    job: Callable[[RunOptions], Reports],
    warehouse: Warehouse,
    layout: Layout,
    options: RunOptions,
) -> None:
    """Run a job serially until ``layout`` is merged, and verify its checkpoints are unchanged."""

    def read_checkpoints() -> tuple:
        entry = warehouse.control.entries()[layout.name]
        return entry.last_watermark, entry.last_processed_lsn

    initial_checkpoints = read_checkpoints()
    with suppress(PlannedFailure):
        reports = job(
            with_injected_failure(
                replace(options, parallel_tables=1), layout, "checkpoint"
            )
        )
        if layout.name not in reports or not reports[layout.name].skipped:
            raise RuntimeError(
                f"{layout.name} was due, but never reached the planned stop"
            )
    if read_checkpoints() != initial_checkpoints:
        raise RuntimeError(
            f"a checkpoint of {layout.name} moved although its load was stopped"
        )


def simulate_watermark_recovery(
    source: Source,
    warehouse: Warehouse,
    stop_at: Layout,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Fail a watermark load after merging ``stop_at``, rerun it, and report on every table."""
    stop_before_checkpoint(
        lambda failure_options: WatermarkLoad(source, warehouse, failure_options).run(),
        warehouse,
        stop_at,
        options,
    )
    entries_after_failure = warehouse.controlled_tables()
    rerun_reports = WatermarkLoad(source, warehouse, options).run()
    entries_after_rerun = warehouse.controlled_tables()

    def summarize_recovery(layout: Layout) -> tuple:
        comparison_df = compare_rows(
            source.read(layout), warehouse.target(layout).read(), layout
        )
        aggregates = (
            F.count("*"),
            F.count_distinct("row_key"),
            F.count_if(F.isnull("difference")),
        )
        row_count, key_count, match_count = (
            comparison_df.where("target IS NOT NULL").agg(*aggregates).first()
        )
        if key_count != row_count:
            raise RuntimeError(
                f"{layout.name} has {row_count} rows for {key_count} keys after the rerun"
            )
        return (
            layout.name,
            entries_after_failure[layout].last_watermark,
            rerun_reports[layout.name].figures["rows_written"],
            entries_after_rerun[layout].last_watermark,
            row_count,
            match_count,
            entries_after_rerun[layout].last_processed_lsn,
        )

    return create_small_df(
        warehouse.spark,
        run_in_parallel(
            warehouse.spark, summarize_recovery, entries_after_rerun
        ).values(),
        "table_name string, watermark_after_stop timestamp_ntz, rows_staged_on_rerun bigint, "
        "final_watermark timestamp_ntz, target_rows bigint, rows_equal_to_source bigint, "
        "last_processed_lsn string",
    )


def simulate_cdc_recovery(
    log: DataFrame,
    warehouse: Warehouse,
    stop_at: Layout,
    first_end_lsn: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Fail a CDC load up to ``first_end_lsn`` after merging ``stop_at``, then load the full log."""
    stop_before_checkpoint(
        lambda failure_options: CdcLoad(log, warehouse, failure_options).run(
            first_end_lsn
        ),
        warehouse,
        stop_at,
        options,
    )
    CdcLoad(log, warehouse, options).run()
