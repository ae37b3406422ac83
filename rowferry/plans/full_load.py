"""Initial full load of every table, and the baseline checkpoints for incremental loads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from rowferry.functions.lsn import ZERO_LSN
from rowferry.layouts import Layout
from rowferry.operators.changes import max_lsn
from rowferry.parallel import run_in_parallel
from rowferry.plans.run import Metrics, Reports, RunOptions, start_run, utc_now
from rowferry.plans.steps import Sink, copy_rows
from rowferry.sources.control import BASELINE, ControlEntry
from rowferry.sources.readers import Source
from rowferry.sources.warehouse import Warehouse


def full_load(
    source: Source,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    sink_factory: Callable[[Layout], Sink] | None = None,
) -> Reports:
    """Overwrite every target with a copy of its source, range-partitioned by key.

    ``sink_factory`` supplies sinks to use instead of the warehouse targets, e.g. database tables.
    """

    def copy_table(layout: Layout) -> Metrics:
        return copy_rows(
            source.read(layout), (sink_factory or warehouse.target)(layout)
        )

    with start_run(warehouse, "full_load", options) as run:
        run.step_each(warehouse.layouts, "copy", copy_table, retry=True)
    return run.reports


def capture_baseline(
    source: Source,
    log: DataFrame | None,
    warehouse: Warehouse,
    now: datetime,
    still: bool = False,
) -> list[ControlEntry]:
    """Return control entries with each source table's current watermark and one shared LSN.

    Unless the source is quiesced (``still``), a later copy may include changes past that LSN.
    """
    lsn = ZERO_LSN if log is None else max_lsn(log)
    watermarks = run_in_parallel(
        warehouse.spark, source.high_watermark, warehouse.layouts
    )
    return [
        ControlEntry(
            layout.name,
            watermark,
            lsn,
            BASELINE,
            now,
            ", ".join(layout.columns),
            may_be_ahead=not still,
        )
        for layout, watermark in watermarks.items()
    ]


def full_load_with_baseline(
    source: Source,
    log: DataFrame | None,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    *,
    still: bool = False,
) -> Reports:
    """Copy every table and initialize the control table.

    Checkpoints are captured before the copy, so concurrent changes are reloaded rather than
    missed. They are saved after it, so no incremental load starts from a partial copy.
    Set ``still`` only if the source receives no writes during the copy and its log is complete.
    """
    baseline = capture_baseline(source, log, warehouse, options.now or utc_now(), still)
    reports = full_load(source, warehouse, options)
    warehouse.control.replace(baseline)
    return reports
