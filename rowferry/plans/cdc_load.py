"""The CDC (change data capture) load, which replays the source's change log.

For each table, it compacts the log after the checkpoint to one change per key, stages and merges
the changes, and only then advances the checkpoint. All tables are loaded up to the same LSN.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import checked_lsn, lsn_literal, lsn_to_hex
from rowferry.layouts import Layout
from rowferry.operators.changes import (
    final_changes,
    nullify_unlisted_columns,
    lsn_window,
    max_lsn,
    net_changes,
)
from rowferry.operators.merge import CONVERGENT, STRICT, Batch, MergeRule
from rowferry.plans.run import Metrics, Reports, Run, RunOptions, start_run
from rowferry.plans.steps import apply_batch, read_staged_batch
from rowferry.sources.control import ControlEntry
from rowferry.sources.tables import StoredTable
from rowferry.sources.warehouse import Warehouse

Tables = Mapping[Layout, ControlEntry]


def _min_checkpoint(tables: Tables) -> str | None:
    return min(
        filter(None, (entry.last_processed_lsn for entry in tables.values())),
        default=None,
    )


def find_log_end(run: Run, log: DataFrame, tables: Tables) -> str:
    """Return the LSN to load up to, skipping log records before the earliest checkpoint."""
    log_tail = log.where(F.col("start_lsn") >= lsn_literal(_min_checkpoint(tables)))
    return run.step(None, "find_log_end", max_lsn, log_tail, retry=True)


def get_pending_tables(run: Run, tables: Tables, high_lsn: str) -> Tables:
    """Return the tables that need loading up to ``high_lsn`` and report the rest as skipped."""
    pending = {}
    for layout, entry in tables.items():
        if entry.last_processed_lsn is None:
            run.skip(layout, "no_baseline")
        elif entry.open_lsn or entry.last_processed_lsn < high_lsn:
            pending[layout] = entry
        else:
            run.skip(
                layout,
                (
                    "up_to_date"
                    if entry.last_processed_lsn == high_lsn
                    else "ahead_of_log"
                ),
            )
    return pending


class CdcLoad:
    """Merge net changes strictly: inserts require a new key, updates and deletes an existing one.

    Net changes depend on the window's end LSN. If a run failed after merging an insert, a rerun
    over a longer window would compact that insert and a later update into an insert and ignore it.
    The end LSN is therefore recorded before the merge, and a rerun finishes that window first.

    For the same reason, a target whose control entry marks it as possibly ahead of the checkpoint
    is merged as in :class:`ConvergentLoad`. The result is the same if it is not actually ahead.

    Subclasses override ``_changes`` to customize staging and ``_apply`` to customize the write.
    """

    pipeline = "cdc_load"

    def __init__(
        self, log: DataFrame, warehouse: Warehouse, options: RunOptions = RunOptions()
    ):
        self.log = log
        self.warehouse = warehouse
        self.options = options
        self._tables: Tables = {}

    def staging(self, layout: Layout) -> StoredTable:
        return self.warehouse.staging(self.pipeline, layout)

    def run(self, end_lsn: str | None = None, *, stage_only: bool = False) -> Reports:
        """Load or only stage each table in the control table, up to ``end_lsn`` or the log end."""
        with start_run(self.warehouse, self.pipeline, self.options) as run:
            tables = self._tables = self.warehouse.controlled_tables()
            high_lsn = (
                checked_lsn(end_lsn) if end_lsn else find_log_end(run, self.log, tables)
            )
            if stage_only:
                run.for_each(
                    tables,
                    lambda layout: self._stage(run, layout, tables[layout], high_lsn),
                )
            else:
                self._prepare(run, tables)
                self._load(run, self._due(run, tables, high_lsn), high_lsn)
        return run.reports

    def require_log_since(self, expired_lsn: str) -> None:
        """Raise if log cleanup through ``expired_lsn`` may have removed unprocessed changes.

        This cannot be detected from the log alone because gaps between LSNs are normal.
        """
        min_lsn = _min_checkpoint(self.warehouse.controlled_tables())
        if min_lsn is not None and min_lsn < checked_lsn(expired_lsn):
            raise RuntimeError(
                f"the log after {min_lsn} has expired; take a baseline and repair"
            )

    def catch_up(self) -> dict[str, Reports]:
        """Process the backlog with one run per commit date and return the reports by end LSN.

        Each run is checkpointed, so a failure loses at most one day's progress.
        """
        backlog = lsn_window(
            self.log, _min_checkpoint(self.warehouse.controlled_tables())
        )
        daily_lsns = backlog.groupBy(F.expr("date(commit_time)")).agg(
            lsn_to_hex(F.max("start_lsn"))
        )
        return {
            lsn: self.run(lsn)
            for lsn in sorted({lsn for _, lsn in daily_lsns.collect()})
        }

    def _due(self, run: Run, tables: Tables, high_lsn: str) -> Tables:
        return get_pending_tables(run, tables, high_lsn)

    def _rule(self, layout: Layout) -> MergeRule:
        return CONVERGENT if self._tables[layout].may_be_ahead else STRICT

    def _prepare(self, run: Run, layouts: Iterable[Layout]) -> None:
        """Hook for any setup required before the first merge."""

    def _changes(self, window: DataFrame, layout: Layout) -> DataFrame:
        compact = net_changes if self._rule(layout) is STRICT else final_changes
        return compact(window, layout)

    def _apply(self, run: Run, layout: Layout, staged: Batch, end_lsn: str) -> None:
        target = self.warehouse.target(layout)
        run.step(layout, "merge", apply_batch, target, staged, self._rule(layout))

    def _load(self, run: Run, tables: Tables, high_lsn: str) -> None:
        run.for_each(
            tables,
            lambda layout: self._load_table(run, layout, tables[layout], high_lsn),
        )

    def _load_table(
        self, run: Run, layout: Layout, entry: ControlEntry, high_lsn: str
    ) -> None:
        while entry.open_lsn or entry.last_processed_lsn < high_lsn:
            end_lsn = entry.open_lsn or high_lsn
            self.warehouse.control.open_window(layout.name, end_lsn)
            self._apply(run, layout, self._stage(run, layout, entry, end_lsn), end_lsn)
            entry = self._checkpoint(run, layout, end_lsn)

    def _stage(
        self, run: Run, layout: Layout, entry: ControlEntry, end_lsn: str
    ) -> Batch:
        window = lsn_window(self.log, entry.last_processed_lsn, end_lsn)
        masked = nullify_unlisted_columns(window, layout, entry.column_list)
        staging = self.staging(layout)

        def write_staging() -> Metrics:
            return {"rows_written": staging.replace(self._changes(masked, layout))}

        run.step(layout, "stage", write_staging, retry=True)
        return read_staged_batch(staging, layout.key)

    def _checkpoint(self, run: Run, layout: Layout, end_lsn: str) -> ControlEntry:
        advance_lsn = self.warehouse.control.advance_lsn
        return run.step(
            layout, "checkpoint", advance_lsn, layout.name, end_lsn, run.now
        )


class ConvergentLoad(CdcLoad):
    """Apply the latest change for each key, regardless of the target's current state.

    This remains correct when a full or watermark load has already copied some of the changes, and
    produces the same result however the log is split into runs.
    """

    pipeline = "convergent_cdc_load"

    def _rule(self, layout: Layout) -> MergeRule:
        return CONVERGENT
