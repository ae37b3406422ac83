"""Incremental watermark load that detects inserts and updates by modification timestamp.

A table's watermark advances only after its merge, and the merge is idempotent. A run can
therefore be interrupted at any point without the next run losing or duplicating rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from rowferry.layouts import Layout
from rowferry.operators.changes import with_operation_flag
from rowferry.operators.merge import CONVERGENT, UPSERT, Batch
from rowferry.operators.stacking import union_all
from rowferry.operators.watermark import EMPTY_TABLE_WATERMARK, watermark_window
from rowferry.plans.run import Metrics, Reports, Run, RunOptions, start_run
from rowferry.plans.steps import (
    apply_batch,
    copy_rows,
    require_unique_keys,
    read_staged_batch,
)
from rowferry.sources.readers import Source
from rowferry.sources.tables import StoredTable
from rowferry.sources.warehouse import Warehouse


class WatermarkLoad:
    """Stage rows modified since each table's watermark, upsert them, and advance the watermark.

    Does not detect deletes, or rows that commit late with a timestamp at or below the watermark.
    """

    pipeline = "watermark_load"

    def __init__(
        self, source: Source, warehouse: Warehouse, options: RunOptions = RunOptions()
    ):
        self.source = source
        self.warehouse = warehouse
        self.options = options

    def staging(self, layout: Layout) -> StoredTable:
        return self.warehouse.staging(self.pipeline, layout)

    def run(self, *, stage_only: bool = False) -> Reports:
        """Load every table in the control table. With ``stage_only``, stop after staging."""
        with start_run(self.warehouse, self.pipeline, self.options) as run:
            tables = self.warehouse.controlled_tables()
            advance_watermark = self.warehouse.control.advance_watermark

            def load_table(layout: Layout) -> None:
                high_watermark = self._stage(run, layout, tables[layout].last_watermark)
                if not stage_only:
                    staged = read_staged_batch(self.staging(layout), layout.key)
                    run.step(layout, "check_keys", require_unique_keys, staged)
                    self._apply(run, layout, staged)
                    run.step(
                        layout,
                        "checkpoint",
                        advance_watermark,
                        layout.name,
                        high_watermark,
                        run.now,
                    )

            run.for_each(tables, load_table)
        return run.reports

    def _stage(
        self, run: Run, layout: Layout, low_watermark: datetime | None
    ) -> datetime:
        """Overwrite staging with the rows above ``low_watermark`` and return the new watermark."""
        recent = run.step(
            layout,
            "find_watermark",
            self.source.recent,
            layout,
            low_watermark,
            retry=True,
        )
        high_watermark = recent.high_watermark or EMPTY_TABLE_WATERMARK
        df = with_operation_flag(
            watermark_window(recent.rows, layout, low_watermark, high_watermark), None
        )
        run.step(layout, "stage", copy_rows, df, self.staging(layout), retry=True)
        return high_watermark

    def _apply(self, run: Run, layout: Layout, staged: Batch) -> None:
        run.step(
            layout, "merge", apply_batch, self.warehouse.target(layout), staged, UPSERT
        )


class WatermarkLoadWithDeletes(WatermarkLoad):
    """A watermark load with delete detection, for sources without a change log.

    Uses ``lookback`` to reread rows before the watermark and catch late commits, and compares keys
    to find deletes. Upserts and deletes are merged as one batch, so the target is rewritten once.
    """

    pipeline = "sweeping_watermark_load"

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        options: RunOptions = RunOptions(),
        lookback: timedelta = timedelta(hours=24),
    ):
        super().__init__(source, warehouse, options)
        self.overlap = lookback

    def removed_keys(self, layout: Layout) -> StoredTable:
        """Return the table of keys that the last run detected as deleted from the source."""
        return self.warehouse.table("reports/removed_keys", layout.folder)

    def _stage(
        self, run: Run, layout: Layout, low_watermark: datetime | None
    ) -> datetime:
        return super()._stage(
            run, layout, low_watermark and low_watermark - self.overlap
        )

    def _apply(self, run: Run, layout: Layout, staged: Batch) -> None:
        key = layout.key
        target = self.warehouse.target(layout)
        removed = self.removed_keys(layout)

        def detect_deletes() -> Metrics:
            target_keys_df = self.warehouse.live_rows(layout).select(key)
            deleted_keys_df = target_keys_df.join(
                self.source.read(layout), key, "left_anti"
            )
            return {"keys_removed": removed.replace(deleted_keys_df)}

        run.step(layout, "sweep", detect_deletes, retry=True)
        df = union_all(
            [
                with_operation_flag(staged.rows, "U"),
                with_operation_flag(removed.read(), "D"),
            ]
        )
        batch = Batch(df, key, staged.size + removed.size())
        run.step(layout, "merge", apply_batch, target, batch, CONVERGENT)
