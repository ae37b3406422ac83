"""CDC loads that also maintain a reporting table incrementally."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from rowferry.layouts import Layout
from rowferry.operators.changes import DELETE, FLAG_COLUMN, has_op, with_operation_flag
from rowferry.operators.merge import CONVERGENT, Batch
from rowferry.operators.rows import lookup
from rowferry.operators.sales_reports import (
    lines_reached,
    revenue_entries,
    revenue_summary,
    sales_view,
)
from rowferry.operators.stacking import union_all
from rowferry.plans.cdc_load import ConvergentLoad, Tables
from rowferry.plans.run import Metrics, Run
from rowferry.plans.steps import apply_batch, read_staged_batch
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from rowferry.sources.files import materialize
from rowferry.sources.tables import StoredTable


class DerivedTableLoad(ConvergentLoad, ABC):
    """Base class for loads that maintain the table ``name``, derived from the ``inputs`` targets.

    The load only sees changes in its own batches, so it fully rebuilds the table on its first
    run and whenever another job has modified one of those targets.
    """

    name: str
    inputs: tuple[Layout, ...]
    key: str | None = None

    @property
    def table(self) -> StoredTable:
        return self.warehouse.table("derived", self.name, self.key)

    @abstractmethod
    def _derive(self, *targets: DataFrame) -> DataFrame:
        """Compute the full derived table from its inputs."""

    def _prepare(self, run: Run, layouts: Iterable[Layout]) -> None:
        if self.table.exists() and all(map(self._is_reflected, self.inputs)):
            return
        versions = {
            layout.name: self.warehouse.target(layout).version()
            for layout in self.inputs
        }
        derived_df = self._derive(*map(self._target, self.inputs))
        run.step(
            None,
            "build",
            lambda: {"rows_written": self.table.replace(derived_df, notes=versions)},
        )

    def _is_reflected(self, layout: Layout) -> bool:
        """Return whether a target is unchanged since the last rebuild or merge by this load."""
        target = self.warehouse.target(layout)
        known_versions = (
            self.table.notes().get(layout.name),
            target.notes().get(self.pipeline),
        )
        return target.version() in known_versions

    def _apply(self, run: Run, layout: Layout, staged: Batch, end_lsn: str) -> None:
        target = self.warehouse.target(layout)
        version_metadata = {self.pipeline: target.version() + 1}
        run.step(
            layout, "merge", apply_batch, target, staged, CONVERGENT, version_metadata
        )

    def _target(self, layout: Layout) -> DataFrame:
        return self.warehouse.live_rows(layout)


class RevenueSummaryLoad(DerivedTableLoad):
    """Maintain order count and revenue aggregates by day and status.

    Each batch subtracts the old values of its orders from the summary and adds the new ones. This
    runs before the merge, while the target still has the old rows. The batch's end LSN is
    published with the summary as metadata, so a rerun does not double count.
    """

    pipeline = "revenue_summary_load"
    name = "daily_revenue"
    inputs = (ORDERS,)

    def _derive(self, *targets: DataFrame) -> DataFrame:
        return revenue_summary(revenue_entries(*targets))

    def _apply(self, run: Run, layout: Layout, staged: Batch, end_lsn: str) -> None:
        if layout == ORDERS and self.table.notes().get("lsn") != end_lsn:
            run.step(ORDERS, "refresh", self._refresh, staged.rows, end_lsn)
        super()._apply(run, layout, staged, end_lsn)

    def _refresh(self, changes: DataFrame, end_lsn: str) -> Metrics:
        retractions_df = revenue_entries(
            self._target(ORDERS).join(changes, ORDERS.key, "left_semi"), -1
        )
        additions_df = revenue_entries(changes.where(~has_op(DELETE)))
        summary_df = revenue_summary(self.table.read(), retractions_df, additions_df)
        metadata = {**self.table.notes(), "lsn": end_lsn}
        return {"summary_rows": self.table.replace(summary_df, notes=metadata)}


class SalesViewLoad(DerivedTableLoad):
    """Maintain a denormalized table of order lines joined to their order, customer and product.

    Checkpoints advance only after all targets are merged and the affected lines are rebuilt, so
    a rerun after a failure refreshes the same lines.
    """

    pipeline = "sales_view_load"
    name = "sales_view"
    inputs = (ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS)
    key = ORDER_ITEMS.key

    def _derive(self, *targets: DataFrame) -> DataFrame:
        sizes = {
            layout: self.warehouse.target(layout).size() for layout in self.inputs[1:]
        }
        return sales_view(*targets, sizes=sizes)

    def _load(self, run: Run, tables: Tables, high_lsn: str) -> None:
        end_lsns = {
            layout: max(high_lsn, entry.open_lsn or high_lsn)
            for layout, entry in tables.items()
        }

        def merge_table(layout: Layout) -> Batch:
            staged = self._stage(run, layout, tables[layout], end_lsns[layout])
            self._apply(run, layout, staged, end_lsns[layout])
            return staged

        if changes := run.for_each(tables, merge_table):
            run.step(None, "refresh", self._refresh, changes)
        for layout, end_lsn in end_lsns.items():
            self._checkpoint(run, layout, end_lsn)

    def _refresh(self, changes: Mapping[Layout, Batch]) -> Metrics:
        key = ORDER_ITEMS.key
        all_lines, all_orders, customers, products = map(self._target, self.inputs)
        affected_keys = lines_reached(self.table.read(), changes)
        lines = materialize(
            all_lines.join(affected_keys, key, "left_semi"), "lines-reached"
        )
        orders = lookup(all_orders, ORDERS, lines, ORDERS.columns[1:])
        batch_dfs = [
            with_operation_flag(self._derive(lines, orders, customers, products), "U")
        ]
        if ORDER_ITEMS in changes:
            batch_dfs.append(
                changes[ORDER_ITEMS].rows.where(has_op(DELETE)).select(key, FLAG_COLUMN)
            )
        staging = self.warehouse.table("staging", self.name)
        staging.replace(union_all(batch_dfs))
        return apply_batch(self.table, read_staged_batch(staging, key), CONVERGENT)
