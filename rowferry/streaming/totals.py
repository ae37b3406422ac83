"""Running totals over the change log, with each log row counted exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.times import hour_start
from rowferry.operators.changes import (
    INSERT,
    LOG_ORDER,
    UPDATE,
    has_op,
    is_change,
    is_known_op,
    get_stacked_log_rows,
    get_table_log_rows,
)
from rowferry.operators.log_health import OPERATION_COUNTS
from rowferry.operators.sales_reports import MONEY_TOTAL_TYPE
from rowferry.sales import ORDERS
from rowferry.sources.readers import empty_log
from rowferry.sources.warehouse import Warehouse
from rowferry.streaming.archive import COMMIT_DATE, DeduplicatedLog


class RunningTotals:
    """Incrementally sum deltas from the change log, grouped by ``group_columns``.

    ``compute_deltas`` maps log rows to their log position, ``commit_date``, grouping columns and
    measures to sum. Each batch first commits the totals, tagged with the batch name, and then adds
    its rows to the deduplication state. A retry skips committed totals and only updates that state.
    Totals that grow with the data need a ``key``, an integer grouping column to partition by.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        group_columns: Sequence[str],
        compute_deltas: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ):
        self._group = list(group_columns)
        self._contributions = compute_deltas
        self._seen = DeduplicatedLog(
            warehouse.spark, f"{warehouse.root}/state/{name}_seen"
        )
        self._staging = warehouse.table("staging", name)
        empty_df = empty_log(warehouse.spark, warehouse.layouts)
        self.table = warehouse.table("derived", name, key).create(
            self._summed(compute_deltas(empty_df)).schema
        )

    def absorb(self, batch: DataFrame, batch_name: str) -> None:
        if not self._staging.replace(self._seen.unseen(self._contributions(batch))):
            return
        staged_df = self._staging.read()
        if self.table.notes().get("batch") != batch_name:
            self._add(self._summed(staged_df), batch_name)
        self._seen.add(staged_df.select(*LOG_ORDER, "commit_date"))

    def _add(self, batch_totals_df: DataFrame, batch_name: str) -> None:
        def merge_totals(totals_df: DataFrame) -> DataFrame:
            return self._summed(totals_df.unionByName(batch_totals_df))

        if self.table.uses_key_ranges():
            self.table.rewrite_ranges(
                batch_totals_df, merge_totals, {"batch": batch_name}
            )
        else:
            self.table.replace(
                merge_totals(self.table.read()), notes={"batch": batch_name}
            )

    def _summed(self, df: DataFrame) -> DataFrame:
        measure_columns = df.drop(*LOG_ORDER, "commit_date", *self._group).columns
        return df.groupBy(self._group).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )


def hourly_change_counts(
    warehouse: Warehouse, late_after: str = "1 hour"
) -> RunningTotals:
    """Build running counts of changes and late-captured changes per table and commit hour."""

    def compute_deltas(log_df: DataFrame) -> DataFrame:
        changes_df = get_stacked_log_rows(log_df, warehouse.layouts).where(is_change())
        return changes_df.select(
            *LOG_ORDER,
            F.expr(COMMIT_DATE),
            "table_name",
            hour_start(F.col("commit_time")).alias("hour_start"),
            *(
                has_op(code).cast("long").alias(name)
                for name, code in OPERATION_COUNTS.items()
            ),
            F.expr(
                f"bigint(captured_at - commit_time > INTERVAL {late_after}) AS late_changes"
            ),
        )

    return RunningTotals(
        warehouse, "hourly_changes", ["table_name", "hour_start"], compute_deltas
    )


def customer_revenue_deltas(warehouse: Warehouse) -> RunningTotals:
    """Build running totals of the net change in order count and amount per customer.

    After images add to their customer's totals and before images subtract, so reassigning an
    order to another customer needs no lookup.
    """

    def compute_deltas(log_df: DataFrame) -> DataFrame:
        sign = F.when(has_op(INSERT, UPDATE), 1).otherwise(-1)
        images_df = get_table_log_rows(log_df, ORDERS).where(is_known_op())
        return images_df.select(
            *LOG_ORDER,
            F.expr(COMMIT_DATE),
            "customer_id",
            sign.cast("long").alias("order_delta"),
            (sign * F.zeroifnull("total_amount"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("amount_delta"),
        )

    key = "customer_id"
    return RunningTotals(warehouse, "customer_deltas", [key], compute_deltas, key)
