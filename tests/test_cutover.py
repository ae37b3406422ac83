from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rowferry.functions.times import timestamp_literal
from rowferry.operators.changes import UPDATE
from rowferry.operators.stacking import union_all
from rowferry.plans.lifecycle import cut_over
from rowferry.plans.validation import get_comparison_inputs
from rowferry.sales import CUSTOMERS
from rowferry.sources.readers import Source, log_schema
from rowferry.sources.warehouse import Warehouse
from tests.helpers import OPTIONS, START, FakeSource, customer


class ConcurrentWriteSource(FakeSource):
    """Source that simulates concurrent writes after every table or log read until stopped."""

    def __init__(self, spark):
        super().__init__(spark)
        self.is_stopped = False
        self.insert(CUSTOMERS, customer(1), customer(2))

    def read(self, layout):
        return self._then_write(super().read(layout))

    def read_log(self):
        return self._then_write(self.log())

    def stop_writes(self):
        self.is_stopped = True

    def _then_write(self, snapshot_df):
        if not self.is_stopped:
            keys = sorted(self.tables[CUSTOMERS])
            self.delete(CUSTOMERS, keys[0])
            self.update(CUSTOMERS, keys[-1], city="Bexley")
            self.insert(CUSTOMERS, customer(keys[-1] + 1), customer(keys[-1] + 2))
        return snapshot_df


@pytest.fixture
def shop(spark):
    return ConcurrentWriteSource(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), [CUSTOMERS])


def test_log_replay_applies_concurrent_writes_without_repair(shop, warehouse):
    [report] = cut_over(
        shop, shop.read_log, shop.stop_writes, warehouse, OPTIONS
    ).collect()
    shop.assert_copied(warehouse)
    assert (report.ready, report.rows_repaired, report.to_lsn) == (True, 0, shop.lsn)


def test_repairs_change_missing_from_log(shop, warehouse):
    def stop_writes_with_unlogged_delete():
        shop.stop_writes()
        shop.tables[CUSTOMERS].popitem()

    report = cut_over(
        shop, shop.read_log, stop_writes_with_unlogged_delete, warehouse, OPTIONS
    ).first()
    shop.assert_copied(warehouse)
    assert (report.ready, report.rows_repaired, report.differences_left) == (True, 1, 0)


def test_does_not_stop_writes_if_downtime_would_exceed_limit(shop, warehouse):
    args = (shop, shop.read_log, shop.stop_writes, warehouse, OPTIONS)
    assert not cut_over(*args, allowed_downtime=timedelta(0)).first().ready
    assert not shop.is_stopped
    assert cut_over(*args).first().ready


def test_cutover_with_large_constant_backlog_joins_no_rows_during_write_freeze(
    spark, warehouse
):
    row_count, log_batches = 120_000, []

    class HighChurnSource(Source):
        """Source that updates every row between consecutive log reads until stopped."""

        is_stopped = False

        def read(self, layout, version=None):
            name_col = F.lit(
                f"look {len(log_batches) if version is None else version}"
            ).alias("customer_name")
            df = spark.range(row_count).select(
                F.col("id").alias("customer_id"), name_col
            )
            return df.withColumn("modified_date", timestamp_literal(START)).to(
                layout.schema
            )

        def read_log(self):
            if not self.is_stopped:
                cdc_metadata = {
                    "start_lsn": (len(log_batches) + 1).to_bytes(10),
                    "op_code": UPDATE,
                }
                columns = {
                    k: F.lit(v)
                    for k, v in {**cdc_metadata, "table_name": "Customers"}.items()
                }
                changes_df = self.read(CUSTOMERS, len(log_batches) + 1).withColumns(
                    columns
                )
                log_batches.append(
                    changes_df.withColumn("seqval", F.col("customer_id"))
                )
            return union_all(log_batches).to(log_schema([CUSTOMERS]))

        def stop_writes(self):
            self.is_stopped = True

    source = HighChurnSource()
    report = cut_over(
        source, source.read_log, source.stop_writes, warehouse, OPTIONS
    ).first()
    assert (
        report.ready
        and report.changes_applied >= 2 * row_count
        and report.rows_repaired == 0
    )
    assert all(
        input_df.isEmpty()
        for input_df in get_comparison_inputs(source, warehouse, CUSTOMERS, True)
    )
