"""Run different jobs in sequence on one target and check that it ends up matching the source."""

from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest

from rowferry.operators.changes import lsn_window, net_changes
from rowferry.plans.cdc_load import CdcLoad, ConvergentLoad
from rowferry.plans.cdc_variants import (
    MonthPartitionedLoad,
    SoftDeleteLoad,
    ValidatedLoad,
)
from rowferry.plans.drills import (
    PlannedFailure,
    with_injected_failure,
    stop_before_checkpoint,
)
from rowferry.plans.full_load import full_load_with_baseline
from rowferry.plans.reseeding import backfill_columns, load_or_repair, reload_table
from rowferry.plans.steps import quarantine_rows
from rowferry.plans.validation import reconcile
from rowferry.plans.watermark_load import WatermarkLoad
from rowferry.sales import CUSTOMERS, ORDERS, PRODUCTS
from rowferry.sources.readers import CHANGE_TABLE_COLUMNS, read_change_tables
from rowferry.sources.warehouse import Warehouse
from rowferry.streaming.replicate import LogReplication
from tests.helpers import (
    OPTIONS,
    FakeSource,
    collect_by_key,
    customer,
    order,
    get_query_plan,
)


@pytest.fixture
def shop(spark):
    source = FakeSource(spark)
    source.insert(CUSTOMERS, customer(1))
    source.insert(ORDERS, order(1), order(2))
    return source


@pytest.fixture
def warehouse(shop, tmp_path):
    return shop.copied_to(tmp_path / "warehouse", CUSTOMERS, ORDERS)


@pytest.mark.parametrize("job", ["stream", "live_copy", "reload", "repair"])
def test_strict_load_loses_no_changes_after_another_job_advances_target(
    shop, warehouse, job
):
    shop.update(CUSTOMERS, 1, city="Bexley")
    shop.update(CUSTOMERS, 1, city="Crewe")
    earlier_log_df = shop.log()
    min_lsns = {"Customers": shop.lsn}
    shop.insert(CUSTOMERS, customer(2), customer(3))
    jobs = {
        "stream": lambda: LogReplication(warehouse).absorb(shop.log(), "0"),
        "live_copy": lambda: full_load_with_baseline(
            shop, earlier_log_df, warehouse, OPTIONS
        ),
        "reload": lambda: reload_table(
            "Customers", shop, earlier_log_df, warehouse, OPTIONS
        ),
        "repair": lambda: load_or_repair(
            shop, earlier_log_df, min_lsns, warehouse, OPTIONS
        ),
    }
    jobs[job]()

    shop.update(CUSTOMERS, 2, city="Derby")
    shop.delete(CUSTOMERS, 3)
    CdcLoad(shop.log(), warehouse, OPTIONS).run()
    shop.assert_copied(warehouse)


def test_quarantined_change_is_discarded_after_another_load_applies_delete(
    shop, warehouse
):
    shop.insert(ORDERS, order(3, customer_id=2), order(4, customer_id=2))
    ValidatedLoad(shop.log(), warehouse, OPTIONS).run()
    shop.delete(ORDERS, 3)
    shop.insert(CUSTOMERS, customer(2))
    ConvergentLoad(shop.log(), warehouse, OPTIONS).run()

    load = ValidatedLoad(shop.log(), warehouse, OPTIONS)
    load.run()
    shop.assert_copied(warehouse)
    assert load.quarantine(ORDERS).count() == 0


@pytest.mark.parametrize(
    "load",
    [SoftDeleteLoad, partial(MonthPartitionedLoad, month_of={ORDERS: "order_date"})],
)
def test_other_loads_populate_columns_added_by_cdc_variant(shop, warehouse, load):
    shop.delete(ORDERS, 1)
    load(shop.log(), warehouse, options=OPTIONS).run()
    shop.update(ORDERS, 2, order_date=datetime(2025, 7, 1))
    WatermarkLoad(shop, warehouse, OPTIONS).run()
    assert reconcile(shop, warehouse, OPTIONS).isEmpty()

    shop.insert(ORDERS, order(1))
    CdcLoad(shop.log(), warehouse, OPTIONS).run()
    shop.assert_copied(warehouse)
    assert (
        collect_by_key(warehouse.target(ORDERS).read())[2].get("order_month", "2025-07")
        == "2025-07"
    )


def test_catalog_table_is_consistent_after_successful_and_failed_loads(
    spark, shop, warehouse
):
    def read_from_catalog():
        return collect_by_key(spark.newSession().table("shop.Orders"))

    def reopen_warehouse():
        return Warehouse(spark, warehouse.root, warehouse.layouts)

    for _ in range(2):
        warehouse.serve("shop")
    before = dict(shop.tables[ORDERS])
    shop.delete(ORDERS, 1)
    for step, expected in (("merge", before), ("checkpoint", shop.tables[ORDERS])):
        with pytest.raises(PlannedFailure):
            SoftDeleteLoad(
                shop.log(),
                reopen_warehouse(),
                with_injected_failure(OPTIONS, ORDERS, step),
            ).run()
        assert read_from_catalog() == expected

    shop.delete(ORDERS, 2)
    CdcLoad(shop.log(), reopen_warehouse(), OPTIONS).run()
    assert (
        read_from_catalog() == {}
        and spark.table("shop.Orders").dtypes == shop.read(ORDERS).dtypes
    )


def test_reload_does_not_modify_other_tables(shop, warehouse):
    def get_customers_state():
        return (
            warehouse.control.entries()["Customers"],
            warehouse.target(CUSTOMERS).version(),
        )

    before = get_customers_state()
    shop.delete(ORDERS, 1)
    reload_table("Orders", shop, shop.log(), warehouse, OPTIONS)
    shop.assert_copied(warehouse)
    assert get_customers_state() == before
    assert warehouse.control.entries()["Orders"].last_processed_lsn == shop.lsn
    with pytest.raises(ValueError, match="no layout"):
        reload_table(PRODUCTS.name, shop, shop.log(), warehouse, OPTIONS)


def test_checkpoint_expires_only_when_min_lsn_exceeds_next_lsn(shop, warehouse):
    checkpoint = shop.lsn
    shop.delete(ORDERS, 1)
    min_lsns = {"Customers": shop.lsn}
    shop.insert(CUSTOMERS, customer(2))
    min_lsns["Orders"] = shop.lsn

    report_df = load_or_repair(shop, shop.log(), min_lsns, warehouse, OPTIONS)
    assert list(map(tuple, report_df.collect())) == [("Orders", checkpoint, shop.lsn)]
    shop.assert_copied(warehouse)
    statuses = [
        entry.last_run_status for entry in warehouse.controlled_tables().values()
    ]
    assert statuses == ["SUCCESS", "CDC_BASELINE"]
    assert load_or_repair(shop, shop.log(), min_lsns, warehouse, OPTIONS).isEmpty()


def test_backfill_rerun_updates_column_list_when_columns_already_added(shop, warehouse):
    target = warehouse.target(CUSTOMERS)
    original_entry = warehouse.control.entries()["Customers"]
    target.replace(target.read().drop("city"))
    warehouse.control.put(
        replace(original_entry, column_list=", ".join(target.read().columns))
    )
    with pytest.raises(PlannedFailure):
        backfill_columns(
            shop, warehouse, with_injected_failure(OPTIONS, CUSTOMERS, "list_columns")
        )
    backfill_columns(shop, warehouse, OPTIONS)
    shop.assert_copied(warehouse)
    assert warehouse.control.entries()["Customers"] == original_entry


def test_lsn_window_scans_only_matching_change_table(spark, shop, warehouse, tmp_path):
    start_lsn = shop.lsn
    shop.update(CUSTOMERS, 1, city="Bexley")
    shop.delete(ORDERS, 2)
    renamed_df = shop.log().withColumnsRenamed(
        {v: k for k, v in CHANGE_TABLE_COLUMNS.items()}
    )
    renamed_df.where("table_name = 'Orders'").write.parquet(str(tmp_path / "orders"))
    renamed_df.where("table_name = 'Customers'").createOrReplaceTempView(
        "customer_changes"
    )

    locations = {
        CUSTOMERS: "catalog:customer_changes",
        ORDERS: str(tmp_path / "orders"),
    }
    log_df = read_change_tables(spark, locations)
    plan = get_query_plan(net_changes(lsn_window(log_df, start_lsn), ORDERS))
    assert "Union" not in plan and "GreaterThan(`__$start_lsn`" in plan
    CdcLoad(log_df, warehouse, OPTIONS).run()
    shop.assert_copied(warehouse)


def test_quarantine_rows_is_idempotent(shop, warehouse):
    quarantine = warehouse.quarantine("test", ORDERS)
    added_counts = [
        quarantine_rows(quarantine, shop.read(ORDERS), datetime(2025, 4, day))
        for day in (1, 2)
    ]
    assert (added_counts, quarantine.count()) == ([2, 0], 2)


def test_drill_raises_if_injected_failure_is_not_triggered(warehouse):
    with pytest.raises(RuntimeError, match="planned stop"):
        stop_before_checkpoint(lambda options: {}, warehouse, ORDERS, OPTIONS)
