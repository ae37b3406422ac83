from dataclasses import replace
from datetime import timedelta
from itertools import product

import pytest

from rowferry.operators.changes import parse_column_list, lsn_window, net_changes
from rowferry.plans.cdc_load import CdcLoad, ConvergentLoad
from rowferry.plans.drills import PlannedFailure, with_injected_failure
from rowferry.plans.log_upkeep import capture_snapshot_changes, compact_log
from rowferry.plans.watermark_load import WatermarkLoad
from rowferry.queries.data import SalesData
from rowferry.sales import CUSTOMERS, ORDERS
from rowferry.sources.readers import FolderSource
from tests.helpers import OPTIONS, FakeSource, collect_by_key, customer, get_query_plan


@pytest.fixture
def shop(spark):
    source = FakeSource(spark)
    source.insert(CUSTOMERS, customer(1), customer(2), customer(3))
    return source


@pytest.fixture
def warehouse(shop, tmp_path):
    return shop.copied_to(tmp_path, CUSTOMERS)


def entry(warehouse):
    return warehouse.control.entries()["Customers"]


def test_net_changes_depend_on_first_and_last_change_per_key(shop):
    start_lsn = shop.lsn
    shop.update(CUSTOMERS, 1, city="Bexley")
    shop.delete(CUSTOMERS, 1)
    shop.delete(CUSTOMERS, 2)
    shop.insert(CUSTOMERS, customer(2, city="Crewe"), customer(4), customer(5))
    shop.update(CUSTOMERS, 4, city="Derby")
    shop.delete(CUSTOMERS, 5)
    log_df = shop.log(shop.log_rows[::-1] * 2)

    changes_df = net_changes(lsn_window(log_df, start_lsn), CUSTOMERS).select(
        "customer_id", "cdc_operation", "city"
    )

    assert sorted(map(tuple, changes_df.collect())) == [
        (1, "D", "Bexley"),
        (2, "U", "Crewe"),
        (4, "I", "Derby"),
    ]


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, folders):
    plan = get_query_plan(
        net_changes(SalesData(spark, folders["sample"]).pending(ORDERS), ORDERS)
    )
    assert "GreaterThan(start_lsn" in plan and "EqualTo(table_name,Orders)" in plan
    assert "customer_name" not in plan
    assert plan.count(") Exchange") == 1 and "partial_max" in plan


def test_applies_update_insert_and_delete(shop, warehouse):
    initial_entry = entry(warehouse)
    for apply_change in (
        lambda: shop.update(CUSTOMERS, 1, city="Bexley"),
        lambda: shop.insert(CUSTOMERS, customer(9)),
        lambda: shop.delete(CUSTOMERS, 9),
    ):
        apply_change()
        CdcLoad(shop.log(), warehouse, OPTIONS).run()
        shop.assert_copied(warehouse)
        assert entry(warehouse) == replace(
            initial_entry, last_processed_lsn=shop.lsn, last_run_status="SUCCESS"
        )


@pytest.mark.parametrize("reason", ["up_to_date", "no_baseline", "ahead_of_log"])
def test_skipped_table_reports_reason_and_preserves_control_entry(
    shop, warehouse, reason
):
    lsn = {
        "up_to_date": shop.lsn,
        "no_baseline": None,
        "ahead_of_log": "0x" + "F" * 20,
    }[reason]
    initial_entry = replace(entry(warehouse), last_processed_lsn=lsn)
    warehouse.control.replace([initial_entry])
    assert CdcLoad(shop.log(), warehouse, OPTIONS).run()["Customers"].skipped == reason
    assert entry(warehouse) == initial_entry


def test_rejects_log_expired_past_checkpoint(shop, warehouse):
    load = CdcLoad(shop.log(), warehouse, OPTIONS)
    load.require_log_since(shop.lsn)
    shop.delete(CUSTOMERS, 1)
    with pytest.raises(RuntimeError, match="expired"):
        load.require_log_since(shop.lsn)


def test_rejects_malformed_lsn(shop, warehouse):
    with pytest.raises(ValueError, match="hex digits"):
        CdcLoad(shop.log(), warehouse, OPTIONS).run("0xff")


def test_copies_only_listed_columns(shop, warehouse):
    warehouse.control.replace(
        [
            replace(
                entry(warehouse),
                column_list="customer_id, customer_name, modified_date",
            )
        ]
    )
    shop.insert(CUSTOMERS, customer(4, city="Bexley"))
    CdcLoad(shop.log(), warehouse, OPTIONS).run()
    assert collect_by_key(warehouse.target(CUSTOMERS).read())[4]["city"] is None


@pytest.mark.parametrize("column_list", ["customer_id, shoe_size", "customer_id, city"])
def test_rejects_unknown_or_missing_required_columns(column_list):
    with pytest.raises(ValueError):
        parse_column_list(CUSTOMERS, column_list)


@pytest.mark.parametrize("load", [CdcLoad, ConvergentLoad])
@pytest.mark.parametrize("step", ["merge", "checkpoint"])
def test_retry_with_new_changes_recovers_every_change_history(
    spark, tmp_path, load, step
):
    """Each key starts present or absent, with two operations before the failure and two after."""
    histories = list(product(["write", "skip"], *[["write", "delete", "skip"]] * 4))
    source = FakeSource(spark)

    def apply_operations(*phases):
        for phase, (key, operations) in product(phases, enumerate(histories)):
            exists = key in source.tables[CUSTOMERS]
            if operations[phase] == "write" and exists:
                source.update(CUSTOMERS, key, city=f"turn {phase}")
            elif operations[phase] == "write":
                source.insert(CUSTOMERS, customer(key, city=f"turn {phase}"))
            elif operations[phase] == "delete" and exists:
                source.delete(CUSTOMERS, key)

    apply_operations(0)
    warehouse = source.copied_to(tmp_path, CUSTOMERS)
    baseline_lsn = source.lsn
    apply_operations(1, 2)
    with pytest.raises(PlannedFailure):
        load(
            source.log(), warehouse, with_injected_failure(OPTIONS, CUSTOMERS, step)
        ).run()
    assert entry(warehouse).last_processed_lsn == baseline_lsn

    apply_operations(3, 4)
    load(source.log(), warehouse, OPTIONS).run()
    source.assert_copied(warehouse)
    assert (entry(warehouse).last_processed_lsn, entry(warehouse).open_lsn) == (
        source.lsn,
        None,
    )


def test_convergent_load_deletes_transient_row_copied_by_watermark_load(
    shop, warehouse
):
    shop.insert(CUSTOMERS, customer(4))
    WatermarkLoad(shop, warehouse, OPTIONS).run()
    shop.delete(CUSTOMERS, 4)
    ConvergentLoad(shop.log(), warehouse, OPTIONS).run()
    shop.assert_copied(warehouse)


def test_interrupted_catch_up_resumes_from_failed_day(shop, warehouse):
    day_end_lsns = []
    for key in (4, 5, 6):
        shop.clock += timedelta(days=1)
        shop.insert(CUSTOMERS, customer(key))
        day_end_lsns.append(shop.lsn)

    def fail_on_second_day(table, step):
        if step == "checkpoint" and entry(warehouse).open_lsn == day_end_lsns[1]:
            raise PlannedFailure

    failing_options = replace(OPTIONS, before_step=fail_on_second_day)
    with pytest.raises(PlannedFailure):
        CdcLoad(shop.log(), warehouse, failing_options).catch_up()
    assert list(CdcLoad(shop.log(), warehouse, OPTIONS).catch_up()) == day_end_lsns[1:]
    shop.assert_copied(warehouse)


def test_loads_changes_captured_from_snapshots(spark, shop, warehouse):
    shop.update(CUSTOMERS, 1, city="")
    shop.delete(CUSTOMERS, 2)
    shop.insert(CUSTOMERS, customer(4))
    log_table = warehouse.table("logs", "captured")
    previous_snapshot = FolderSource(spark, f"{warehouse.root}/target")

    assert (
        capture_snapshot_changes(
            previous_snapshot, shop, [CUSTOMERS], log_table, shop.lsn, shop.clock
        )
        == 4
    )
    assert log_table.read().select("seqval").distinct().count() == 3
    CdcLoad(log_table.read(), warehouse, OPTIONS).run()
    shop.assert_copied(warehouse)


def test_log_compaction_is_idempotent_and_output_is_loadable(shop, tmp_path):
    shop.update(CUSTOMERS, 1, city="Bexley")
    warehouse = shop.copied_to(tmp_path, CUSTOMERS)
    shop.update(CUSTOMERS, 1, city="Crewe")
    compacted_log = warehouse.table("logs", "compacted")

    assert compact_log(shop.log(), compacted_log, warehouse, OPTIONS) == {
        "rows_kept": 5,
        "rows_dropped": 2,
    }
    assert (
        compact_log(compacted_log.read(), compacted_log, warehouse, OPTIONS)[
            "rows_dropped"
        ]
        == 0
    )
    CdcLoad(compacted_log.read(), warehouse, OPTIONS).run()
    shop.assert_copied(warehouse)
