from datetime import datetime
from decimal import Decimal

import pytest

from rowferry.operators.sales_reports import (
    revenue_entries,
    revenue_summary,
    sales_view,
)
from rowferry.plans.cdc_load import CdcLoad
from rowferry.plans.cdc_variants import (
    MonthPartitionedLoad,
    SoftDeleteLoad,
    ValidatedLoad,
)
from rowferry.plans.derived_tables import RevenueSummaryLoad, SalesViewLoad
from rowferry.plans.drills import PlannedFailure, with_injected_failure
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SALES
from tests.helpers import (
    OPTIONS,
    FakeSource,
    collect_by_key,
    customer,
    line,
    order,
    make_product,
)


@pytest.fixture
def shop(spark):
    source = FakeSource(spark)
    source.insert(CUSTOMERS, customer(1), customer(2))
    source.insert(PRODUCTS, make_product(1), make_product(2))
    source.insert(
        ORDERS,
        *(
            order(n, customer_id=min(n, 2), order_date=datetime(2025, n, 5))
            for n in (1, 2, 3)
        ),
    )
    source.insert(
        ORDER_ITEMS,
        line(1),
        line(2, order_id=2),
        line(3, order_id=3, product_id=2),
        line(4),
    )
    return source


def test_invalid_changes_are_quarantined_once_with_reason(
    shop, tmp_path, small_and_large
):
    warehouse = shop.copied_to(tmp_path, CUSTOMERS, ORDERS)
    original_order = shop.tables[ORDERS][1]
    shop.insert(ORDERS, order(4, customer_id=3), order(5, customer_id=99))
    shop.insert(CUSTOMERS, customer(3))
    shop.update(ORDERS, 1, total_amount=Decimal(-1))

    with pytest.raises(PlannedFailure):
        ValidatedLoad(
            shop.log(), warehouse, with_injected_failure(OPTIONS, ORDERS, "checkpoint")
        ).run()
    load = ValidatedLoad(shop.log(), warehouse, OPTIONS)
    load.run()

    orders = collect_by_key(warehouse.target(ORDERS).read())
    assert sorted(orders) == [1, 2, 3, 4] and orders[1] == original_order
    quarantined_df = (
        load.quarantine(ORDERS).read().select("order_id", "outcome", "column_name")
    )
    assert sorted(map(tuple, quarantined_df.collect())) == [
        (1, "held_value", "total_amount"),
        (5, "held_parent", "customer_id"),
    ]


@pytest.mark.parametrize("step", ["merge", "quarantine"])
def test_quarantine_clears_when_parent_arrives_or_change_is_superseded(
    shop, tmp_path, step
):
    warehouse = shop.copied_to(tmp_path, CUSTOMERS, ORDERS)
    shop.insert(ORDERS, order(4, customer_id=3), order(5, total_amount=Decimal(-1)))
    ValidatedLoad(shop.log(), warehouse, OPTIONS).run()
    shop.insert(CUSTOMERS, customer(3))
    shop.delete(ORDERS, 5)

    with pytest.raises(PlannedFailure):
        ValidatedLoad(
            shop.log(), warehouse, with_injected_failure(OPTIONS, ORDERS, step)
        ).run()
    load = ValidatedLoad(shop.log(), warehouse, OPTIONS)
    load.run()

    shop.assert_copied(warehouse)
    assert load.quarantine(ORDERS).count() == 0


def test_soft_deleted_row_is_retained_and_can_be_reinserted(shop, tmp_path):
    warehouse = shop.copied_to(tmp_path, ORDERS)

    def load_and_get_delete_state():
        SoftDeleteLoad(shop.log(), warehouse, OPTIONS).run()
        row = collect_by_key(warehouse.target(ORDERS).read())[1]
        return row["is_deleted"], row["deleted_at"], row["last_lsn"]

    shop.delete(ORDERS, 1)
    assert load_and_get_delete_state() == (True, shop.clock, shop.lsn)
    shop.insert(ORDERS, order(1))
    assert load_and_get_delete_state() == (False, None, shop.lsn)


def test_rewrites_only_affected_month_partitions_after_failure(
    shop, tmp_path, small_and_large
):
    warehouse = shop.copied_to(tmp_path, ORDERS)
    date_columns = {ORDERS: "order_date"}
    MonthPartitionedLoad(shop.log(), warehouse, date_columns, OPTIONS).run()

    def get_files_by_month():
        return {
            file.split("order_month=")[1][:7]: file
            for file in warehouse.target(ORDERS).read().inputFiles()
        }

    files_before = get_files_by_month()
    shop.update(ORDERS, 1, order_date=datetime(2025, 2, 9))
    shop.insert(ORDERS, order(4, order_date=None))
    failing_options = with_injected_failure(OPTIONS, ORDERS, "checkpoint")
    with pytest.raises(PlannedFailure):
        MonthPartitionedLoad(shop.log(), warehouse, date_columns, failing_options).run()
    MonthPartitionedLoad(shop.log(), warehouse, date_columns, OPTIONS).run()

    shop.assert_copied(warehouse)
    files_after = get_files_by_month()
    assert sorted(files_after) == ["2025-02", "2025-03", "unknown"]
    assert (
        files_after["2025-03"] == files_before["2025-03"]
        and files_after["2025-02"] != files_before["2025-02"]
    )


@pytest.mark.parametrize("step", ["refresh", "merge", "checkpoint"])
def test_retried_batch_does_not_double_count_revenue(shop, tmp_path, step):
    warehouse = shop.copied_to(tmp_path, ORDERS)
    shop.update(ORDERS, 1, status="Paid", total_amount=Decimal("12.50"))
    shop.delete(ORDERS, 2)
    with pytest.raises(PlannedFailure):
        RevenueSummaryLoad(
            shop.log(), warehouse, with_injected_failure(OPTIONS, ORDERS, step)
        ).run()

    shop.update(ORDERS, 1, status=None, total_amount=None)
    load = RevenueSummaryLoad(shop.log(), warehouse, OPTIONS)
    assert "build" not in load.run()

    expected_df = revenue_summary(revenue_entries(shop.read(ORDERS)))
    assert sorted(load.table.read().collect()) == sorted(expected_df.collect())


def test_derived_table_is_rebuilt_after_another_job_changes_its_input(shop, tmp_path):
    warehouse = shop.copied_to(tmp_path, ORDERS)
    shop.delete(ORDERS, 1)
    RevenueSummaryLoad(shop.log(), warehouse, OPTIONS).run()
    shop.delete(ORDERS, 2)
    CdcLoad(shop.log(), warehouse, OPTIONS).run()

    load = RevenueSummaryLoad(shop.log(), warehouse, OPTIONS)
    assert "build" in load.run()
    assert [row.order_day.month for row in load.table.read().collect()] == [3]


def test_sales_view_refreshes_only_affected_order_items(
    shop, tmp_path, small_and_large
):
    warehouse = shop.copied_to(tmp_path, *SALES)
    initial_entries = warehouse.control.entries()
    shop.update(CUSTOMERS, 1, city="Bexley")
    shop.delete(PRODUCTS, 2)
    shop.delete(ORDER_ITEMS, 4)
    with pytest.raises(PlannedFailure):
        SalesViewLoad(
            shop.log(), warehouse, with_injected_failure(OPTIONS, ORDER_ITEMS, "merge")
        ).run()
    assert warehouse.control.entries() == initial_entries

    load = SalesViewLoad(shop.log(), warehouse, OPTIONS)
    metrics = load.run()["refresh"].figures

    expected_df = sales_view(
        *(shop.read(layout) for layout in (ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS))
    )
    assert collect_by_key(load.table.read()) == collect_by_key(expected_df)
    assert (metrics["rows_updated"], metrics["rows_deleted"]) == (2, 1)
