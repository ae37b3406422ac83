from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rowferry.operators.merge import UPSERT
from rowferry.plans import edits
from rowferry.plans.repair import (
    PRUNE,
    prune_orphans,
    recluster_targets,
    repair_target_tables,
    restore_targets,
)
from rowferry.plans.validation import reconcile
from rowferry.queries.data import SalesData
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SALES
from rowferry.sources import tables
from rowferry.sources.warehouse import Warehouse
from tests.helpers import (
    OPTIONS,
    FakeSource,
    collect_by_key,
    customer,
    make_df,
    line,
    order,
    make_product,
)

NOW = OPTIONS.now


@pytest.fixture
def shop(spark):
    source = FakeSource(spark)
    source.insert(
        CUSTOMERS, customer(1, state="Kent"), customer(2, state="Fife"), customer(3)
    )
    return source


@pytest.fixture
def warehouse(shop, tmp_path):
    return shop.copied_to(tmp_path, CUSTOMERS)


def test_update_uses_original_values_and_timestamps_only_updated_rows(shop, warehouse):
    table = warehouse.target(CUSTOMERS)
    assignments = {"city": F.col("state"), "state": F.col("city")}
    assert (
        edits.update_where(
            table, CUSTOMERS, F.expr("state != 'Fife'"), assignments, NOW
        )
        == 1
    )
    expected_row = customer(1, city="Kent", state="Ashford", modified_date=NOW)
    assert collect_by_key(table.read()) == {**shop.tables[CUSTOMERS], 1: expected_row}


def test_delete_keeps_rows_where_predicate_is_null(warehouse):
    table = warehouse.target(CUSTOMERS)
    assert [edits.delete_where(table, F.expr("state != 'Fife'")) for _ in range(2)] == [
        1,
        0,
    ]
    assert sorted(collect_by_key(table.read())) == [2, 3]


def test_insert_fills_defaults_and_records_rejection_reasons(spark, warehouse):
    table = warehouse.target(CUSTOMERS)
    quarantine = warehouse.quarantine("insert", CUSTOMERS)
    input_df = spark.sql(
        "SELECT * FROM VALUES "
        "(1, 'taken'), (4, 'new'), (4, 'new'), (5, 'a'), (5, 'b'), (NULL, 'c') "
        "AS t(customer_id, customer_name)"
    )
    assert edits.insert(table, CUSTOMERS, input_df, quarantine, NOW) == {
        "rows_quarantined": 4,
        "rows_inserted": 1,
    }
    assert collect_by_key(table.read())[4] == customer(
        4, customer_name="new", city=None, modified_date=NOW
    )
    reasons = {row.customer_id: row.reason for row in quarantine.read().collect()}
    assert reasons == {1: "key_exists", 5: "conflicting_rows", None: "null_key"}
    assert (
        edits.insert(table, CUSTOMERS, input_df, quarantine, NOW)["rows_inserted"] == 0
    )


def test_merge_quarantines_conflicting_rows_and_leaves_target_unchanged(
    spark, shop, warehouse
):
    table = warehouse.target(CUSTOMERS)
    quarantine = warehouse.quarantine("merge", CUSTOMERS)
    staged_df = make_df(
        spark, [customer(1, city="Bexley"), customer(1, city="Crewe")], CUSTOMERS.schema
    )
    edits.merge_staged(table, CUSTOMERS, staged_df, UPSERT, quarantine, NOW)
    shop.assert_copied(warehouse)
    assert sorted(row.city for row in quarantine.read().collect()) == [
        "Bexley",
        "Crewe",
    ]


def test_digest_prefilter_matches_full_reconciliation(spark, folders, small_and_large):
    data = SalesData(spark, folders["awkward"])
    warehouse = data.warehouse_of(data.target)
    expected = reconcile(data.source, warehouse, OPTIONS).collect()
    actual = reconcile(data.source, warehouse, OPTIONS, digests_first=True).collect()
    assert expected and sorted(actual) == sorted(expected)


def test_repair_fixes_drift_and_skips_pending_changes(shop, warehouse):
    initial_entries = warehouse.control.entries()
    source_rows = shop.tables[CUSTOMERS]
    original_row = source_rows[3]
    source_rows[1] = {**source_rows[1], "city": "changed without a trace"}
    source_rows[4] = {**source_rows.pop(2), "customer_id": 4}
    shop.update(CUSTOMERS, 3, city="still in the log")

    run_metrics = [
        repair_target_tables(shop, shop.log(), warehouse, OPTIONS)["Customers"].figures
        for _ in range(2)
    ]

    assert [metrics["rows_written"] for metrics in run_metrics] == [3, 0]
    assert collect_by_key(warehouse.target(CUSTOMERS).read()) == {
        **source_rows,
        3: original_row,
    }
    expected_entries = {
        name: replace(entry, may_be_ahead=True)
        for name, entry in initial_entries.items()
    }
    assert warehouse.control.entries() == expected_entries


def test_point_in_time_restore_reverts_later_changes(spark, shop, tmp_path):
    original_rows = dict(shop.tables[CUSTOMERS])
    restore_point = shop.clock + timedelta(seconds=1)
    shop.update(CUSTOMERS, 1, city="Bexley")
    shop.update(CUSTOMERS, 1, city="Crewe")
    shop.delete(CUSTOMERS, 2)
    shop.insert(CUSTOMERS, customer(4))
    warehouse = shop.copied_to(tmp_path / "now", CUSTOMERS)
    restored_warehouse = Warehouse(spark, str(tmp_path / "then"), [CUSTOMERS])

    restore_targets(shop.log(), warehouse, restore_point, restored_warehouse, OPTIONS)

    assert collect_by_key(restored_warehouse.target(CUSTOMERS).read()) == original_rows
    shop.assert_copied(warehouse)


def test_prune_orphans_cascades_and_quarantines_removed_rows(shop, tmp_path):
    shop.insert(PRODUCTS, make_product(1))
    shop.insert(ORDERS, order(1), order(2, customer_id=99))
    shop.insert(
        ORDER_ITEMS, line(1), line(2, order_id=2), line(3, order_id=99, product_id=99)
    )
    warehouse = shop.copied_to(tmp_path, *SALES)

    removed_rows = prune_orphans(warehouse, OPTIONS).collect()

    assert sorted(map(tuple, removed_rows)) == [
        ("OrderItems", 2, 2, "order_id"),
        ("OrderItems", 3, 1, "order_id"),
        ("Orders", 2, 1, "customer_id"),
    ]
    for layout in (ORDERS, ORDER_ITEMS):
        assert list(collect_by_key(warehouse.target(layout).read())) == [1]
    assert (
        collect_by_key(warehouse.quarantine(PRUNE, ORDERS).read())[2]["customer_id"]
        == 99
    )


def test_recluster_writes_contiguous_key_range_per_file(spark, warehouse, monkeypatch):
    target = warehouse.target(CUSTOMERS)
    target.replace(
        make_df(spark, map(customer, range(400)), CUSTOMERS.schema).repartition(8)
    )

    monkeypatch.setattr(tables, "range_rows", lambda table_rows: 50)
    recluster_targets(warehouse, OPTIONS)

    files_df = (
        target.read().groupBy("_metadata.file_path").agg(F.collect_list("customer_id"))
    )
    keys_by_file = sorted(keys for _, keys in files_df.collect())
    assert len(keys_by_file) == 8
    assert [key for keys in keys_by_file for key in keys] == list(range(400))
