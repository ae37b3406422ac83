"""Check reports on a small synthetic dataset against manually calculated results."""

from copy import deepcopy
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.operators.changes import FLAG_COLUMN, INSERT
from rowferry.queries.catalog import all_queries
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SALES
from rowferry.sources.control import CONTROL_SCHEMA
from rowferry.sources.readers import log_schema
from tests.helpers import START, FakeSource, customer, line, order, make_product

# LSN and commit time of each transaction. The last five commit a day after the others.
LSN = {n: f"0x{2**79 + n:020X}" for n in range(1, 10)}
TIME = {n: START + timedelta(days=n > 4, minutes=n) for n in range(1, 10)}

# Records 5 to 8 are intentionally malformed.
RECORDS = ["header", "1,a\uffffb,,,,", '2,"x,""y""",,,,', "002,c,,,,"]
RECORDS += ["x,d,,,,", "3,e", "", '4,"",,,,']


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> str:
    shop = FakeSource(spark)
    shop.insert(CUSTOMERS, customer(1), customer(2))
    shop.insert(PRODUCTS, make_product(1))
    shop.insert(ORDERS, order(1), order(2, customer_id=2))
    shop.insert(ORDER_ITEMS, line(1))
    target_tables = deepcopy(list(shop.tables.values()))
    shop.clock += timedelta(days=1)
    shop.update(PRODUCTS, 1, price=Decimal(7))
    shop.insert(ORDER_ITEMS, line(2, quantity=0, unit_price=Decimal(6)))
    shop.update(CUSTOMERS, 1, city="ASHFORD ", modified_date=TIME[1])
    shop.log_rows += shop.log_rows[-2:]
    shop.delete(CUSTOMERS, 2)
    shop.update(ORDERS, 1, status="Paid")

    # Replace a before-image with a null-key row, add an unlogged customer, corrupt a target order.
    shop.log_rows[-2] = {
        **shop.log_rows[-1],
        "seqval": 1,
        "op_code": INSERT,
        "order_id": None,
    }
    shop.tables[CUSTOMERS][3] = customer(3, modified_date=datetime(2025, 4, 1))
    target_tables[SALES.index(ORDERS)][2]["total_amount"] = Decimal(-1)

    staged = [(1, "I", 10), (2, "U", 10), (2, None, 11), (3, "U", 10), (3, "U", 10)]
    control = {"last_watermark": TIME[4], "last_processed_lsn": LSN[4]}
    tables = {
        "change_log": (shop.log_rows, log_schema(SALES)),
        "stg_orders": (
            [
                order(key, total_amount=Decimal(amount), cdc_operation=op)
                for key, op, amount in staged
            ],
            ORDERS.schema.add(FLAG_COLUMN, "string"),
        ),
        "etl_control": (
            [
                {**control, "table_name": t.name, "column_list": ", ".join(t.columns)}
                for t in SALES
            ],
            StructType.fromDDL(CONTROL_SCHEMA),
        ),
        "csv_records": (
            [
                {
                    "file_name": "a.csv",
                    "record_no": n,
                    "feed": "Customers",
                    "record_text": text,
                }
                for n, text in enumerate(RECORDS, 1)
            ],
            StructType.fromDDL(
                "file_name string, record_no long, feed string, record_text string"
            ),
        ),
    }
    for layout, rows in zip(SALES, target_tables, strict=True):
        tables[f"src_{layout.folder}"] = (
            list(shop.tables[layout].values()),
            layout.schema,
        )
        tables[f"tgt_{layout.folder}"] = (list(rows.values()), layout.schema)
    data_dir = tmp_path_factory.mktemp("story")
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


# Maps each query name to its selection (columns and optional filter) and the expected rows.
EXPECTED = {
    "log_sequence_audit": ("*", [(LSN[9], 0, 4, "lone_after", "Orders", 1)]),
    "version_history": (
        "row_key, version_no, city, from_lsn, to_lsn, is_current WHERE table_name = 'Customers'",
        [
            (1, 1, "Ashford", LSN[1], LSN[7], False),
            (1, 2, "ASHFORD ", LSN[7], None, True),
            (2, 1, "Ashford", LSN[1], LSN[8], False),
        ],
    ),
    "column_change_audit": (
        "start_lsn, column_name, old_value, new_value",
        [(LSN[5], "price", "5.00", "7.00"), (LSN[7], "city", "Ashford", "ASHFORD ")],
    ),
    "transaction_summary": (
        "* WHERE table_names IN ('Customers', 'Orders')",
        [
            (LSN[1], TIME[1], "Customers", 2, 0, 0, 2),
            (LSN[3], TIME[3], "Orders", 2, 0, 0, 2),
            (LSN[7], TIME[7], "Customers", 0, 1, 0, 1),
            (LSN[8], TIME[8], "Customers", 0, 0, 1, 1),
            (LSN[9], TIME[9], "Orders", 0, 1, 0, 1),
        ],
    ),
    "hot_rows": (
        "* WHERE table_name = 'Customers'",
        [("Customers", 1, 1, 2, 2, 0.5), ("Customers", 2, 2, 2, 2, 0.5)],
    ),
    "price_at_order_time": (
        "order_item_id, list_price, price_lsn, price_gap",
        [(1, 5, LSN[2], 0), (2, 7, LSN[5], -1)],
    ),
    "drift_causes": (
        "* WHERE table_name IN ('Customers', 'Orders')",
        [
            ("Customers", 1, "different", "pending_change", 1),
            ("Customers", 2, "extra", "pending_change", 1),
            ("Customers", 3, "missing", "newer_than_log", 0),
            ("Orders", 1, "different", "pending_change", 1),
            ("Orders", 2, "different", "unexplained", 0),
        ],
    ),
    "delete_impact": ("*", [("Customers", 2, 1, 1)]),
    "watermark_blind_spots": (
        "row_key, reason, commit_time, modified_date",
        [(1, "stale_stamp", TIME[7], TIME[1]), (2, "deleted", TIME[8], TIME[1])],
    ),
    "reconcile_columns": (
        "* WHERE compared != equal_rows AND column_name != 'modified_date'",
        [
            ("Customers", "city", 1, 0, 0, 0, 1, 0),
            ("Products", "price", 1, 0, 0, 0, 0, 1),
            ("Orders", "status", 2, 1, 0, 0, 0, 1),
            ("Orders", "total_amount", 2, 1, 0, 0, 0, 1),
        ],
    ),
    "control_totals": (
        "*",
        [
            ("detail", "2025-03", "Paid", 1, 0, 10, 0, 10),
            ("detail", "2025-03", "Placed", 1, 2, 10, 9, 1),
            ("month", "2025-03", None, 2, 2, 20, 9, 11),
            ("total", None, None, 2, 2, 20, 9, 11),
        ],
    ),
    "column_profile": (
        "column_name, row_count, null_count, empty_count, max_length, min_number, max_number "
        "WHERE side = 'source' AND column_name IN ('city', 'email', 'quantity')",
        [
            ("city", 2, 0, 0, 8, None, None),
            ("email", 2, 2, 0, None, None, None),
            ("quantity", 2, 0, None, None, 0, 2),
        ],
    ),
    "order_total_check": ("*", [(2, "no_lines", 0, -1, 0, -1)]),
    "merge_preview": (
        "*",
        [
            (1, 1, True, "update", "ignore", "update"),
            (2, 2, True, "conflict", "update", "update"),
            (3, 2, False, "insert", "ignore", "insert"),
        ],
    ),
    "change_history": (
        "position, start_lsn, op_code, customer_id",
        [(1, LSN[8], 1, 2), (2, LSN[7], 4, 1), (3, LSN[7], 3, 1)]
        + [(4, LSN[1], 2, 2), (5, LSN[1], 2, 1)],
    ),
    "capture_status": (
        "* WHERE table_name IN ('Customers', 'Orders')",
        [
            ("Customers", LSN[1], LSN[8], LSN[9], LSN[4], True, 3, TIME[7]),
            ("Orders", LSN[3], LSN[9], LSN[9], LSN[4], True, 2, TIME[9]),
        ],
    ),
    "check_constraints": (
        "side, table_name, row_key, column_name WHERE rule = 'check'",
        [
            ("source", "OrderItems", 2, "quantity"),
            ("target", "Orders", 2, "total_amount"),
        ],
    ),
    "watermark_report": (
        "source_watermark, stored_watermark, waiting_rows WHERE table_name = 'OrderItems'",
        [("2025-03-02 00:06:00.000", "2025-03-01 00:04:00.000", 1)],
    ),
    "log_retention": (
        "commit_date, log_rows, unread_rows, can_expire WHERE table_name = 'Customers'",
        [(date(2025, 3, 1), 2, 0, True), (date(2025, 3, 2), 5, 5, False)],
    ),
    "lsn_window": ("seqval, op_code, order_id", [(0, 4, 1), (1, 2, None)]),
    "csv_rejects": (
        "record_no, reason, column_name",
        [
            (5, "bad_value", "customer_id"),
            (6, "field_count", None),
            (7, "empty_record", None),
            (8, "missing_value", "customer_name"),
        ],
    ),
    "csv_bulk_load": ("row_key, customer_name", [(1, "a\uffffb")]),
    "check_primary_key": (
        "*",
        [
            ("Customers", 2, 2, "duplicate"),
            ("Customers", None, 2, "null_key"),
            ("stg_orders", 2, 2, "duplicate"),
            ("stg_orders", 3, 2, "duplicate"),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, story, name):
    selection, expected = EXPECTED[name]
    columns, _, condition = selection.partition(" WHERE ")
    result_df = all_queries()[name](spark, story).where(condition or "true")
    actual = [tuple(row) for row in result_df.select(columns.split(", ")).collect()]
    assert (set(actual), len(actual)) == (set(expected), len(expected))
