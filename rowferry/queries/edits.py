"""Single-table merge, lookup, insert, update and delete queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.changes import FLAG_COLUMN
from rowferry.operators.merge import STRICT, UPSERT, MergeRule, preview_merge
from rowferry.operators.rows import lookup
from rowferry.plans import edits
from rowferry.queries.data import RUN_TIME, SalesData
from rowferry.queries.shared_sql import NOW, ORDER_COLUMNS
from rowferry.sales import CUSTOMERS, ORDERS

_UNIQUE_KEY_FILTER = "QUALIFY count(*) OVER (PARTITION BY order_id) = 1"
_STAGED_CHANGES_SQL = (
    "SELECT DISTINCT * FROM stg_orders WHERE cdc_operation IN ('I', 'U', 'D')"
)


def _merge_staged_orders(data: SalesData, rule: MergeRule) -> DataFrame:
    warehouse = data.warehouse_of(data.target, [ORDERS])
    target = warehouse.target(ORDERS)
    quarantine = warehouse.quarantine("merge", ORDERS)
    edits.merge_staged(target, ORDERS, data.staged_orders, rule, quarantine, RUN_TIME)
    return target.read()


def merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Orders after upserting the staged rows, skipping conflicting keys."""
    return _merge_staged_orders(SalesData(spark, sf_dir), UPSERT)


MERGE_UPSERT_SQL = f"""
WITH batch AS (FROM (SELECT DISTINCT {ORDER_COLUMNS} FROM stg_orders) {_UNIQUE_KEY_FILTER})
FROM tgt_orders ANTI JOIN batch USING (order_id) UNION ALL FROM batch
"""


def merge_cdc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Orders after a strict merge of the staged CDC rows, skipping conflicting keys."""
    return _merge_staged_orders(SalesData(spark, sf_dir), STRICT)


MERGE_CDC_SQL = f"""
WITH batch AS (FROM ({_STAGED_CHANGES_SQL}) {_UNIQUE_KEY_FILTER})
FROM tgt_orders ANTI JOIN (FROM batch WHERE cdc_operation != 'I') USING (order_id)
UNION ALL
SELECT {ORDER_COLUMNS} FROM batch
WHERE cdc_operation = if(order_id IN (SELECT order_id FROM tgt_orders), 'U', 'I')
"""


def merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the action each merge rule would take for each staged order (dry run)."""
    data = SalesData(spark, sf_dir)
    return preview_merge(data.target.read(ORDERS), data.staged_orders, ORDERS.key)


MERGE_PREVIEW_SQL = f"""
WITH keys AS (
    SELECT order_id, count(*) AS staged_rows, count(DISTINCT ({ORDER_COLUMNS})) AS versions,
        order_id IN (SELECT order_id FROM tgt_orders) AS held
    FROM stg_orders GROUP BY order_id
),
flags AS (
    SELECT order_id, string_agg(cdc_operation, '') AS flag FROM ({_STAGED_CHANGES_SQL}) GROUP BY order_id
)
SELECT order_id, staged_rows, held AS matched,
    CASE WHEN versions > 1 THEN 'conflict' WHEN held THEN 'update'
        ELSE 'insert' END AS upsert_action,
    CASE WHEN length(flag) > 1 THEN 'conflict' WHEN held AND flag = 'D' THEN 'delete'
        WHEN held AND flag = 'U' THEN 'update' WHEN NOT held AND flag = 'I' THEN 'insert'
        ELSE 'ignore' END AS strict_action,
    CASE WHEN flag IN ('I', 'U') THEN if(held, 'update', 'insert') ELSE strict_action END
        AS convergent_action
FROM keys LEFT JOIN flags USING (order_id)
"""


def key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up ``city`` and ``modified_date`` for each customer referenced by the staged orders."""
    data = SalesData(spark, sf_dir)
    return lookup(
        data.source.read(CUSTOMERS),
        CUSTOMERS,
        data.staged_orders,
        ["city", "modified_date"],
    )


KEY_LOOKUP_SQL = """
SELECT customer_id, city, modified_date FROM src_customers SEMI JOIN stg_orders USING (customer_id)
"""


def update_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source orders after marking cancelled and returned ones as closed or refunded."""
    data = SalesData(spark, sf_dir)
    table = data.warehouse_of(data.source, [ORDERS]).target(ORDERS)
    assignments = {
        "status": F.expr("if(total_amount > 0, 'Refunded', 'Closed')"),
        "total_amount": F.expr("if(status = 'Cancelled', 0, total_amount)"),
    }
    edits.update_where(
        table,
        ORDERS,
        F.expr("status IN ('Cancelled', 'Returned')"),
        assignments,
        RUN_TIME,
    )
    return table.read()


UPDATE_WHERE_SQL = f"""
FROM src_orders WHERE status NOT IN ('Cancelled', 'Returned')
UNION ALL
SELECT order_id, customer_id, order_date, if(total_amount > 0, 'Refunded', 'Closed'),
    if(status = 'Cancelled', 0, total_amount), {NOW}
FROM src_orders WHERE status IN ('Cancelled', 'Returned')
"""


def touch_modified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source orders after a no-op update and an explicit ``modified_date`` update.

    The first refreshes the timestamp of every staged order. The second backdates the orders
    flagged for deletion.
    """
    data = SalesData(spark, sf_dir)
    table = data.warehouse_of(data.source, [ORDERS]).target(ORDERS)
    staged_df = data.staged_orders
    edits.update_by_keys(
        table, ORDERS, staged_df, {"status": F.col("status")}, RUN_TIME
    )
    deletes_df = staged_df.where(f"{FLAG_COLUMN} = 'D'")
    next_day = RUN_TIME + timedelta(days=1)
    edits.update_by_keys(
        table, ORDERS, deletes_df, {"modified_date": F.col("order_date")}, next_day
    )
    return table.read()


TOUCH_MODIFIED_SQL = f"""
SELECT * REPLACE (CASE
    WHEN order_id IN (SELECT order_id FROM stg_orders WHERE cdc_operation = 'D') THEN order_date
    WHEN order_id IN (SELECT order_id FROM stg_orders) THEN {NOW}
    ELSE modified_date END AS modified_date)
FROM src_orders
"""


def insert_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Orders after adding staged inserts with a default timestamp, skipping key conflicts."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse_of(data.target, [ORDERS])
    table = warehouse.target(ORDERS)
    quarantine = warehouse.quarantine("insert", ORDERS)
    inserts_df = data.staged_orders.where(f"{FLAG_COLUMN} = 'I'").drop(
        FLAG_COLUMN, ORDERS.stamp
    )
    edits.insert(table, ORDERS, inserts_df, quarantine, RUN_TIME)
    return table.read()


INSERT_ROWS_SQL = f"""
WITH offered AS (
    SELECT DISTINCT order_id, customer_id, order_date, status, total_amount
    FROM stg_orders WHERE cdc_operation = 'I'
)
FROM tgt_orders
UNION ALL
SELECT *, {NOW} FROM (FROM offered {_UNIQUE_KEY_FILTER}) ANTI JOIN tgt_orders USING (order_id)
"""


def delete_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source customers after deleting those with an ``@lapsed.example`` email."""
    data = SalesData(spark, sf_dir)
    table = data.warehouse_of(data.source, [CUSTOMERS]).target(CUSTOMERS)
    edits.delete_where(table, F.col("email").endswith("@lapsed.example"))
    return table.read()


DELETE_WHERE_SQL = """
FROM src_customers WHERE email IS NULL OR NOT ends_with(email, '@lapsed.example')
"""
