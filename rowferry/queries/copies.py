"""Full-table copies and their baseline checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.profile import split_key_ranges
from rowferry.plans import full_load as jobs
from rowferry.plans.steps import copy_rows
from rowferry.queries.data import OPTIONS, RUN_TIME, SalesData, union_targets
from rowferry.queries.shared_sql import (
    ORDER_ITEM_COLUMNS,
    MAX_LSN_SUBQUERY,
    NOW,
    WITH_TABLES,
)
from rowferry.sales import ORDER_ITEMS, ORDERS, SALES


def full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four targets after overwriting each with a copy of its source table."""
    data = SalesData(spark, sf_dir)
    warehouse = data.empty_warehouse()
    jobs.full_load(data.source, warehouse, OPTIONS)
    return union_targets(warehouse)


FULL_LOAD_SQL = f"{WITH_TABLES} FROM source"


def baseline_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a new control table with each table's current watermark and the log's maximum LSN."""
    data = SalesData(spark, sf_dir)
    warehouse = data.empty_warehouse()
    warehouse.control.replace(
        jobs.capture_baseline(data.source, data.log, warehouse, RUN_TIME)
    )
    return warehouse.control.read()


BASELINE_CHECKPOINTS_SQL = " UNION ALL ".join(f"""
    SELECT '{layout.name}' AS table_name, max(modified_date) AS last_watermark,
        {MAX_LSN_SUBQUERY} AS last_processed_lsn, 'CDC_BASELINE' AS last_run_status,
        {NOW} AS last_run_time, '{", ".join(layout.columns)}' AS column_list
    FROM src_{layout.folder}""" for layout in SALES)


_ORDERS_PER_CUSTOMER = """
SELECT customer_id, count(*) AS orders, max(modified_date) AS last_change
FROM {orders} GROUP BY customer_id
"""


def source_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ad hoc source query (orders per customer) and return the stored extract."""
    data = SalesData(spark, sf_dir)
    extract = data.empty_warehouse().table("extracts", "orders_per_customer")
    copy_rows(data.source.query(_ORDERS_PER_CUSTOMER, ORDERS), extract)
    return extract.read()


SOURCE_EXTRACT_SQL = _ORDERS_PER_CUSTOMER.format(orders="src_orders")


def table_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append source OrderItems by column name to a schema-qualified sink and return its rows."""
    data = SalesData(spark, sf_dir)
    sink = (
        data.empty_warehouse()
        .table("copies", ORDER_ITEMS.folder)
        .create(ORDER_ITEMS.schema)
    )
    sink.append(data.source.read(ORDER_ITEMS))
    return sink.read()


TABLE_COPY_SQL = f"SELECT {ORDER_ITEM_COLUMNS} FROM src_order_items"


def stage_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite staging with a batch and its CDC flags, verify row counts and return the rows."""
    data = SalesData(spark, sf_dir)
    staging = data.empty_warehouse().staging("manual", ORDERS)
    copy_rows(data.staged_orders, staging)
    return staging.read()


STAGE_BATCH_SQL = "FROM stg_orders"


def extract_key_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each source table into 16 roughly equal key ranges for balanced parallel copies."""
    data = SalesData(spark, sf_dir)
    return data.by_table(
        lambda layout: split_key_ranges(data.source.read(layout), layout, 16)
    )
