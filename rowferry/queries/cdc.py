"""Queries for the strict CDC load, its failure recovery and its individual steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.lsn import lsn_to_hex
from rowferry.functions.times import timestamp_literal
from rowferry.operators import changes
from rowferry.operators.changes import FLAG_COLUMN, LOG_ORDER
from rowferry.operators.stacking import stack_tables
from rowferry.plans.cdc_load import CdcLoad
from rowferry.plans.drills import simulate_cdc_recovery
from rowferry.queries.data import OPTIONS, SalesData, union_targets
from rowferry.queries.shared_sql import (
    ORDER_ITEM_COLUMNS,
    MAX_LSN_SUBQUERY,
    ORDER_COLUMNS,
    UNION_COLUMNS,
    WITH_TABLES,
    net_changes_sql,
    strict_merge_sql,
)
from rowferry.sales import ORDER_ITEMS, ORDERS, SALES
from rowferry.sources.frames import create_small_df


def cdc_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the targets after a strict merge of the net changes since each table's checkpoint."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    CdcLoad(data.log, warehouse, OPTIONS).run()
    return union_targets(warehouse)


CDC_LOAD_SQL = f"{WITH_TABLES} {strict_merge_sql('target', 'net_pending')}"


def cdc_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Orders after a failed load of changes before 26 March and a rerun on the full log."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse([ORDERS])
    partial_log_df = data.log.where(
        F.col("commit_time") < timestamp_literal(datetime(2025, 3, 26))
    )
    simulate_cdc_recovery(
        data.log, warehouse, ORDERS, changes.max_lsn(partial_log_df), OPTIONS
    )
    return warehouse.target(ORDERS).read()


CDC_LOAD_RESTART_SQL = f"""{WITH_TABLES},
first_end AS (
    SELECT coalesce(max('0x' || hex(start_lsn)), '') FROM change_log
    WHERE commit_time < '2025-03-26'
),
first_batch AS ({net_changes_sql("(FROM pending WHERE start_lsn <= (FROM first_end))")}),
second_batch AS ({net_changes_sql("(FROM pending WHERE start_lsn > (FROM first_end))")}),
halfway AS ({strict_merge_sql("target", "first_batch")})
SELECT {ORDER_COLUMNS} FROM ({strict_merge_sql("halfway", "second_batch")})
WHERE table_name = 'Orders'
"""


def replay_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return OrderItems after merging its LSN window without checkpointing, then replaying it."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse([ORDER_ITEMS])
    simulate_cdc_recovery(
        data.log, warehouse, ORDER_ITEMS, changes.max_lsn(data.log), OPTIONS
    )
    return warehouse.target(ORDER_ITEMS).read()


REPLAY_LOAD_SQL = (
    f"SELECT {ORDER_ITEM_COLUMNS} FROM ({CDC_LOAD_SQL}) WHERE table_name = 'OrderItems'"
)


def cdc_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the Orders backlog in daily CDC runs and return the metrics of each run."""
    data = SalesData(spark, sf_dir)
    runs = CdcLoad(data.log, data.warehouse([ORDERS]), OPTIONS).catch_up()
    metric_names = (
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
        "rows_ignored",
        "target_rows",
    )
    return create_small_df(
        spark,
        [
            (
                round_no,
                end_lsn,
                *(reports[ORDERS.name].figures[name] for name in metric_names),
            )
            for round_no, (end_lsn, reports) in enumerate(runs.items(), start=1)
        ],
        "round_no int, to_lsn string, inserted bigint, updated bigint, deleted bigint, "
        "ignored bigint, target_rows bigint",
    )


CDC_CATCH_UP_SQL = f"""{WITH_TABLES},
day_ends AS (
    SELECT DISTINCT '0x' || hex(max(start_lsn)) AS to_lsn FROM change_log GROUP BY commit_time::date
),
runs AS (
    SELECT to_lsn, row_number() OVER (ORDER BY to_lsn)::int AS round_no FROM day_ends
    WHERE to_lsn > (SELECT last_processed_lsn FROM etl_control WHERE table_name = 'Orders')
),
assigned AS (FROM pending ASOF JOIN runs ON start_lsn <= to_lsn WHERE table_name = 'Orders'),
batches AS (
    SELECT round_no, cdc_operation AS flag,
        coalesce(
            last_value(if(flag = 'U', NULL, flag = 'I') IGNORE NULLS) OVER earlier,
            row_key IN (SELECT order_id FROM tgt_orders)) AS held
    FROM ({net_changes_sql("assigned", "round_no, row_key")})
    WINDOW earlier AS (
        PARTITION BY row_key ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
counts AS (
    SELECT round_no, to_lsn, count(flag) AS staged,
        count(*) FILTER (flag = 'I' AND NOT held) AS inserted,
        count(*) FILTER (flag = 'U' AND held) AS updated,
        count(*) FILTER (flag = 'D' AND held) AS deleted
    FROM runs LEFT JOIN batches USING (round_no) GROUP BY ALL
)
SELECT round_no, to_lsn, inserted, updated, deleted,
    staged - inserted - updated - deleted AS ignored,
    ((SELECT count(*) FROM tgt_orders) + sum(inserted - deleted) OVER (ORDER BY round_no))::bigint
        AS target_rows
FROM counts
"""


def net_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging tables, with pending changes reduced to one flagged net change per key."""
    data = SalesData(spark, sf_dir)
    warehouse = data.control_only_warehouse()
    load = CdcLoad(data.log, warehouse, OPTIONS)
    load.run(stage_only=True)
    return stack_tables(SALES, lambda layout: load.staging(layout).read())


NET_CHANGES_SQL = (
    f"{WITH_TABLES} SELECT {UNION_COLUMNS}, cdc_operation FROM net_pending"
)


def max_lsn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current maximum LSN, which a CDC load would use as its upper bound."""
    return changes.get_max_lsn(SalesData(spark, sf_dir).log)


MAX_LSN_SQL = f"SELECT {MAX_LSN_SUBQUERY} AS max_lsn"


def lsn_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw log rows for Orders since its checkpoint, including rows with null keys."""
    orders_df = (
        SalesData(spark, sf_dir)
        .pending(ORDERS)
        .where(F.col("table_name") == ORDERS.name)
    )
    projected_df = orders_df.select(*LOG_ORDER, *changes.LOG_TIMES, *ORDERS.columns)
    return projected_df.withColumn("start_lsn", lsn_to_hex("start_lsn"))


LSN_WINDOW_SQL = f"""
SELECT '0x' || hex(start_lsn) AS start_lsn, seqval, op_code, commit_time, captured_at,
    {ORDER_COLUMNS}
FROM change_log JOIN etl_control USING (table_name)
WHERE table_name = 'Orders' AND '0x' || hex(start_lsn) > last_processed_lsn
"""


def decode_cdc_operation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each log row's operation code to an I, U or D flag, or to null for any other code."""
    log_df = SalesData(spark, sf_dir).log
    flagged_df = log_df.select(
        *LOG_ORDER, "table_name", changes.operation_flag().alias(FLAG_COLUMN)
    )
    return flagged_df.withColumn("start_lsn", lsn_to_hex("start_lsn"))


DECODE_CDC_OPERATION_SQL = """
SELECT '0x' || hex(start_lsn) AS start_lsn, seqval, op_code, table_name,
    CASE op_code WHEN 1 THEN 'D' WHEN 2 THEN 'I' WHEN 4 THEN 'U' END AS cdc_operation
FROM change_log
"""


def project_column_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log's row images for Orders, projected to the columns in its control row."""
    data = SalesData(spark, sf_dir)
    columns = changes.parse_column_list(ORDERS, data.control[ORDERS.name].column_list)
    return data.log.where(F.col("table_name") == ORDERS.name).select(columns)


PROJECT_COLUMN_LIST_SQL = (
    f"SELECT {ORDER_COLUMNS} FROM change_log WHERE table_name = 'Orders'"
)
