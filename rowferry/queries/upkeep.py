"""Maintenance queries for the target tables: sync cycles, run history, repair and restore."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.layouts import Layout
from rowferry.operators import constraints
from rowferry.operators.changes import FLAG_COLUMN, final_changes
from rowferry.operators.stacking import stack_tables
from rowferry.plans.cdc_load import CdcLoad
from rowferry.plans.drills import with_injected_failure, stop_before_checkpoint
from rowferry.plans.lifecycle import synchronize
from rowferry.plans.repair import (
    REPAIR,
    prune_orphans,
    repair_target_tables,
    restore_targets,
)
from rowferry.plans.run import read_run_log
from rowferry.plans.watermark_load import WatermarkLoad
from rowferry.queries.data import OPTIONS, SalesData, union_targets
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    UNION_COLUMNS,
    WITH_TABLES,
    key_diff_sql,
    strict_merge_sql,
)
from rowferry.sales import CUSTOMERS, ORDERS, PRODUCTS, SALES


def sync_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a watermark load, then a CDC load, and return keys that still differ from the source."""
    data = SalesData(spark, sf_dir)
    diff_df = synchronize(
        data.source, data.log, data.warehouse(), OPTIONS, load=CdcLoad
    )
    return diff_df.drop("differing_columns")


SYNC_CYCLE_SQL = f"""{WITH_TABLES},
synchronized AS ({strict_merge_sql("upserted", "net_pending")})
{key_diff_sql("synchronized")}
"""


def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate load failures and return the run log, with one row per run and per step attempt.

    A watermark load retries one staging step. A CDC load then fails before a checkpoint, and its
    rerun skips the finished tables and completes the others.
    """
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    options = replace(OPTIONS, retry_wait=0)
    WatermarkLoad(
        data.source, warehouse, with_injected_failure(options, PRODUCTS, "stage")
    ).run()
    stop_before_checkpoint(
        lambda run_options: CdcLoad(data.log, warehouse, run_options).run(),
        warehouse,
        PRODUCTS,
        options,
    )
    CdcLoad(data.log, warehouse, options).run()
    metric_names = (
        "rows_read",
        "rows_written",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
    )
    metric_columns = {name: F.col("figures")[name] for name in metric_names}
    return read_run_log(warehouse).withColumns(metric_columns).drop("figures")


def repair_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair drift on keys with no pending change and return each target row with its action."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    repair_target_tables(data.source, data.log, warehouse, OPTIONS)

    def read_with_repair_action(layout: Layout) -> DataFrame:
        flags_df = (
            warehouse.staging(REPAIR, layout).read().select(layout.key, FLAG_COLUMN)
        )
        repair_expr = (
            f"decode({FLAG_COLUMN}, 'I', 'inserted', 'U', 'updated', 'none') AS repair"
        )
        repaired_df = warehouse.target(layout).read()
        return repaired_df.join(flags_df, layout.key, "left").selectExpr(
            *layout.columns, repair_expr
        )

    return stack_tables(SALES, read_with_repair_action)


REPAIR_TARGET_SQL = f"""{WITH_TABLES}
SELECT *, 'none' AS repair FROM target SEMI JOIN pending USING ({KEY_COLUMNS})
UNION ALL
SELECT {UNION_COLUMNS},
    CASE difference WHEN 'missing' THEN 'inserted' WHEN 'different' THEN 'updated' ELSE 'none' END
FROM source ANTI JOIN pending USING ({KEY_COLUMNS}) LEFT JOIN ({key_diff_sql("target")}) USING ({KEY_COLUMNS})
"""


def point_in_time_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the targets to the start of 15 March 2025 using the change log's before images."""
    data = SalesData(spark, sf_dir)
    restored_warehouse = data.empty_warehouse()
    restore_targets(
        data.log,
        data.warehouse_of(data.target),
        datetime(2025, 3, 15),
        restored_warehouse,
        OPTIONS,
    )
    return union_targets(restored_warehouse)


POINT_IN_TIME_RESTORE_SQL = f"""{WITH_TABLES},
first_since AS (
    FROM keyed WHERE op_code IN (1, 2, 3) AND commit_time >= '2025-03-15'
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY start_lsn, seqval, op_code) = 1
)
FROM target ANTI JOIN first_since USING ({KEY_COLUMNS})
UNION ALL
SELECT {UNION_COLUMNS} FROM first_since WHERE op_code != 2
"""


def orphan_prune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target rows that must be deleted to restore referential integrity."""
    data = SalesData(spark, sf_dir)
    return prune_orphans(data.warehouse_of(data.target), OPTIONS)


ORPHAN_PRUNE_SQL = """
WITH stray_orders AS (SELECT order_id FROM tgt_orders ANTI JOIN tgt_customers USING (customer_id)),
lines AS (
    SELECT order_item_id, order_id NOT IN (SELECT order_id FROM tgt_orders) AS no_order,
        product_id NOT IN (SELECT product_id FROM tgt_products) AS no_product,
        order_id IN (FROM stray_orders) AS order_goes
    FROM tgt_order_items
)
SELECT 'Orders' AS table_name, order_id AS row_key, 1 AS round_no, 'customer_id' AS column_name
FROM stray_orders
UNION ALL
SELECT 'OrderItems', order_item_id, if(no_order OR no_product, 1, 2),
    if(no_product AND NOT no_order, 'product_id', 'order_id')
FROM lines WHERE no_order OR no_product OR order_goes
"""


def delete_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each pending delete, count the current child rows and the rows it would orphan."""
    data = SalesData(spark, sf_dir)
    changes = {layout: final_changes(data.pending(layout), layout) for layout in SALES}
    return data.by_table(
        lambda parent: constraints.delete_impact(
            data.target.read, changes.get, SALES, parent
        ),
        [CUSTOMERS, PRODUCTS, ORDERS],
    )


DELETE_IMPACT_SQL = f"""{WITH_TABLES},
states AS (SELECT true AS is_now, * FROM target UNION ALL SELECT false, * FROM converged),
children AS (
    SELECT is_now, 'Customers' AS table_name, customer_id AS row_key FROM states
    WHERE states.table_name = 'Orders'
    UNION ALL
    SELECT is_now, 'Orders', order_id FROM states WHERE table_name = 'OrderItems'
    UNION ALL
    SELECT is_now, 'Products', product_id FROM states WHERE table_name = 'OrderItems'
)
SELECT {KEY_COLUMNS}, count(*) FILTER (is_now) AS children_now,
    count(*) FILTER (NOT is_now) AS children_left
FROM last_pending LEFT JOIN children USING ({KEY_COLUMNS})
WHERE op_code = 1 AND table_name != 'OrderItems' GROUP BY ALL
"""
