"""Queries for the watermark load, its individual steps and the changes it cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators import watermark
from rowferry.operators.stacking import stack_tables
from rowferry.plans.drills import simulate_watermark_recovery
from rowferry.plans.run import read_run_log
from rowferry.plans.watermark_load import WatermarkLoadWithDeletes, WatermarkLoad
from rowferry.queries.data import OPTIONS, SalesData, union_targets
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    ORDER_COLUMNS,
    WITH_TABLES,
    latest,
    time_text,
)
from rowferry.sales import ORDERS, SALES

_DEFAULT_WATERMARK = "TIMESTAMP '1900-01-01'"


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the rows modified since the last watermark and return the target tables."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    WatermarkLoad(data.source, warehouse, OPTIONS).run()
    return union_targets(warehouse)


INCREMENTAL_LOAD_SQL = f"{WITH_TABLES} FROM upserted"


def incremental_load_with_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the targets after a watermark load with a 24-hour lookback and delete propagation."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    WatermarkLoadWithDeletes(data.source, warehouse, OPTIONS).run()
    return union_targets(warehouse)


INCREMENTAL_LOAD_WITH_SWEEP_SQL = f"""{WITH_TABLES},
reread AS (
    SELECT source.* FROM source JOIN etl_control USING (table_name)
    WHERE last_watermark IS NULL OR modified_date > last_watermark - INTERVAL 24 HOURS
)
FROM target ANTI JOIN reread USING ({KEY_COLUMNS}) SEMI JOIN source USING ({KEY_COLUMNS}) UNION ALL FROM reread
"""


def incremental_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a watermark load after the Orders merge, rerun it and report per-table results."""
    data = SalesData(spark, sf_dir)
    return simulate_watermark_recovery(data.source, data.warehouse(), ORDERS, OPTIONS)


INCREMENTAL_LOAD_RESTART_SQL = f"""{WITH_TABLES},
figures AS (
    SELECT c.*, table_name IN ('Customers', 'Products') AS finished_first,
        (SELECT coalesce(max(modified_date), {_DEFAULT_WATERMARK}) FROM source s
            WHERE s.table_name = c.table_name) AS final_watermark,
        (SELECT count(*) FROM stamped s WHERE s.table_name = c.table_name) AS window_rows,
        (SELECT count(*) FROM upserted u WHERE u.table_name = c.table_name) AS target_rows,
        (SELECT count(*) FROM (FROM upserted INTERSECT FROM source) e
            WHERE e.table_name = c.table_name) AS rows_equal_to_source
    FROM etl_control c
)
SELECT table_name,
    if(finished_first, final_watermark, last_watermark) AS watermark_after_stop,
    if(finished_first, 0, window_rows) AS rows_staged_on_rerun,
    final_watermark, target_rows, rows_equal_to_source, last_processed_lsn
FROM figures
"""


def load_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a watermark load and report per-table row counts and duration from its run log."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    WatermarkLoad(data.source, warehouse, OPTIONS).run()
    metric_names = (
        "rows_read",
        "rows_written",
        "rows_inserted",
        "rows_updated",
        "target_rows",
    )
    steps_df = read_run_log(warehouse).where("table_name IS NOT NULL")
    return steps_df.groupBy("table_name").agg(
        *(F.sum(F.col("figures")[name]).alias(name) for name in metric_names),
        F.sum("duration_ms").alias("duration_ms"),
    )


def watermark_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the rows newer than each watermark without merging, and return the staging tables."""
    data = SalesData(spark, sf_dir)
    warehouse = data.control_only_warehouse()
    load = WatermarkLoad(data.source, warehouse, OPTIONS)
    load.run(stage_only=True)
    return stack_tables(SALES, lambda layout: load.staging(layout).read())


WATERMARK_EXTRACT_SQL = (
    f"{WITH_TABLES} SELECT *, NULL::varchar AS cdc_operation FROM stamped"
)


def watermark_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source orders between the stored watermark (exclusive) and the current one."""
    data = SalesData(spark, sf_dir)
    low = data.watermark(ORDERS)
    high, orders_df = data.source.recent(ORDERS, low)
    return watermark.watermark_window(
        orders_df, ORDERS, low, high or watermark.EMPTY_TABLE_WATERMARK
    )


WATERMARK_WINDOW_SQL = f"""{WITH_TABLES}
SELECT {ORDER_COLUMNS} FROM stamped WHERE table_name = 'Orders'
"""


def high_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the high watermark that a load would currently store for each source table."""
    data = SalesData(spark, sf_dir)
    return data.by_table(
        lambda layout: data.source.read(layout).agg(
            watermark.next_watermark(layout).alias("watermark")
        )
    )


HIGH_WATERMARK_SQL = f"""{WITH_TABLES}
SELECT table_name, coalesce(max(modified_date), {_DEFAULT_WATERMARK}) AS watermark
FROM names LEFT JOIN source USING (table_name) GROUP BY table_name
"""


def watermark_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each table's source and stored watermarks and the pending row count between them."""
    data = SalesData(spark, sf_dir)
    return data.by_table(
        lambda layout: watermark.watermark_status(
            data.source.read(layout), layout, data.watermark(layout)
        ),
    )


WATERMARK_REPORT_SQL = f"""{WITH_TABLES}
SELECT table_name,
    {time_text("max(modified_date)")} AS source_watermark,
    {time_text(f"coalesce(max(modified_date), {_DEFAULT_WATERMARK})")} AS next_watermark,
    {time_text("last_watermark")} AS stored_watermark,
    count(row_key) FILTER (last_watermark IS NULL OR modified_date > last_watermark) AS waiting_rows
FROM etl_control LEFT JOIN source USING (table_name) GROUP BY table_name, last_watermark
"""


def watermark_blind_spots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the deletes, late commits and backdated rows that the next watermark load will miss."""
    data = SalesData(spark, sf_dir)
    return data.by_table(
        lambda layout: watermark.find_missed_changes(
            data.log, data.target.read(layout), layout, data.watermark(layout)
        ),
    )


WATERMARK_BLIND_SPOTS_SQL = f"""{WITH_TABLES}
SELECT {KEY_COLUMNS}, if(op_code = 1, 'deleted', 'stale_stamp') AS reason, commit_time, modified_date
FROM ({latest("changes")}) JOIN etl_control USING (table_name)
    LEFT JOIN (SELECT {KEY_COLUMNS}, true AS held FROM target) USING ({KEY_COLUMNS})
WHERE (last_watermark IS NULL OR commit_time > last_watermark)
    AND if(op_code = 1, held, modified_date <= last_watermark)
"""
