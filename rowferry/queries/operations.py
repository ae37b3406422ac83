"""Operations on a running replication: serving, table reloads and recovery from log expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.layouts import Layout
from rowferry.operators.compare import compare_rows
from rowferry.operators.stacking import stack_tables
from rowferry.parallel import run_in_parallel
from rowferry.plans.cdc_load import CdcLoad
from rowferry.plans.reseeding import load_or_repair, reload_table
from rowferry.plans.watermark_load import WatermarkLoad
from rowferry.queries.copies import BASELINE_CHECKPOINTS_SQL
from rowferry.queries.data import OPTIONS, SalesData, union_targets
from rowferry.queries.shared_sql import KEY_COLUMNS, WITH_TABLES, strict_merge_sql
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SALES
from rowferry.sources.readers import read_min_lsns
from rowferry.sources.warehouse import Warehouse

_SERVING_SCHEMA = "dbo"


def serve_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the target tables through the catalog after a CDC load and a watermark load.

    ``rows_between`` is each table's row count between the two loads.
    """
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()

    def read_table(layout: Layout) -> DataFrame:
        return spark.table(f"{_SERVING_SCHEMA}.{layout.name}")

    warehouse.serve(_SERVING_SCHEMA)
    CdcLoad(data.log, warehouse, OPTIONS).run()
    row_counts = run_in_parallel(
        spark, lambda layout: read_table(layout).count(), SALES
    )
    WatermarkLoad(data.source, warehouse, OPTIONS).run()
    return stack_tables(
        SALES,
        lambda t: read_table(t).selectExpr("*", f"{row_counts[t]}L AS rows_between"),
    )


SERVE_TARGET_SQL = f"""{WITH_TABLES},
merged AS ({strict_merge_sql("target", "net_pending")})
SELECT *, (SELECT count(*) FROM merged WHERE table_name = final.table_name) AS rows_between
FROM (FROM merged ANTI JOIN stamped USING ({KEY_COLUMNS}) UNION ALL FROM stamped) final
"""


def table_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add Products and reload Orders, then return the control table with reconciliation counts."""
    data = SalesData(spark, sf_dir)
    warehouse = Warehouse(
        spark, data.warehouse([CUSTOMERS, ORDERS, ORDER_ITEMS]).root, SALES
    )
    for layout in (PRODUCTS, ORDERS):
        reload_table(layout.name, data.source, data.log, warehouse, OPTIONS)

    def get_reconciliation_counts(layout: Layout) -> DataFrame:
        diff_df = compare_rows(
            data.source.read(layout), warehouse.target(layout).read(), layout
        )
        return diff_df.agg(
            F.count("target").alias("target_rows"),
            F.count_if(F.isnull("difference")).alias("rows_equal_to_source"),
        )

    return warehouse.control.read().join(
        data.by_table(get_reconciliation_counts), "table_name"
    )


TABLE_RELOAD_SQL = f"""{WITH_TABLES},
fresh AS (FROM ({BASELINE_CHECKPOINTS_SQL}) WHERE table_name IN ('Products', 'Orders')),
stored AS (
    FROM source SEMI JOIN fresh USING (table_name)
    UNION ALL FROM target ANTI JOIN fresh USING (table_name)
)
SELECT *, (SELECT count(*) FROM stored WHERE table_name = c.table_name) AS target_rows,
    (SELECT count(*) FROM (FROM stored INTERSECT FROM source) WHERE table_name = c.table_name)
        AS rows_equal_to_source
FROM (FROM etl_control ANTI JOIN fresh USING (table_name) UNION ALL FROM fresh) c
"""


def cdc_load_expired_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the targets after a CDC load, repairing any whose unprocessed changes were purged."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    min_lsns = read_min_lsns(spark, data.path("log_floor"))
    report_df = load_or_repair(data.source, data.log, min_lsns, warehouse, OPTIONS)
    expired_tables = [row.table_name for row in report_df.collect()]
    return union_targets(warehouse).withColumn(
        "expired", F.col("table_name").isin(expired_tables)
    )


def _lsn_to_int_sql(hex_expr: str) -> str:
    return f"(('0x' || {hex_expr}[:10])::bigint::hugeint << 40) + ('0x' || {hex_expr}[11:])::bigint"


CDC_LOAD_EXPIRED_LOG_SQL = f"""{WITH_TABLES},
lost AS (
    SELECT table_name FROM etl_control JOIN log_floor USING (table_name)
    WHERE {_lsn_to_int_sql("hex(min_lsn)")} > {_lsn_to_int_sql("last_processed_lsn[3:]")} + 1
)
SELECT *, true AS expired FROM source SEMI JOIN lost USING (table_name)
UNION ALL
SELECT *, false FROM ({strict_merge_sql("target", "net_pending")}) ANTI JOIN lost USING (table_name)
"""
