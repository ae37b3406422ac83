"""Queries that validate the target against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.layouts import Layout
from rowferry.operators import compare, sales_reports
from rowferry.parallel import run_in_parallel
from rowferry.plans import validation
from rowferry.queries.data import OPTIONS, SalesData
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    WITH_TABLES,
    key_diff_sql,
    union_by_name,
)
from rowferry.sales import ORDER_ITEMS, ORDERS, SALES
from rowferry.sources.frames import create_small_df


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare source and target row counts per table, as a first check after a load."""
    data = SalesData(spark, sf_dir)
    return data.by_table(
        lambda layout: compare.compare_row_counts(
            data.source.read(layout), data.target.read(layout)
        )
    )


ROW_COUNTS_SQL = f"""{WITH_TABLES}
SELECT table_name, count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'target') AS target_rows, source_rows - target_rows AS difference
FROM names LEFT JOIN sides USING (table_name) GROUP BY table_name
"""


def control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up source and target order counts and amounts by month and status for sign-off."""
    data = SalesData(spark, sf_dir)
    return sales_reports.control_totals(
        data.source.read(ORDERS), data.target.read(ORDERS)
    )


CONTROL_TOTALS_SQL = f"""{WITH_TABLES}
SELECT
    CASE grouping(order_month, status)
        WHEN 0 THEN 'detail' WHEN 1 THEN 'month' ELSE 'total' END AS level,
    order_month, status,
    count(*) FILTER (side = 'source') AS source_orders,
    count(*) FILTER (side = 'target') AS target_orders,
    coalesce(sum(total_amount) FILTER (side = 'source'), 0) AS source_amount,
    coalesce(sum(total_amount) FILTER (side = 'target'), 0) AS target_amount,
    source_amount - target_amount AS amount_gap
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM sides WHERE table_name = 'Orders')
GROUP BY ROLLUP (order_month, status)
"""


def reconcile_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every missing, extra and mismatched key, with the columns that differ."""
    data = SalesData(spark, sf_dir)
    return validation.reconcile(data.source, data.warehouse_of(data.target), OPTIONS)


RECONCILE_ROWS_SQL = union_by_name(f"""
    SELECT '{layout.name}' AS table_name, {layout.key} AS row_key,
        CASE WHEN t.{layout.key} IS NULL THEN 'missing' WHEN s.{layout.key} IS NULL THEN 'extra'
            ELSE 'different' END AS difference,
        if(difference = 'different', concat_ws(',', {
            ", ".join(f"if(s.{c} IS DISTINCT FROM t.{c}, '{c}', NULL)" for c in layout.columns)
        }), NULL) AS differing_columns
    FROM src_{layout.folder} s FULL JOIN tgt_{layout.folder} t USING ({layout.key})
    WHERE differing_columns IS DISTINCT FROM ''""" for layout in SALES)


def reconcile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count mismatches per column, separating whitespace, case and null differences from others."""
    data = SalesData(spark, sf_dir)
    return data.by_table(
        lambda layout: compare.count_column_mismatches(
            data.source.read(layout), data.target.read(layout), layout
        )
    )


def _mismatches_sql(layout: Layout, column: str) -> str:
    src, tgt = (f"{alias}.{column}::varchar" for alias in "st")
    case_map = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"""
        SELECT '{layout.name}' AS table_name, '{column}' AS column_name, count(*) AS compared,
            count(*) FILTER (kind = 1) AS equal_rows, count(*) FILTER (kind = 2) AS null_rows,
            count(*) FILTER (kind = 3) AS space_rows, count(*) FILTER (kind = 4) AS case_rows,
            count(*) FILTER (kind = 5) AS other_rows
        FROM (
            SELECT CASE WHEN {src} IS NOT DISTINCT FROM {tgt} THEN 1
                WHEN {src} IS NULL OR {tgt} IS NULL THEN 2
                WHEN trim({src}, ' ') = trim({tgt}, ' ') THEN 3
                WHEN translate(trim({src}, ' '), {case_map}) = translate(trim({tgt}, ' '), {case_map})
                    THEN 4
                ELSE 5 END AS kind
            FROM src_{layout.folder} s JOIN tgt_{layout.folder} t USING ({layout.key})
        )"""


RECONCILE_COLUMNS_SQL = union_by_name(
    _mismatches_sql(layout, column) for layout in SALES for column in layout.columns[1:]
)


def drift_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each source-target difference by whether replication lag explains it."""
    data = SalesData(spark, sf_dir)
    max_commit_time = data.log.agg({"commit_time": "max"}).first()[0]

    def classify_drift(layout: Layout) -> DataFrame:
        source_df = data.source.read(layout)
        target_df = data.target.read(layout)
        return compare.drift_causes(
            source_df, target_df, data.pending(layout), layout, max_commit_time
        )

    return data.by_table(classify_drift)


DRIFT_CAUSES_SQL = f"""{WITH_TABLES}
SELECT {KEY_COLUMNS}, difference,
    CASE WHEN waiting > 0 THEN 'pending_change'
        WHEN modified_date > (SELECT max(commit_time) FROM change_log) THEN 'newer_than_log'
        ELSE 'unexplained' END AS cause,
    coalesce(waiting, 0) AS pending_changes
FROM ({key_diff_sql("target")})
LEFT JOIN (SELECT {KEY_COLUMNS}, count(*) AS waiting FROM pending GROUP BY ALL) USING ({KEY_COLUMNS})
LEFT JOIN source USING ({KEY_COLUMNS})
"""


def range_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare source and target using one stored checksum per range of 100 keys."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse_of(data.target)
    return data.by_table(
        lambda layout: validation.compare_ranges(data.source, warehouse, layout, 100)
    )


def checksum_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find mismatched OrderItems key ranges, narrowing from about a million keys to single keys."""
    data = SalesData(spark, sf_dir)
    return validation.drill_down(
        data.source.read(ORDER_ITEMS), data.target.read(ORDER_ITEMS), ORDER_ITEMS
    )


CHECKSUM_DRILLDOWN_SQL = f"""{WITH_TABLES},
lines AS (
    SELECT side, row_key::hugeint AS line, difference, unnest([1, 2, 3, 4, 5]) AS round_no,
        unnest([1048576, 32768, 1024, 32, 1]) AS width
    FROM sides LEFT JOIN ({key_diff_sql("target")}) USING ({KEY_COLUMNS}) WHERE table_name = 'OrderItems'
)
SELECT round_no, ((line - (line % width + width) % width) // width)::bigint AS range_no,
    width::bigint AS width,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'target') AS target_rows
FROM lines GROUP BY ALL HAVING count(difference) > 0
"""


def sampled_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of mismatched keys per table from a deterministic 10% sample."""
    data = SalesData(spark, sf_dir)
    sample_modulus = 10
    warehouse = data.warehouse_of(data.target)
    sample_counts = run_in_parallel(
        spark,
        lambda layout: validation.reconcile_sample(
            data.source, warehouse, layout, sample_modulus
        ),
        SALES,
    )
    return create_small_df(
        spark,
        [
            (layout.name, key_count, mismatch_count, sample_modulus * mismatch_count)
            for layout, (key_count, mismatch_count) in sample_counts.items()
        ],
        "table_name string, sampled_keys bigint, sampled_mismatches bigint, "
        "estimated_mismatches bigint",
    )


def deleted_key_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use stored source key bitmaps to find target rows definitely deleted from the source."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse_of(data.target)

    def find_deleted_keys(layout: Layout) -> DataFrame:
        deleted_df = validation.detect_deleted_keys(data.source, warehouse, layout)
        return deleted_df.selectExpr(f"{layout.key} AS row_key", layout.stamp)

    return data.by_table(find_deleted_keys)
