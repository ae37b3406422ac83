"""Data quality checks run independently on the source and the target."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from rowferry.layouts import Field, Layout
from rowferry.operators import constraints, profile, sales_reports
from rowferry.operators.stacking import union_all
from rowferry.queries.data import SalesData
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    WITH_TABLES,
    union_by_name,
    utf16_length_sql,
    violations_sql,
)
from rowferry.sales import ORDER_ITEMS, ORDERS, SALES
from rowferry.sources.readers import Source


def _check_source_and_target(
    data: SalesData,
    check: Callable[[Source, Layout], DataFrame],
    layouts: Sequence[Layout] = SALES,
) -> DataFrame:
    def run_check(side: str, reader: Source) -> DataFrame:
        results_df = data.by_table(lambda layout: check(reader, layout), layouts)
        return results_df.selectExpr(f"'{side}' AS side", "*")

    return union_all(
        [run_check("source", data.source), run_check("target", data.target)]
    )


def check_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find length, CHECK and NOT NULL constraint violations in the source and the target."""
    data = SalesData(spark, sf_dir)
    return _check_source_and_target(
        data,
        lambda reader, layout: constraints.find_violations(reader.read(layout), layout),
    )


CHECK_CONSTRAINTS_SQL = f"""{WITH_TABLES}
SELECT side, {KEY_COLUMNS}, column_name, rule FROM ({violations_sql("sides")})
"""


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphaned foreign keys, checking the source and the target separately."""
    data = SalesData(spark, sf_dir)
    child_layouts = [layout for layout in SALES if layout.foreign_keys]
    return _check_source_and_target(
        data,
        lambda reader, child: constraints.orphans(reader.read, SALES, child),
        child_layouts,
    )


CHECK_FOREIGN_KEYS_SQL = f"""{WITH_TABLES},
links AS (
    SELECT side, {KEY_COLUMNS}, 'customer_id' AS column_name, customer_id AS parent_key,
        'Customers' AS parent
    FROM sides WHERE table_name = 'Orders'
    UNION ALL
    SELECT side, {KEY_COLUMNS}, 'order_id', order_id, 'Orders' FROM sides WHERE table_name = 'OrderItems'
    UNION ALL
    SELECT side, {KEY_COLUMNS}, 'product_id', product_id, 'Products' FROM sides
    WHERE table_name = 'OrderItems'
)
SELECT * EXCLUDE parent FROM links
ANTI JOIN (SELECT side, table_name AS parent, row_key AS parent_key FROM sides)
    USING (side, parent, parent_key)
"""


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile null counts, lengths and min/max values for every source and target column.

    Useful for sizing column types and detecting data loss.
    """
    data = SalesData(spark, sf_dir)
    return _check_source_and_target(
        data, lambda reader, layout: profile.column_profile(reader.read(layout), layout)
    )


def _profile_sql(side: str, layout: Layout, field: Field) -> str:
    name = field.name
    string_expr, numeric_expr, timestamp_expr = (
        name if isinstance(field.type, data_type) else "NULL"
        for data_type in (StringType, NumericType, TimestampNTZType)
    )
    empty_count_expr = (
        f"count(*) FILTER ({name} = '')" if string_expr == name else "NULL"
    )
    return f"""
        SELECT '{side}' AS side, '{layout.name}' AS table_name, '{name}' AS column_name,
            count(*) AS row_count, count(*) - count({name}) AS null_count,
            ({empty_count_expr})::bigint AS empty_count,
            max({utf16_length_sql(f"{string_expr}::varchar")})::int AS max_length,
            min({numeric_expr}::decimal(38, 2)) AS min_number,
            max({numeric_expr}::decimal(38, 2)) AS max_number,
            min({timestamp_expr}::timestamp) AS min_time, max({timestamp_expr}::timestamp) AS max_time
        FROM {side} WHERE table_name = '{layout.name}'"""


COLUMN_PROFILE_SQL = WITH_TABLES + union_by_name(
    _profile_sql(side, layout, field)
    for side in ("source", "target")
    for layout in SALES
    for field in layout.fields
)


def approx_column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of every source and target column."""
    data = SalesData(spark, sf_dir)
    return _check_source_and_target(
        data,
        lambda reader, layout: profile.column_cardinality(reader.read(layout), layout),
    )


def order_total_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find target orders that do not reconcile with their line items.

    A mismatch suggests that the two tables were loaded up to different checkpoints.
    """
    target = SalesData(spark, sf_dir).target
    return sales_reports.find_unreconciled_orders(
        target.read(ORDERS), target.read(ORDER_ITEMS)
    )


ORDER_TOTAL_CHECK_SQL = """
WITH totals AS (
    SELECT order_id, total_amount, count(order_item_id) AS line_count,
        coalesce(sum(quantity::decimal(20, 0) * unit_price), 0) AS line_total
    FROM tgt_orders LEFT JOIN tgt_order_items USING (order_id) GROUP BY ALL
)
SELECT order_id, if(line_count = 0, 'no_lines', 'total_differs') AS problem, line_count,
    total_amount, line_total, total_amount - line_total AS gap
FROM totals WHERE line_count = 0 OR total_amount != line_total
"""
