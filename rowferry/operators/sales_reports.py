"""Reconciliation checks and reporting tables specific to the sales schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import lsn_to_hex
from rowferry.functions.times import format_month
from rowferry.layouts import Layout
from rowferry.operators.changes import INSERT, LOG_ORDER, has_op, get_table_log_rows
from rowferry.operators.history import join_as_of
from rowferry.operators.joins import skew_join
from rowferry.operators.merge import Batch
from rowferry.operators.stacking import union_all
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

MONEY_TOTAL_TYPE = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def control_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target order counts and amounts by month and status, month, and total."""

    def sum_by(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            *(
                F.zeroifnull(F.sum(c)).alias(c)
                for c in ("source_orders", "target_orders")
            ),
            *(money_sum(c).alias(c) for c in ("source_amount", "target_amount")),
        )

    orders = union_all(
        df.select(
            format_month(F.col("order_date")).alias("order_month"),
            "status",
            F.lit(1).alias(f"{side}_orders"),
            F.col("total_amount").alias(f"{side}_amount"),
        )
        for side, df in (("source", source), ("target", target))
    )
    detail = sum_by(orders, "order_month", "status")
    levels = {
        "detail": detail,
        "month": sum_by(detail, "order_month"),
        "total": sum_by(detail),
    }
    report = union_all(
        df.selectExpr(f"'{level}' AS level", "*") for level, df in levels.items()
    )
    return report.withColumn(
        "amount_gap", F.expr("source_amount - target_amount").cast(MONEY_TOTAL_TYPE)
    )


def compare_month_partitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of a month-partitioned Orders table and report each partition's change.

    A partition counts as ``kept`` only if both versions read it from the same files.
    """

    def summarize_months(df: DataFrame) -> DataFrame:
        return df.groupBy("order_month").agg(
            F.count("*").alias("orders"),
            money_sum("total_amount").alias("amount"),
            F.max(F.xxhash64("_metadata.file_path")).alias("files"),
        )

    joined = (
        summarize_months(before)
        .alias("old")
        .join(summarize_months(after).alias("new"), "order_month", "full")
    )
    return joined.selectExpr(
        "order_month",
        "coalesce(old.orders, 0) AS rows_before",
        "coalesce(new.orders, 0) AS rows_after",
        "coalesce(new.amount, 0) AS amount_after",
        "CASE WHEN old.orders IS NULL THEN 'created' WHEN new.orders IS NULL THEN 'dropped' "
        "WHEN old.files = new.files THEN 'kept' ELSE 'rewritten' END AS action",
    )


def find_unreconciled_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders that have no items or whose total differs from the sum of their items."""
    item_totals = order_items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        money_sum(F.expr("quantity * unit_price")).alias("line_total"),
    )
    joined = orders.select("order_id", "total_amount").join(
        item_totals, "order_id", "left"
    )
    return joined.where("line_count IS NULL OR total_amount != line_total").selectExpr(
        "order_id",
        "if(line_count IS NULL, 'no_lines', 'total_differs') AS problem",
        "coalesce(line_count, 0) AS line_count",
        "total_amount",
        "coalesce(line_total, 0) AS line_total",
        f"cast(total_amount - coalesce(line_total, 0) AS {MONEY_TOTAL_TYPE}) AS gap",
    )


def prices_at_order_time(log: DataFrame) -> DataFrame:
    """Join each inserted order item to its product's list price as of that log position."""
    inserts = get_table_log_rows(log, ORDER_ITEMS).where(has_op(INSERT))
    order_items = inserts.select(
        *LOG_ORDER, "order_item_id", "product_id", "unit_price"
    )
    price_columns = {"list_price": F.col("price"), "price_lsn": F.col("start_lsn")}
    with_prices = join_as_of(order_items, log, PRODUCTS, price_columns).drop("op_code")
    return with_prices.withColumns(
        {
            "start_lsn": lsn_to_hex("start_lsn"),
            "price_lsn": lsn_to_hex("price_lsn"),
            "price_gap": F.expr("unit_price - list_price"),
        }
    )


def revenue_entries(orders: DataFrame, sign: int = 1) -> DataFrame:
    """Return each order's delta for the daily revenue summary. A ``sign`` of -1 retracts it."""
    return orders.selectExpr(
        "date(order_date) AS order_day",
        "status",
        f"{sign}L AS order_count",
        f"{sign} * total_amount AS revenue",
    )


def revenue_summary(*entries: DataFrame) -> DataFrame:
    """Aggregate revenue entries and previous summaries, dropping groups with no orders."""
    grouped = union_all(entries).groupBy("order_day", "status")
    return grouped.agg(
        F.sum("order_count").alias("order_count"), money_sum("revenue").alias("revenue")
    ).where("order_count > 0")


def sales_view(
    order_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sizes: Mapping[Layout, int] | None = None,
) -> DataFrame:
    """Left-join order items to their order, customer and product, keeping orphaned items.

    ``sizes`` gives upper bounds on parent row counts, so small parents skip hot key detection.
    """
    get_size = (sizes or {}).get
    customer_orders = skew_join(
        orders.select("order_id", "order_date", "status", "customer_id"),
        customers.select("customer_id", "city", "state"),
        ["customer_id"],
        "left",
        right_size=get_size(CUSTOMERS),
    )
    items = order_items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price"
    )
    with_order = skew_join(
        items, customer_orders, ["order_id"], "left", right_size=get_size(ORDERS)
    )
    categories = products.select("product_id", "category")
    return skew_join(
        with_order,
        categories,
        ["product_id"],
        "left",
        right_size=get_size(PRODUCTS),
        skewed_like=order_items,
    )


def lines_reached(view: DataFrame, changes: Mapping[Layout, Batch]) -> DataFrame:
    """Return the keys of order items that changed or have a changed parent, once per change."""
    item_key = ORDER_ITEMS.key

    def get_affected_keys(layout: Layout) -> DataFrame:
        keys = changes[layout].rows.select(layout.key)
        size = changes[layout].size
        if layout == ORDER_ITEMS:
            return keys
        key_pairs = view.select(item_key, layout.key)
        return skew_join(
            key_pairs, keys, [layout.key], "left_semi", right_size=size
        ).select(item_key)

    return union_all(map(get_affected_keys, changes))
