"""CDC loads that apply the latest change per key (last write wins)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.times import timestamp_literal
from rowferry.layouts import Layout
from rowferry.operators.changes import max_lsn
from rowferry.operators.rows import lookup
from rowferry.operators.sales_reports import compare_month_partitions
from rowferry.plans.cdc_load import ConvergentLoad
from rowferry.plans.cdc_variants import (
    MonthPartitionedLoad,
    SoftDeleteLoad,
    ValidatedLoad,
)
from rowferry.plans.derived_tables import RevenueSummaryLoad, SalesViewLoad
from rowferry.queries.data import OPTIONS, SalesData, union_targets
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    ORDER_COLUMNS,
    WITH_TABLES,
    latest,
    violations_sql,
)
from rowferry.sales import ORDERS, SALES
from rowferry.sources.frames import create_small_df


def cdc_load_convergent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the targets after applying each key's latest change, regardless of prior state."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    ConvergentLoad(data.log, warehouse, OPTIONS).run()
    return union_targets(warehouse)


CDC_LOAD_CONVERGENT_SQL = f"{WITH_TABLES} FROM converged"


def cdc_load_validated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome per changed key of a CDC load that enforces the declared constraints."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    load = ValidatedLoad(data.log, warehouse, OPTIONS)
    reports = load.run()

    def get_outcomes(layout: Layout) -> DataFrame:
        if reports[layout.name].skipped:
            return create_small_df(
                spark, [], "row_key bigint, outcome string, in_target boolean"
            )
        outcomes_df = load.outcomes(layout).read()
        target_df = warehouse.target(layout).read().withColumn("held", F.lit(True))
        matched_df = lookup(target_df, layout, outcomes_df, ["held"])
        return outcomes_df.join(matched_df, layout.key, "left").selectExpr(
            f"{layout.key} AS row_key", "outcome", "held IS NOT NULL AS in_target"
        )

    return data.by_table(get_outcomes)


def _validated_run_ctes(run: str, changes_cte: str, target_cte: str) -> str:
    """Build CTEs: ``<run>_judged`` for change outcomes, ``<run>_after`` for target timestamps."""
    ctes = [f"{run}_broken AS ({violations_sql(changes_cte)})"]
    for layout in SALES:
        table_filter = f"table_name = '{layout.name}'"
        prefix = f"{run}_{layout.name}"
        fk_checks = [
            f"{field.name} IN (SELECT row_key FROM {run}_{field.parent}_after)"
            for field in layout.foreign_keys
        ]
        ctes.append(f"""
            {prefix}_judged AS (
                SELECT {KEY_COLUMNS}, start_lsn, modified_date, CASE WHEN op_code = 1 THEN 'deleted'
                    WHEN ({KEY_COLUMNS}) IN (SELECT ({KEY_COLUMNS}) FROM {run}_broken) THEN 'held_value'
                    WHEN {" AND ".join(fk_checks) or "true"} THEN 'applied'
                    ELSE 'held_parent' END AS outcome
                FROM {changes_cte} WHERE {table_filter}
            ),
            {prefix}_after AS (
                SELECT {KEY_COLUMNS}, modified_date FROM {target_cte} WHERE {table_filter} AND row_key NOT IN (
                    SELECT row_key FROM {prefix}_judged WHERE outcome IN ('deleted', 'applied'))
                UNION ALL
                SELECT {KEY_COLUMNS}, modified_date FROM {prefix}_judged WHERE outcome = 'applied'
            )""")
    for suffix in ("judged", "after"):
        union_sql = " UNION ALL ".join(
            f"FROM {run}_{layout.name}_{suffix}" for layout in SALES
        )
        ctes.append(f"{run}_{suffix} AS ({union_sql})")
    return ",".join(ctes)


CDC_LOAD_VALIDATED_SQL = f"""{WITH_TABLES}, {_validated_run_ctes("run", "last_pending", "target")}
SELECT {KEY_COLUMNS}, outcome, ({KEY_COLUMNS}) IN (SELECT ({KEY_COLUMNS}) FROM run_after) AS in_target FROM run_judged
"""


def held_change_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-key outcomes of two validated loads: before 26 March, then to the end of the log.

    A change is ``released`` if the first load held it back and the second applied the same change.
    """
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    load = ValidatedLoad(data.log, warehouse, OPTIONS)

    def run_load(prefix: str, end_lsn: str | None) -> dict[Layout, DataFrame]:
        reports, outcomes = load.run(end_lsn), {}
        for layout in SALES:
            if reports[layout.name].skipped:
                df = create_small_df(
                    spark, [], "row_key bigint, outcome string, start_lsn binary"
                )
            else:
                df = (
                    load.outcomes(layout)
                    .read()
                    .select(layout.key, "outcome", "start_lsn")
                )
            outcomes[layout] = df.toDF(layout.key, f"{prefix}_outcome", f"{prefix}_lsn")
        return outcomes

    partial_log_df = data.log.where(
        F.col("commit_time") < timestamp_literal(datetime(2025, 3, 26))
    )
    first_run = run_load("first", max_lsn(partial_log_df))
    second_run = run_load("second", None)

    def combine_outcomes(layout: Layout) -> DataFrame:
        outcomes_df = first_run[layout].join(second_run[layout], layout.key, "full")
        target_df = (
            warehouse.target(layout)
            .read()
            .selectExpr(layout.key, layout.stamp, "true AS held")
        )
        return outcomes_df.join(target_df, layout.key, "left").selectExpr(
            f"{layout.key} AS row_key",
            "first_outcome",
            "second_outcome",
            "second_outcome <=> 'applied' AND first_lsn <=> second_lsn AS released",
            "held IS NOT NULL AS in_target",
            layout.stamp,
        )

    return data.by_table(combine_outcomes)


HELD_CHANGE_RELEASE_SQL = f"""{WITH_TABLES},
first_end AS (
    SELECT coalesce(max('0x' || hex(start_lsn)), '') FROM change_log
    WHERE commit_time < '2025-03-26'
),
first_changes AS ({latest("(FROM pending WHERE start_lsn <= (FROM first_end))")}),
{_validated_run_ctes("one", "first_changes", "target")},
second_changes AS (
    FROM last_pending WHERE start_lsn > (FROM first_end)
        OR ({KEY_COLUMNS}) IN (SELECT ({KEY_COLUMNS}) FROM one_judged WHERE outcome LIKE 'held%')
),
{_validated_run_ctes("two", "second_changes", "one_after")}
SELECT {KEY_COLUMNS}, a.outcome AS first_outcome, b.outcome AS second_outcome,
    coalesce(b.outcome = 'applied' AND a.start_lsn = b.start_lsn, false) AS released,
    t.row_key IS NOT NULL AS in_target, t.modified_date
FROM one_judged a FULL JOIN two_judged b USING ({KEY_COLUMNS}) LEFT JOIN two_after t USING ({KEY_COLUMNS})
"""


def cdc_load_soft_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Orders after a CDC load that soft-deletes rows instead of removing them."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse([ORDERS])
    SoftDeleteLoad(data.log, warehouse, OPTIONS).run()
    return warehouse.target(ORDERS).read()


CDC_LOAD_SOFT_DELETE_SQL = f"""{WITH_TABLES}
SELECT {ORDER_COLUMNS}, op_code = 1 AS is_deleted, if(op_code = 1, commit_time, NULL) AS deleted_at,
    start_lsn AS last_lsn
FROM last_pending WHERE table_name = 'Orders'
UNION ALL
SELECT {ORDER_COLUMNS}, false, NULL, NULL
FROM target ANTI JOIN last_pending USING ({KEY_COLUMNS}) WHERE table_name = 'Orders'
"""


def cdc_load_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare Orders by month before and after a CDC load that rewrites only changed partitions."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse([ORDERS])
    load = MonthPartitionedLoad(data.log, warehouse, {ORDERS: "order_date"}, OPTIONS)
    load.store_by_month(ORDERS)
    before_df = warehouse.target(ORDERS).read()
    load.run()
    return compare_month_partitions(before_df, warehouse.target(ORDERS).read())


_ORDER_MONTH_EXPR = "coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month"

CDC_LOAD_BY_MONTH_SQL = f"""{WITH_TABLES},
states AS (SELECT false AS is_after, * FROM target UNION ALL SELECT true, * FROM converged),
months AS (
    SELECT {_ORDER_MONTH_EXPR}, count(*) FILTER (NOT is_after) AS rows_before,
        count(*) FILTER (is_after) AS rows_after,
        coalesce(sum(total_amount) FILTER (is_after), 0) AS amount_after,
        bool_or(({KEY_COLUMNS}) IN (SELECT ({KEY_COLUMNS}) FROM pending)) AS touched
    FROM states WHERE table_name = 'Orders' GROUP BY ALL
)
SELECT * EXCLUDE touched,
    CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'dropped'
    WHEN touched THEN 'rewritten' ELSE 'kept' END AS action
FROM months
"""


def revenue_summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily revenue summary after an incremental refresh from the changed orders."""
    data = SalesData(spark, sf_dir)
    load = RevenueSummaryLoad(data.log, data.warehouse([ORDERS]), OPTIONS)
    load.run()
    return load.table.read()


REVENUE_SUMMARY_REFRESH_SQL = f"""{WITH_TABLES}
SELECT order_date::date AS order_day, status, count(*) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue
FROM converged WHERE table_name = 'Orders' GROUP BY ALL
"""


def sales_view_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the denormalized order items after rebuilding the rows affected by pending changes."""
    data = SalesData(spark, sf_dir)
    load = SalesViewLoad(data.log, data.warehouse(), OPTIONS)
    load.run()
    return load.table.read()


SALES_VIEW_REFRESH_SQL = f"""{WITH_TABLES}
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price,
    o.order_date, o.status, o.customer_id, c.city, c.state, p.category
FROM (FROM converged WHERE table_name = 'OrderItems') l
LEFT JOIN (FROM converged WHERE table_name = 'Orders') o ON o.order_id = l.order_id
LEFT JOIN (FROM converged WHERE table_name = 'Customers') c ON c.customer_id = o.customer_id
LEFT JOIN (FROM converged WHERE table_name = 'Products') p ON p.product_id = l.product_id
"""
