"""Row history and audit queries based on the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from rowferry.functions.lsn import lsn_to_hex
from rowferry.layouts import Field, Layout
from rowferry.operators.changes import get_stacked_log_rows
from rowferry.operators.history import column_changes, rank_by_recency
from rowferry.operators.key_moves import resolve_key_moves, key_moves
from rowferry.operators.sales_reports import prices_at_order_time
from rowferry.operators.stacking import stack_tables, stacked_columns, union_all
from rowferry.plans import log_upkeep
from rowferry.queries.data import OPTIONS, RUN_TIME, SalesData
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    NEWEST_FIRST,
    UNION_COLUMNS,
    WITH_TABLES,
    key_diff_sql,
    latest,
    time_text,
    union_by_name,
)
from rowferry.sales import CUSTOMERS, SALES

_CAPTURE_LSN = "0x00030000000000000001"


def capture_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a change log by diffing the target (before) and source (after) snapshots."""
    data = SalesData(spark, sf_dir)
    log_table = data.empty_warehouse().table("logs", "captured")
    log_upkeep.capture_snapshot_changes(
        data.target, data.source, SALES, log_table, _CAPTURE_LSN, RUN_TIME
    )
    log_df = get_stacked_log_rows(log_table.read(), SALES)
    return log_df.select(
        lsn_to_hex("start_lsn").alias("start_lsn"), "op_code", *stacked_columns(SALES)
    )


CAPTURE_CHANGES_SQL = f"""{WITH_TABLES},
changed AS ({key_diff_sql("target")})
SELECT '{_CAPTURE_LSN}' AS start_lsn, if(difference = 'extra', 1, 3) AS op_code, {UNION_COLUMNS}
FROM target JOIN changed USING ({KEY_COLUMNS})
UNION ALL
SELECT '{_CAPTURE_LSN}', if(difference = 'missing', 2, 4), {UNION_COLUMNS}
FROM source JOIN changed USING ({KEY_COLUMNS})
"""


def change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all raw change log rows for Customers, ranked newest first."""
    return rank_by_recency(SalesData(spark, sf_dir).log, CUSTOMERS)


CHANGE_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}) AS position, *
FROM (
    SELECT DISTINCT '0x' || hex(start_lsn) AS start_lsn, seqval, op_code,
        {", ".join(CUSTOMERS.columns)}
    FROM change_log WHERE table_name = 'Customers'
)
"""


def version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the four SCD Type 2 history tables, with a validity period for each row version."""
    data = SalesData(spark, sf_dir)
    warehouse = data.empty_warehouse()
    log_upkeep.build_history(data.log, warehouse, OPTIONS)
    return stack_tables(
        SALES, lambda layout: log_upkeep.history_table(warehouse, layout).read()
    )


VERSION_HISTORY_SQL = f"""{WITH_TABLES},
states AS ({latest("changes", f"{KEY_COLUMNS}, start_lsn")})
SELECT {UNION_COLUMNS}, count(*) FILTER (op_code != 1) OVER past AS version_no, start_lsn AS from_lsn,
    lead(start_lsn) OVER past AS to_lsn, commit_time AS valid_from,
    lead(commit_time) OVER past AS valid_to, to_lsn IS NULL AS is_current
FROM states WINDOW past AS (PARTITION BY {KEY_COLUMNS} ORDER BY start_lsn) QUALIFY op_code != 1
"""


def column_change_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish an audit trail of the columns each update changed, with old and new values."""
    data = SalesData(spark, sf_dir)
    audit_df = union_all(column_changes(data.log, layout) for layout in SALES)
    return data.empty_warehouse().publish_report("column_changes", audit_df)


def _column_changes_sql(layout: Layout, field: Field) -> str:
    old_col = f"b.{field.name}"
    new_col = f"a.{field.name}"
    to_string = (
        time_text if isinstance(field.type, TimestampNTZType) else "{}::varchar".format
    )
    return f"""
        SELECT start_lsn, seqval, '{field.name}' AS column_name, {KEY_COLUMNS}, a.commit_time,
            {to_string(old_col)} AS old_value, {to_string(new_col)} AS new_value
        FROM keyed b JOIN keyed a USING (start_lsn, seqval, {KEY_COLUMNS})
        WHERE table_name = '{layout.name}' AND b.op_code = 3 AND a.op_code = 4
            AND {old_col} IS DISTINCT FROM {new_col}"""


COLUMN_CHANGE_AUDIT_SQL = WITH_TABLES + union_by_name(
    _column_changes_sql(layout, field)
    for layout in SALES
    for field in layout.fields[1:-1]
)


def log_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the log to the latest processed change per key, keeping all unprocessed rows."""
    data = SalesData(spark, sf_dir)
    warehouse = data.control_only_warehouse()
    compacted_table = warehouse.table("logs", "compacted")
    log_upkeep.compact_log(data.log, compacted_table, warehouse, OPTIONS)
    log_df = get_stacked_log_rows(compacted_table.read(), SALES).drop("captured_at")
    return log_df.withColumn("start_lsn", lsn_to_hex("start_lsn"))


LOG_COMPACTION_SQL = f"""{WITH_TABLES},
marked AS (
    SELECT keyed.*, coalesce(start_lsn <= last_processed_lsn, false) AS processed
    FROM keyed JOIN etl_control USING (table_name)
)
SELECT start_lsn, seqval, op_code, commit_time, {UNION_COLUMNS}
FROM (
    FROM marked WHERE NOT processed
    UNION ALL
    {latest("marked WHERE processed AND op_code IN (1, 2, 4)")}
)
"""


def price_at_order_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the list price as of the time each order line was inserted."""
    return prices_at_order_time(SalesData(spark, sf_dir).log)


PRICE_AT_ORDER_TIME_SQL = f"""{WITH_TABLES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY start_lsn, seqval, op_code) AS place FROM changes
)
SELECT l.start_lsn, l.seqval, l.order_item_id, l.product_id, l.unit_price,
    if(p.op_code != 1, p.price, NULL) AS list_price,
    if(p.op_code != 1, p.start_lsn, NULL) AS price_lsn,
    l.unit_price - list_price AS price_gap
FROM (FROM numbered WHERE table_name = 'OrderItems' AND op_code = 2) l
ASOF LEFT JOIN (FROM numbered WHERE table_name = 'Products') p
    ON l.product_id = p.product_id AND l.place > p.place
"""


def key_change_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a mapping from each primary key change to the row's final key."""
    data = SalesData(spark, sf_dir)
    mapping_df = resolve_key_moves(key_moves(data.log, SALES))
    return data.empty_warehouse().publish_report("key_mapping", mapping_df)


KEY_CHANGE_CHAINS_SQL = f"""{WITH_TABLES},
moves AS (
    SELECT start_lsn, seqval, table_name, d.row_key AS old_key, i.row_key AS new_key,
        row_number() OVER (ORDER BY start_lsn, seqval) AS place
    FROM keyed d JOIN keyed i USING (start_lsn, seqval, table_name)
    WHERE d.op_code = 1 AND i.op_code = 2 AND d.row_key != i.row_key
),
links AS MATERIALIZED (
    SELECT a.place, b.place AS next_place, b.new_key AS next_key FROM moves a
    ASOF JOIN moves b ON a.table_name = b.table_name AND a.new_key = b.old_key AND a.place < b.place
),
walks AS (
    SELECT place, place AS reached, new_key AS reached_key, 1 AS hops FROM moves
    UNION ALL
    SELECT walks.place, next_place, next_key, hops + 1
    FROM walks JOIN links ON links.place = reached
)
SELECT start_lsn, seqval, table_name, old_key, new_key, arg_max(reached_key, hops) AS final_key,
    max(hops) AS hops
FROM moves JOIN walks USING (place) GROUP BY ALL
"""
