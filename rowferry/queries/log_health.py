"""Change log monitoring queries: backlog, anomalies and volume drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import log_health
from rowferry.queries.data import SalesData
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    MAX_LSN_SUBQUERY,
    VALUE_COLUMNS,
    WITH_TABLES,
)
from rowferry.sales import SALES


def capture_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each table's LSN range, its backlog and whether a CDC run is due."""
    data = SalesData(spark, sf_dir)
    return log_health.capture_status(data.log, data.checkpoints)


CAPTURE_STATUS_SQL = f"""
WITH log AS (
    SELECT DISTINCT '0x' || hex(start_lsn) AS lsn, seqval, op_code, table_name, commit_time
    FROM change_log
)
SELECT table_name, min(lsn) AS first_lsn, max(lsn) AS last_lsn, {MAX_LSN_SUBQUERY} AS max_lsn,
    last_processed_lsn, last_processed_lsn IS DISTINCT FROM {MAX_LSN_SUBQUERY} AS has_changes,
    count(*) FILTER (lsn > last_processed_lsn) AS pending_rows,
    min(commit_time) FILTER (lsn > last_processed_lsn) AS oldest_pending
FROM etl_control LEFT JOIN log USING (table_name) GROUP BY table_name, last_processed_lsn
"""


def log_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which days of each table's log can be purged without losing unprocessed changes."""
    data = SalesData(spark, sf_dir)
    return log_health.expirable_days(data.log, data.checkpoints)


LOG_RETENTION_SQL = """
SELECT table_name, commit_time::date AS commit_date, count(*) AS log_rows,
    count(*) FILTER ('0x' || hex(start_lsn) > coalesce(last_processed_lsn, '')) AS unread_rows,
    sum(unread_rows) OVER (PARTITION BY table_name ORDER BY commit_date) = 0 AS can_expire
FROM change_log LEFT JOIN etl_control USING (table_name) GROUP BY table_name, commit_date
"""


def log_sequence_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find log rows that indicate missing or invalid events, to validate the log before a load."""
    return log_health.find_sequence_anomalies(SalesData(spark, sf_dir).log, SALES)


LOG_SEQUENCE_AUDIT_SQL = f"""{WITH_TABLES},
images AS (SELECT *, struct_pack({VALUE_COLUMNS}) AS image, op_code IN (1, 2, 4) AS is_change FROM keyed),
judged AS (
    SELECT *, list(op_code) OVER (PARTITION BY {KEY_COLUMNS}, start_lsn, seqval) AS twins,
        last_value(if(is_change, op_code, NULL) IGNORE NULLS) OVER earlier AS previous_op,
        last_value(if(is_change, image, NULL) IGNORE NULLS) OVER earlier AS previous_image
    FROM images
    WINDOW earlier AS (
        PARTITION BY {KEY_COLUMNS} ORDER BY start_lsn, seqval, op_code
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
FROM (
    SELECT start_lsn, seqval, op_code, unnest([
        if(op_code NOT BETWEEN 1 AND 4, 'unknown_op', NULL),
        if(op_code = 3 AND NOT list_contains(twins, 4), 'lone_before', NULL),
        if(op_code = 4 AND NOT list_contains(twins, 3), 'lone_after', NULL),
        if(op_code = 2 AND previous_op IN (2, 4), 'insert_of_live', NULL),
        if(op_code IN (1, 4) AND previous_op = 1, 'change_of_deleted', NULL),
        if(op_code IN (1, 3) AND previous_op IN (2, 4) AND image IS DISTINCT FROM previous_image,
            'image_gap', NULL)
    ]) AS finding, {KEY_COLUMNS}
    FROM judged
)
WHERE finding IS NOT NULL
"""


def transaction_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize source transactions to identify bulk operations and multi-table commits."""
    return log_health.transactions(SalesData(spark, sf_dir).log, SALES)


TRANSACTION_SUMMARY_SQL = f"""{WITH_TABLES}
SELECT start_lsn, min(commit_time) AS commit_time,
    string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS table_names,
    count(*) FILTER (op_code = 2) AS inserts, count(*) FILTER (op_code = 4) AS updates,
    count(*) FILTER (op_code = 1) AS deletes, count(DISTINCT ({KEY_COLUMNS})) AS rows_touched
FROM changes GROUP BY start_lsn
"""


def hot_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each table's 20 most frequently changed keys, which drive log growth and skew."""
    return log_health.top_changed_keys(SalesData(spark, sf_dir).log, SALES, 20)


HOT_ROWS_SQL = f"""{WITH_TABLES}
SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, row_key)::int AS place,
    row_key, count(*) AS changes, count(DISTINCT start_lsn) AS transactions,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM changes GROUP BY {KEY_COLUMNS} QUALIFY place <= 20
"""


def capture_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily percentiles of commit-to-capture lag to monitor data freshness."""
    return log_health.capture_lag(SalesData(spark, sf_dir).log, SALES)


def changed_keys_rolling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct changed keys from stored daily sketches."""
    data = SalesData(spark, sf_dir)
    sketches_df = log_health.daily_key_sketches(data.log, SALES)
    stored_sketches_df = data.empty_warehouse().publish_report(
        "daily_key_sketches", sketches_df
    )
    return log_health.rolling_key_counts(
        stored_sketches_df, {"keys_day": 1, "keys_week": 7}
    )
