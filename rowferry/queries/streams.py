"""Queries that run the streaming jobs on input tables split into micro-batches.

The stream stops after each micro-batch and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.times import timestamp_literal
from rowferry.parallel import run_in_parallel
from rowferry.queries.data import SalesData, union_targets
from rowferry.queries.shared_sql import (
    NEWEST_FIRST,
    ORDER_COLUMNS,
    UNION_COLUMNS,
    WITH_TABLES,
)
from rowferry.sales import CUSTOMERS, ORDERS, SALES
from rowferry.sources.files import move, new_scratch_path
from rowferry.streaming.archive import LogArchive
from rowferry.streaming.feed import BatchHandler, file_stream, start_stream
from rowferry.streaming.order_matching import OrderLineMatcher
from rowferry.streaming.period_history import Scd2History
from rowferry.streaming.replicate import LogReplication, LatestRowUpsert
from rowferry.streaming.totals import customer_revenue_deltas, hourly_change_counts

_OpenStream = Callable[[SparkSession, str, StructType], DataFrame]

_NUM_MICRO_BATCHES = 3


def _run_micro_batches(
    batches: Sequence[DataFrame],
    handler: BatchHandler,
    open_stream: _OpenStream = file_stream,
) -> None:
    """Move batches into the input directory one at a time, running the stream after each."""
    spark = batches[0].sparkSession
    schema = batches[0].schema
    base_dir = new_scratch_path(spark, "stream")
    batch_ids = range(len(batches))
    run_in_parallel(
        spark, lambda i: batches[i].write.parquet(f"{base_dir}/outbox/{i}"), batch_ids
    )
    for batch_id in batch_ids:
        move(spark, f"{base_dir}/outbox/{batch_id}", f"{base_dir}/inbox/{batch_id}")
        stream_df = open_stream(spark, f"{base_dir}/inbox", schema)
        start_stream(stream_df, handler, f"{base_dir}/checkpoint").awaitTermination()


def _split_by_capture_time(log_df: DataFrame) -> list[DataFrame]:
    """Split the change log into equal capture-time intervals to reproduce late-arriving rows."""
    start, end = log_df.agg(F.min("captured_at"), F.max("captured_at")).first()
    if start is None:
        return [log_df]
    bounds = [
        start + (end - start) * i / _NUM_MICRO_BATCHES
        for i in range(1, _NUM_MICRO_BATCHES)
    ]
    bucket = sum(
        (F.col("captured_at") >= timestamp_literal(bound)).cast("int")
        for bound in bounds
    )
    return [log_df.where(bucket == i) for i in range(_NUM_MICRO_BATCHES)]


def stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert an out-of-order stream of staged rows into Orders, keeping the latest row per key."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse_of(data.target, [ORDERS])
    staged_df = data.staged_orders
    job = LatestRowUpsert(
        warehouse, ORDERS, ["total_amount", "order_date", "customer_id", "status"]
    )
    bucket = F.pmod(F.hash(*staged_df.columns), F.lit(_NUM_MICRO_BATCHES))
    _run_micro_batches(
        [staged_df.where(bucket == i) for i in range(_NUM_MICRO_BATCHES)], job.absorb
    )
    return warehouse.target(ORDERS).read()


STREAM_UPSERT_SQL = f"""
FROM (FROM tgt_orders UNION ALL SELECT {ORDER_COLUMNS} FROM stg_orders)
QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY modified_date DESC, total_amount DESC, order_date DESC, customer_id DESC,
        status DESC) = 1
"""


def stream_cdc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the change log into the four target tables and return their rows."""
    data = SalesData(spark, sf_dir)
    warehouse = data.warehouse()
    _run_micro_batches(
        _split_by_capture_time(data.log), LogReplication(warehouse).absorb
    )
    return union_targets(warehouse)


STREAM_CDC_SQL = f"{WITH_TABLES} FROM converged"


def stream_log_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the change log into an archive and return its valid, deduplicated rows."""
    log_df = SalesData(spark, sf_dir).log
    base_dir = new_scratch_path(spark, "archive")
    archive = LogArchive(spark, f"{base_dir}/rows", f"{base_dir}/quarantine", SALES)
    _run_micro_batches(_split_by_capture_time(log_df), archive.absorb)
    return archive.read()


STREAM_LOG_ARCHIVE_SQL = f"""{WITH_TABLES}
SELECT start_lsn, seqval, op_code, commit_time, commit_time::date AS commit_date,
    ['D', 'I', NULL, 'U'][op_code] AS cdc_operation, {UNION_COLUMNS}
FROM keyed WHERE op_code BETWEEN 1 AND 4
"""


def stream_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally count changes and late captures per table and hour from the change stream."""
    data = SalesData(spark, sf_dir)
    counts = hourly_change_counts(data.empty_warehouse())
    _run_micro_batches(_split_by_capture_time(data.log), counts.absorb)
    return counts.table.read()


STREAM_CHANGE_COUNTS_SQL = f"""{WITH_TABLES}
SELECT table_name, date_trunc('hour', commit_time) AS hour_start,
    count(*) FILTER (op_code = 2) AS inserts, count(*) FILTER (op_code = 4) AS updates,
    count(*) FILTER (op_code = 1) AS deletes,
    count(*) FILTER (captured_at > commit_time + INTERVAL 1 HOUR) AS late_changes
FROM changes GROUP BY ALL
"""


def stream_revenue_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accumulate order count and revenue deltas per customer from the change stream."""
    data = SalesData(spark, sf_dir)
    deltas = customer_revenue_deltas(data.empty_warehouse())
    _run_micro_batches(_split_by_capture_time(data.log), deltas.absorb)
    return deltas.table.read()


STREAM_REVENUE_DELTAS_SQL = f"""{WITH_TABLES}
SELECT customer_id, sum(direction)::bigint AS order_delta,
    sum(direction * coalesce(total_amount, 0))::decimal(38, 2) AS amount_delta
FROM (SELECT *, if(op_code IN (2, 4), 1, -1) AS direction FROM keyed)
WHERE table_name = 'Orders' AND op_code BETWEEN 1 AND 4 GROUP BY customer_id
"""


def stream_address_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's city and state from the change stream."""
    data = SalesData(spark, sf_dir)
    history = Scd2History(
        data.empty_warehouse(), "addresses", CUSTOMERS, ["city", "state"]
    )
    _run_micro_batches(_split_by_capture_time(data.log), history.absorb)
    return history.table.read().select(
        "customer_id", "from_lsn", "city", "state", "valid_from", "valid_to"
    )


STREAM_ADDRESS_HISTORY_SQL = f"""{WITH_TABLES},
states AS (
    FROM changes WHERE table_name = 'Customers'
    QUALIFY row_number() OVER (PARTITION BY row_key, start_lsn ORDER BY {NEWEST_FIRST}) = 1
),
turns AS (
    FROM states WINDOW past AS (PARTITION BY row_key ORDER BY start_lsn)
    QUALIFY op_code = 1 OR lag(op_code, 1, 1) OVER past = 1
        OR city IS DISTINCT FROM lag(city) OVER past OR state IS DISTINCT FROM lag(state) OVER past
)
SELECT customer_id, start_lsn AS from_lsn, city, state, commit_time AS valid_from,
    lead(commit_time) OVER (PARTITION BY row_key ORDER BY start_lsn) AS valid_to
FROM turns QUALIFY op_code != 1
"""


def stream_order_line_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join each inserted order line to its order's insert within the preceding hour."""
    data = SalesData(spark, sf_dir)
    matcher = OrderLineMatcher(data.empty_warehouse())

    def open_insert_streams(*stream_args) -> DataFrame:
        return matcher.inserts(file_stream(*stream_args), file_stream(*stream_args))

    _run_micro_batches(
        _split_by_capture_time(data.log), matcher.absorb, open_insert_streams
    )
    return matcher.read()


STREAM_ORDER_LINE_MATCH_SQL = f"""{WITH_TABLES}
SELECT l.start_lsn AS line_lsn, l.seqval AS line_seqval, o.start_lsn AS order_lsn,
    o.seqval AS order_seqval, l.order_item_id, l.order_id, o.customer_id
FROM (FROM keyed WHERE table_name = 'OrderItems' AND op_code = 2) l
LEFT JOIN (FROM keyed WHERE table_name = 'Orders' AND op_code = 2) o ON l.order_id = o.order_id
    AND l.commit_time BETWEEN o.commit_time AND o.commit_time + INTERVAL 60 MINUTES
"""
