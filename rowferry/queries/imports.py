"""Ingestion queries for CSV files, CDC exports and external tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, TimestampNTZType

from rowferry.functions.lsn import lsn_to_hex
from rowferry.functions.values import parse_value
from rowferry.layouts import Field, Layout
from rowferry.operators.constraints import find_key_violations
from rowferry.operators.records import change_export_fields, parse_table_records
from rowferry.operators.rows import with_defaults
from rowferry.operators.stacking import stack_tables, union_all
from rowferry.parallel import run_in_parallel
from rowferry.plans.imports import bulk_load, import_table, ingest_change_export
from rowferry.plans.lifecycle import set_up
from rowferry.queries.data import OPTIONS, RUN_TIME, SalesData
from rowferry.queries.shared_sql import (
    KEY_COLUMNS,
    NOW,
    ORDER_COLUMNS,
    UNION_COLUMNS,
    union_by_name,
    utf16_length_sql,
)
from rowferry.sales import ORDERS, SALES
from rowferry.sources.csv import extract_first_field, split_csv_records, write_csv_files
from rowferry.sources.files import new_scratch_path

_EXTERNAL_COLUMN_MAPPING = {
    "o_orderkey": "order_id",
    "o_custkey": "customer_id",
    "o_orderdate": "order_date",
    "o_orderstatus": "status",
    "o_totalprice": "total_amount",
}

_WITH_RECORDS = """
WITH records AS (
    SELECT *, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_records WHERE record_no != 1
)"""


def _parsed_sql(raw: str, field: Field) -> str:
    if isinstance(field.type, IntegralType):
        pattern = "-?[0-9]+"
        sql_type = field.type.simpleString()
    elif isinstance(field.type, DecimalType):
        pattern = "-?[0-9]+([.][0-9][0-9]?)?"
        sql_type = field.type.simpleString()
    elif isinstance(field.type, TimestampNTZType):
        date_re = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
        time_re = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        raw = f"if({raw} LIKE '0000%', NULL, {raw})"
        pattern = f"{date_re} {time_re}([.][0-9]{{3}})?"
        sql_type = "timestamp"
    elif field.max_length:
        return f"if({utf16_length_sql(raw)} <= {field.max_length}, {raw}, NULL)"
    else:
        return raw
    return f"if(regexp_full_match({raw}, '{pattern}'), try_cast({raw} AS {sql_type}), NULL)"


def _typed_sql(
    feed: str, fields: Sequence[Field], default_now_column: str | None = None
) -> str:
    """Build SQL to parse a feed into typed columns plus ``fault`` ([reason, column] or null)."""
    columns, error_cases = [], []
    for position, field in enumerate(fields, start=1):
        raw, name = f"fields[{position}]", field.name
        parsed = _parsed_sql(raw, field)
        if name == default_now_column:
            parsed = f"if({raw} IS NULL, {NOW}, {parsed})"
        elif field.required:
            error_cases.append(f"WHEN {raw} IS NULL THEN ['missing_value', '{name}']")
        reason = "too_long" if field.max_length else "bad_value"
        error_cases.append(
            f"WHEN {raw} IS NOT NULL AND {parsed} IS NULL THEN ['{reason}', '{name}']"
        )
        columns.append(f"{parsed} AS {name}")
    return f"""
        SELECT file_name, record_no, feed, feed AS table_name, {", ".join(columns)},
            {fields[0].name} AS row_key,
            CASE WHEN coalesce(record_text, '') = '' THEN ['empty_record', NULL]
                WHEN len(fields) != {len(fields)} THEN ['field_count', NULL]
                {" ".join(error_cases)} END AS fault
        FROM records WHERE feed = '{feed}'"""


_WITH_TYPED = f"""{_WITH_RECORDS},
typed AS ({union_by_name(_typed_sql(t.name, t.fields, t.stamp) for t in SALES)}),
loaded AS (
    FROM (SELECT DISTINCT {UNION_COLUMNS} FROM typed WHERE fault IS NULL)
    QUALIFY count(*) OVER (PARTITION BY {KEY_COLUMNS}) = 1
)"""


def _write_csv_folder(data: SalesData) -> str:
    """Write the four tables' records as CSV input for a bulk load and return the directory."""
    csv_dir = new_scratch_path(data.spark, "csv")

    def write_table(layout: Layout) -> None:
        write_csv_files(
            data.records(layout.name), f"{csv_dir}/{layout.folder}", layout.fields
        )

    run_in_parallel(data.spark, write_table, SALES)
    return csv_dir


def csv_bulk_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk load the four typed source tables from CSV files and return their union."""
    data = SalesData(spark, sf_dir)
    warehouse = data.empty_warehouse()
    bulk_load(_write_csv_folder(data), warehouse, OPTIONS)
    return stack_tables(SALES, lambda layout: warehouse.source(layout).read())


CSV_BULK_LOAD_SQL = f"{_WITH_TYPED} FROM loaded"


def csv_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report records a bulk load would reject, and why. The stored report keeps the raw text."""
    data = SalesData(spark, sf_dir)

    def validate_records(layout: Layout) -> DataFrame:
        records_df = split_csv_records(data.records(layout.name), layout.fields)
        return parse_table_records(records_df, layout, RUN_TIME).drop(
            *layout.columns, "original"
        )

    rejected_df = union_all(map(validate_records, SALES)).where("reason IS NOT NULL")
    return (
        data.empty_warehouse()
        .publish_report("csv_rejects", rejected_df)
        .drop("record_text")
    )


CSV_REJECTS_SQL = f"""{_WITH_TYPED}
SELECT file_name, record_no, feed, fault[1] AS reason, fault[2] AS column_name
FROM typed WHERE fault IS NOT NULL
"""


def initial_setup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set up source, target and control tables from CSV files, and report on each table."""
    data = SalesData(spark, sf_dir)
    return set_up(_write_csv_folder(data), data.empty_warehouse(), OPTIONS)


INITIAL_SETUP_SQL = f"""{_WITH_TYPED}
SELECT name AS table_name,
    (SELECT count(*) FROM typed WHERE feed = name) AS records_read,
    (SELECT count(fault) FROM typed WHERE feed = name) AS records_rejected,
    (SELECT count(*) FROM loaded l WHERE l.table_name = name) AS source_rows,
    (SELECT count(*) FROM loaded l WHERE l.table_name = name) AS target_rows,
    (SELECT max(modified_date) FROM loaded l WHERE l.table_name = name) AS last_watermark,
    '0x' || repeat('0', 20) AS last_processed_lsn,
    'CDC_BASELINE' AS last_run_status
FROM unnest({[layout.name for layout in SALES]}) names(name)
"""


def change_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a CSV export of Orders changes into a typed change log with normalized LSNs."""
    data = SalesData(spark, sf_dir)
    export_dir = new_scratch_path(spark, "change-export")
    warehouse = data.empty_warehouse()
    write_csv_files(
        data.records("OrderChanges"), export_dir, change_export_fields(ORDERS)
    )
    log_table = warehouse.table("ingested_log", ORDERS.folder)
    ingest_change_export(
        export_dir, ORDERS, log_table, warehouse.quarantine("log_ingest", ORDERS)
    )
    return log_table.read().select(
        lsn_to_hex("start_lsn").alias("start_lsn"), "seqval", "op_code", *ORDERS.columns
    )


CHANGE_LOG_INGEST_SQL = f"""{_WITH_RECORDS},
typed AS ({_typed_sql("OrderChanges", change_export_fields(ORDERS))}),
bare AS (SELECT *, regexp_replace(trim(start_lsn, ' '), '^0[xX]', '') AS digits FROM typed)
SELECT DISTINCT '0x' || lpad(upper(digits), 20, '0') AS start_lsn, seqval, op_code, {ORDER_COLUMNS}
FROM bare
WHERE fault IS NULL AND op_code BETWEEN 1 AND 4 AND regexp_full_match(digits, '[0-9a-fA-F]{{1,20}}')
"""


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast external ``orders`` to the Orders schema, setting ``failed_column`` on invalid rows."""
    data = SalesData(spark, sf_dir)
    warehouse = data.empty_warehouse()
    table = warehouse.source(ORDERS)
    quarantine = warehouse.quarantine("import", ORDERS)
    import_table(
        spark.read.parquet(data.path("orders")),
        _EXTERNAL_COLUMN_MAPPING,
        ORDERS,
        table,
        quarantine,
        RUN_TIME,
    )
    return union_all([table.read(), quarantine.read().drop("original")])


CONFORM_SCHEMA_SQL = f"""
SELECT o_orderkey AS order_id,
    o_custkey AS customer_id,
    time_bucket(INTERVAL 1 MILLISECOND, o_orderdate + INTERVAL 500 MICROSECONDS) AS order_date,
    if({utf16_length_sql("o_orderstatus")} <= 30, o_orderstatus, NULL) AS status,
    try_cast(o_totalprice::varchar AS decimal(14, 2)) AS total_amount,
    {NOW} AS modified_date,
    CASE WHEN order_id IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id'
        WHEN order_date IS NULL THEN 'order_date' WHEN status IS NULL THEN 'status'
        WHEN total_amount IS NULL THEN 'total_amount' END AS failed_column
FROM orders
"""


def apply_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename external ``orders`` columns to match Orders and add a default ``modified_date``."""
    orders_df = spark.read.parquet(SalesData(spark, sf_dir).path("orders"))
    renamed_df = orders_df.withColumnsRenamed(_EXTERNAL_COLUMN_MAPPING)
    return with_defaults(renamed_df, ORDERS, RUN_TIME).select(ORDERS.columns)


APPLY_DEFAULTS_SQL = f"""
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate AS order_date,
    o_orderstatus AS status, o_totalprice AS total_amount, {NOW} AS modified_date
FROM orders
"""


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate and null keys in the CSV feeds and the staged batch, with row counts."""
    data = SalesData(spark, sf_dir)

    def extract_feed_keys(layout: Layout) -> DataFrame:
        df = data.records(layout.name).withColumn(
            "first", extract_first_field(F.col("record_text"))
        )
        key = parse_value(F.col("first"), layout.fields[0])
        return df.select(F.col("feed").alias("dataset"), key.alias("row_key"))

    staged_keys_df = data.staged_orders.selectExpr(
        "'stg_orders' AS dataset", "order_id AS row_key"
    )
    return find_key_violations(
        union_all([*map(extract_feed_keys, SALES), staged_keys_df])
    )


CHECK_PRIMARY_KEY_SQL = f"""{_WITH_RECORDS},
keys AS (
    SELECT feed AS dataset, {_parsed_sql("fields[1]", ORDERS.fields[0])} AS row_key
    FROM records WHERE feed IN {[layout.name for layout in SALES]}
    UNION ALL
    SELECT 'stg_orders', order_id FROM stg_orders
)
SELECT dataset, row_key, count(*) AS row_count,
    if(row_key IS NULL, 'null_key', 'duplicate') AS problem
FROM keys GROUP BY dataset, row_key HAVING row_key IS NULL OR count(*) > 1
"""
