"""Ingest CSV files and external tables into typed tables, quarantining invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowferry.functions.lsn import lsn_to_binary
from rowferry.layouts import Field, Layout
from rowferry.operators.merge import split_conflicts
from rowferry.operators.records import (
    change_export_fields,
    parse_change_records,
    parse_table_records,
)
from rowferry.operators.rows import conform_to_layout
from rowferry.operators.stacking import union_all
from rowferry.plans.run import Metrics, Reports, RunOptions, start_run
from rowferry.sources.csv import read_csv_files, record_text
from rowferry.sources.files import materialize
from rowferry.sources.readers import log_schema
from rowferry.sources.tables import StoredTable
from rowferry.sources.warehouse import Warehouse

BULK_LOAD = "bulk_load"


def bulk_load(
    folder: str,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    *,
    multi_line: bool = True,
) -> Reports:
    """Overwrite each source table with the CSV files in ``folder/<table>``.

    Identical records are deduplicated. Conflicting records for a key are all quarantined, since
    there is no way to tell which is correct. Check and foreign key constraints are not enforced.
    Load counts are stored in each table's metadata (``notes``).
    """
    with start_run(warehouse, BULK_LOAD, options) as run:

        def load_table(layout: Layout) -> Metrics:
            path = f"{folder}/{layout.folder}"
            raw_df = read_csv_files(
                warehouse.spark, path, layout.fields, multi_line=multi_line
            )
            return _load_records(
                parse_table_records(raw_df, layout, run.now), layout, warehouse
            )

        run.step_each(warehouse.layouts, "load", load_table)
    return run.reports


def ingest_change_export(
    path: str,
    layout: Layout,
    log: StoredTable,
    quarantine: StoredTable,
    *,
    multi_line: bool = True,
) -> Metrics:
    """Overwrite ``log`` with the distinct valid records from a CSV export of a table's changes.

    The result is a log that the CDC load can read. Exports have no commit or capture timestamps.
    """
    fields = change_export_fields(layout)
    raw_df = read_csv_files(log.spark, path, fields, multi_line=multi_line)
    valid_df, rejected_df, metrics = _split_valid_and_rejected(
        parse_change_records(raw_df, layout), fields
    )
    quarantine.replace(rejected_df)
    log_df = valid_df.distinct().withColumns(
        {
            "start_lsn": lsn_to_binary(F.col("start_lsn")),
            "table_name": F.lit(layout.name),
        }
    )
    return {**metrics, "rows_loaded": log.replace(log_df.to(log_schema([layout])))}


def import_table(
    source_df: DataFrame,
    column_mapping: Mapping[str, str],
    layout: Layout,
    table: StoredTable,
    quarantine: StoredTable,
    now: datetime,
) -> Metrics:
    """Overwrite ``table`` with the rows of an external table that conform to ``layout``."""
    conformed_df = conform_to_layout(source_df, layout, now, column_mapping)
    valid_df = conformed_df.where("failed_column IS NULL").select(layout.columns)
    rejected_df = conformed_df.where("failed_column IS NOT NULL")
    return {
        "rows_quarantined": quarantine.replace(rejected_df),
        "rows_loaded": table.replace(valid_df),
    }


def _load_records(
    parsed_df: DataFrame, layout: Layout, warehouse: Warehouse
) -> Metrics:
    valid_df, rejected_df, metrics = _split_valid_and_rejected(parsed_df, layout.fields)
    deduplicated, conflicts_df = split_conflicts(valid_df, layout.key)
    quarantined_df = union_all(
        [rejected_df, conflicts_df.withColumn("reason", F.lit("key_conflict"))]
    )
    metrics["rows_quarantined"] = warehouse.quarantine(BULK_LOAD, layout).replace(
        quarantined_df
    )
    return {
        **metrics,
        "rows_loaded": warehouse.source(layout).replace(
            deduplicated.rows, notes=metrics
        ),
    }


def _split_valid_and_rejected(
    parsed_df: DataFrame, fields: Sequence[Field]
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return valid rows, rejected records and record counts, parsing the files only once."""
    observation = Observation()
    counts = (
        F.count("*").alias("records_read"),
        F.count("reason").alias("records_rejected"),
    )
    materialized_df = materialize(
        parsed_df.observe(observation, *counts), "typed-records"
    )
    valid_df = materialized_df.where("reason IS NULL").select(
        [field.name for field in fields]
    )
    rejected_df = materialized_df.where("reason IS NOT NULL").select(
        "file_name",
        record_text("original", fields).alias("record_text"),
        "reason",
        "column_name",
    )
    return valid_df, rejected_df, dict(observation.get)
