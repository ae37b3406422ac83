"""Access to the directory of sales datasets used by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowferry.layouts import Layout
from rowferry.operators.changes import FLAG_COLUMN, lsn_window
from rowferry.operators.stacking import TableReader, by_table, stack_tables
from rowferry.parallel import run_in_parallel
from rowferry.plans.run import RunOptions
from rowferry.sales import ORDERS, SALES
from rowferry.sources.control import CONTROL_SCHEMA, ControlEntry, parse_control_entries
from rowferry.sources.files import new_scratch_path
from rowferry.sources.readers import FolderSource, read_log
from rowferry.sources.warehouse import Warehouse

# Use a fixed run time so that query results are reproducible.
RUN_TIME = datetime(2025, 4, 1)
OPTIONS = RunOptions(now=RUN_TIME)


class SalesData:
    """A directory with one Parquet dataset ``<name>.parquet`` per table.

    Contains the source tables (``src_*``), previously loaded target tables (``tgt_*``), the
    ``etl_control`` table, the ``change_log`` and its minimum retained LSNs (``log_floor``), a
    staged batch (``stg_orders``) and ``csv_records``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.source = FolderSource(spark, self.path("src_{table}"))
        self.target = FolderSource(spark, self.path("tgt_{table}"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def log(self) -> DataFrame:
        return read_log(self.spark, self.path("change_log"), SALES)

    @cached_property
    def control(self) -> dict[str, ControlEntry]:
        return parse_control_entries(
            self.spark.read.schema(CONTROL_SCHEMA).parquet(self.path("etl_control"))
        )

    @property
    def checkpoints(self) -> dict[str, str | None]:
        return {name: entry.last_processed_lsn for name, entry in self.control.items()}

    @cached_property
    def staged_orders(self) -> DataFrame:
        return self.spark.read.schema(ORDERS.schema.add(FLAG_COLUMN, "string")).parquet(
            self.path("stg_orders")
        )

    def pending(self, layout: Layout) -> DataFrame:
        """Return the change log rows after the table's checkpoint LSN."""
        return lsn_window(self.log, self.control[layout.name].last_processed_lsn)

    def watermark(self, layout: Layout) -> datetime | None:
        return self.control[layout.name].last_watermark

    def records(self, feed: str) -> DataFrame:
        """Return a feed's CSV records, excluding header rows."""
        schema = "file_name string, record_no bigint, feed string, record_text string"
        records_df = self.spark.read.schema(schema).parquet(self.path("csv_records"))
        return records_df.where(f"feed = '{feed}' AND record_no != 1")

    def by_table(
        self, read_table: TableReader, layouts: Sequence[Layout] = SALES
    ) -> DataFrame:
        """Run ``read_table`` per table in parallel and union the results with a ``table_name``."""
        return by_table(layouts, run_in_parallel(self.spark, read_table, layouts).get)

    def empty_warehouse(self, layouts: Sequence[Layout] = SALES) -> Warehouse:
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"), layouts)

    def control_only_warehouse(self) -> Warehouse:
        """Create a warehouse with the control entries and no target tables."""
        warehouse = self.empty_warehouse()
        warehouse.control.replace(self.control.values())
        return warehouse

    def warehouse_of(
        self, seed: FolderSource, layouts: Sequence[Layout] = SALES
    ) -> Warehouse:
        """Create a warehouse with target tables initialized from ``seed``."""
        warehouse = self.empty_warehouse(layouts)
        run_in_parallel(
            self.spark,
            lambda layout: warehouse.target(layout).adopt(
                seed.path(layout), layout.schema
            ),
            layouts,
        )
        return warehouse

    def warehouse(self, layouts: Sequence[Layout] = SALES) -> Warehouse:
        """Create a warehouse with the target tables and control entries from previous loads."""
        warehouse = self.warehouse_of(self.target, layouts)
        warehouse.control.replace(self.control[layout.name] for layout in layouts)
        return warehouse


def union_targets(warehouse: Warehouse) -> DataFrame:
    return stack_tables(
        warehouse.layouts, lambda layout: warehouse.target(layout).read()
    )
