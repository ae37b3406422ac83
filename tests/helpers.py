"""Test helpers for building synthetic rows, change logs and warehouses."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.layouts import Layout
from rowferry.operators.changes import BEFORE_UPDATE, DELETE, INSERT, UPDATE
from rowferry.plans.full_load import full_load_with_baseline
from rowferry.plans.run import RunOptions
from rowferry.sales import SALES
from rowferry.sources.frames import create_small_df
from rowferry.sources.readers import Source, log_schema
from rowferry.sources.warehouse import Warehouse

START = datetime(2025, 3, 1)
OPTIONS = RunOptions(now=datetime(2025, 4, 1), retry_wait=0)


def customer(key: int, **values) -> dict:
    return {
        "customer_id": key,
        "customer_name": f"name {key}",
        "email": None,
        "city": "Ashford",
        "state": None,
        **values,
    }


def make_product(key: int, **values) -> dict:
    return {
        "product_id": key,
        "product_name": f"item {key}",
        "category": "Tools",
        "price": Decimal(5),
        **values,
    }


def order(key: int, **values) -> dict:
    return {
        "order_id": key,
        "customer_id": 1,
        "order_date": START,
        "status": "Placed",
        "total_amount": Decimal(10),
        **values,
    }


def line(key: int, **values) -> dict:
    return {
        "order_item_id": key,
        "order_id": 1,
        "product_id": 1,
        "quantity": 2,
        "unit_price": Decimal(5),
        **values,
    }


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return create_small_df(
        spark,
        [[row.get(name) for name in schema.names] for row in rows],
        schema.toDDL(),
    )


def collect_by_key(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[0]: row.asDict() for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def assert_equals_sql(result: pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match a DuckDB query over ``data_dir``."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {query}")
    connection.register("actual", result)

    def get_schema(table):
        return [row[:2] for row in connection.sql(f"DESCRIBE {table}").fetchall()]

    assert get_schema("actual") == get_schema("expected")
    assert connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
    assert connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


class FakeSource(Source):
    """In-memory source for tests. Each write is timestamped and logged as one transaction."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.tables: dict[Layout, dict[int, dict]] = {layout: {} for layout in SALES}
        self.log_rows: list[dict] = []
        self.clock = START
        self._position = 2**79

    @property
    def lsn(self) -> str:
        return f"0x{self._position:020X}"

    def insert(self, layout: Layout, *rows: dict) -> None:
        self._begin()
        for seqval, row in enumerate(rows):
            new_row = self.tables[layout][row[layout.key]] = {
                layout.stamp: self.clock,
                **row,
            }
            self._log(layout, INSERT, new_row, seqval)

    def update(self, layout: Layout, key: int, **values) -> None:
        self._begin()
        old_row = self.tables[layout][key]
        new_row = self.tables[layout][key] = {
            **old_row,
            layout.stamp: self.clock,
            **values,
        }
        self._log(layout, BEFORE_UPDATE, old_row)
        self._log(layout, UPDATE, new_row)

    def delete(self, layout: Layout, key: int) -> None:
        self._begin()
        self._log(layout, DELETE, self.tables[layout].pop(key))

    def read(self, layout: Layout) -> DataFrame:
        return make_df(
            self.spark, self.tables[layout].values(), layout.schema
        ).coalesce(1)

    def log(self, rows: Iterable[dict] | None = None) -> DataFrame:
        log_rows = self.log_rows if rows is None else rows
        return make_df(self.spark, log_rows, log_schema(SALES)).coalesce(2)

    def copied_to(self, root: Path, *layouts: Layout) -> Warehouse:
        """Return a warehouse with a full load of ``layouts``, checkpointed at the current LSN."""
        warehouse = Warehouse(self.spark, str(root), layouts)
        full_load_with_baseline(self, self.log(), warehouse, OPTIONS, still=True)
        return warehouse

    def assert_copied(self, warehouse: Warehouse) -> None:
        for layout in warehouse.layouts:
            target_df = warehouse.live_rows(layout).select(layout.columns)
            assert collect_by_key(target_df) == self.tables[layout]

    def _begin(self) -> None:
        self._position += 1
        self.clock += timedelta(minutes=1)

    def _log(self, layout: Layout, op_code: int, image: dict, seqval: int = 0) -> None:
        position = {
            "start_lsn": self._position.to_bytes(10),
            "seqval": seqval,
            "op_code": op_code,
        }
        timestamps = {"commit_time": self.clock, "captured_at": self.clock}
        self.log_rows.append(
            {**position, "table_name": layout.name, **timestamps, **image}
        )
