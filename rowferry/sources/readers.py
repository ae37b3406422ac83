"""Readers for source table snapshots and their change logs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from rowferry.functions.lsn import lsn_to_hex
from rowferry.layouts import Field, Layout, build_schema, stacked_fields
from rowferry.operators.stacking import by_table
from rowferry.sources.tables import StoredTable

LOG_FIELDS = (
    Field("start_lsn", BinaryType()),
    Field("seqval", LongType()),
    Field("op_code", IntegerType()),
    Field("table_name", StringType()),
    Field("commit_time", TimestampNTZType()),
    Field("captured_at", TimestampNTZType()),
)

# Maps the source's CDC metadata columns (LSN, sequence value, operation) to change log columns.
CHANGE_TABLE_COLUMNS = {
    "__$start_lsn": "start_lsn",
    "__$seqval": "seqval",
    "__$operation": "op_code",
}

CATALOG_PREFIX = "catalog:"

# The file list is serialized with every task. If more files than this are needed, all are read.
_MOST_NAMED_FILES = 20_000


class IncrementalExtract(NamedTuple):
    """A table's high watermark and all rows newer than a given watermark, possibly with others."""

    high_watermark: datetime | None
    rows: DataFrame


class Source(ABC):
    """A set of tables that can be read in their declared layouts."""

    @abstractmethod
    def read(self, layout: Layout) -> DataFrame:
        """Return the table's current rows."""

    def high_watermark(self, layout: Layout) -> datetime | None:
        """Return the maximum value of the watermark column, or None if the table is empty."""
        return self.read(layout).agg(F.max(layout.stamp)).first()[0]

    def recent(self, layout: Layout, watermark: datetime | None) -> IncrementalExtract:
        """Return the extract for a watermark load. Override this to avoid a full table scan."""
        return IncrementalExtract(self.high_watermark(layout), self.read(layout))

    def query(self, sql: str, *layouts: Layout) -> DataFrame:
        """Run Spark SQL over the given tables, referenced by placeholder: ``{order_items}``."""
        tables = {layout.folder: self.read(layout) for layout in layouts}
        return tables[layouts[0].folder].sparkSession.sql(sql, **tables)


class FolderSource(Source):
    """A source backed by plain Parquet datasets or stored tables.

    ``location`` is their parent directory, or a path template with a ``{table}`` placeholder.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._template = (
            location if "{table}" in location else location.rstrip("/") + "/{table}"
        )

    def path(self, layout: Layout) -> str:
        return self._template.replace("{table}", layout.folder)

    def read(self, layout: Layout) -> DataFrame:
        return _read_parquet(self._spark, self.path(layout), layout.schema)

    def recent(self, layout: Layout, watermark: datetime | None) -> IncrementalExtract:
        """Return an extract that skips files with no rows newer than the watermark.

        Spark does not use Parquet statistics for TIMESTAMP_NTZ columns. However, the scan that
        computes the high watermark can compute each file's maximum timestamp in the same pass.
        """
        df = self.read(layout)
        file_path = F.col("_metadata.file_path")
        file_stats = (
            df.groupBy(file_path).agg(F.max(layout.stamp).alias("stamp")).dropna()
        )
        max_ts_by_file = dict(
            file_stats.orderBy(F.desc("stamp")).take(_MOST_NAMED_FILES)
        )
        paths = [
            path
            for path, ts in max_ts_by_file.items()
            if watermark is None or ts > watermark
        ]
        if len(paths) < len(max_ts_by_file):
            df = df.where(file_path.isin(paths))
        return IncrementalExtract(max(max_ts_by_file.values(), default=None), df)


class CatalogSource(Source):
    """A source backed by catalog tables. ``names`` is a template with a ``{table}`` placeholder."""

    def __init__(self, spark: SparkSession, names: str):
        self._spark = spark
        self._names = names

    def read(self, layout: Layout) -> DataFrame:
        return self._spark.table(self._names.format(table=layout.folder)).to(
            layout.schema
        )


def log_schema(layouts: Iterable[Layout]) -> StructType:
    """Return the change log schema: CDC metadata columns followed by every table's columns."""
    return build_schema([*LOG_FIELDS, *stacked_fields(layouts)])


def empty_log(spark: SparkSession, layouts: Iterable[Layout]) -> DataFrame:
    """Return an empty change log, which jobs can use to derive their output schema."""
    return spark.range(0).drop("id").to(log_schema(layouts))


def read_log(spark: SparkSession, path: str, layouts: Iterable[Layout]) -> DataFrame:
    return _read_parquet(spark, path, log_schema(layouts))


def read_change_tables(
    spark: SparkSession, locations: Mapping[Layout, str]
) -> DataFrame:
    """Union change tables into one log. Each location is a Parquet path or ``catalog:<name>``.

    A change table has the three ``CHANGE_TABLE_COLUMNS`` and its source table's columns, but no
    commit or capture time. Each union branch has its table name as a literal, so a query for one
    table's window scans only that table, with the window filter pushed down.
    """

    def read_change_table(layout: Layout) -> DataFrame:
        if locations[layout].startswith(CATALOG_PREFIX):
            df = spark.table(locations[layout].removeprefix(CATALOG_PREFIX))
        else:
            df = spark.read.parquet(locations[layout])
        renamed_df = df.withColumnsRenamed(CHANGE_TABLE_COLUMNS)
        return renamed_df.select(*CHANGE_TABLE_COLUMNS.values(), *layout.columns)

    return by_table(locations, read_change_table).to(log_schema(locations))


def read_min_lsns(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the LSN from which each table's log is complete: its highest ``min_lsn``, as hex."""
    min_lsns = (
        spark.read.schema("table_name string, min_lsn binary").parquet(path).dropna()
    )
    return dict(
        min_lsns.groupBy("table_name").agg(lsn_to_hex(F.max("min_lsn"))).collect()
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    table = StoredTable(spark, path)
    if table.exists():
        return table.read().to(schema)
    return spark.read.schema(schema).parquet(path)
