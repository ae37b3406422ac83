"""The warehouse directory holding target, staging, quarantine, report and job state tables."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowferry.layouts import Layout, get_layout, build_schema
from rowferry.sources.control import ControlEntry, ControlTable
from rowferry.sources.files import VersionedDocument
from rowferry.sources.serving import publish_view
from rowferry.sources.tables import StoredTable

# Soft-delete flag for target rows that have been deleted in the source.
IS_DELETED = "is_deleted"


class Warehouse:
    """A collection of stored tables, organized as ``root/schema/table``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layouts: Iterable[Layout],
        control_path: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layouts = tuple(layouts)
        self.control = ControlTable(spark, control_path or f"{self.root}/control")
        self.source_path = f"{self.root}/source"
        self.run_log_path = f"{self.root}/runs"
        self._served_schema = VersionedDocument(spark, f"{self.root}/served_schema")

    def limited_to(self, *layouts: Layout) -> Warehouse:
        """Return a shallow copy of this warehouse restricted to the given tables."""
        warehouse = copy(self)
        warehouse.layouts = layouts
        return warehouse

    def serve(self, schema: str) -> None:
        """Publish each target as the view ``schema.<table>`` in the session's catalog.

        Any job that later changes a target refreshes its view before advancing a checkpoint.
        """
        if not re.fullmatch(r"\w+(\.\w+)?", schema, re.ASCII):
            raise ValueError(f"{schema!r} is not a plain schema name")
        self._served_schema.write(self._served_schema.latest() + 1, json.dumps(schema))
        for layout in self.layouts:
            if self.target(layout).exists():
                self._update_name(layout)

    def layout(self, name: str) -> Layout:
        return get_layout(self.layouts, name)

    def controlled_tables(self) -> dict[Layout, ControlEntry]:
        """Return the control table's entries keyed by layout, in declaration order."""
        entries = {
            self.layout(name): entry for name, entry in self.control.entries().items()
        }
        return {layout: entries[layout] for layout in self.layouts if layout in entries}

    def table(self, schema: str, name: str, key: str | None = None) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{schema}/{name}", key)

    def source(self, layout: Layout) -> StoredTable:
        """Return the source table that a bulk load populates."""
        return StoredTable(self.spark, f"{self.source_path}/{layout.folder}")

    def target(self, layout: Layout) -> StoredTable:
        path = f"{self.root}/target/{layout.folder}"
        return StoredTable(
            self.spark, path, layout.key, partial(self._update_name, layout)
        )

    def live_rows(self, layout: Layout) -> DataFrame:
        """Read a target table, excluding soft-deleted rows."""
        df = self.target(layout).read()
        return df.where(_not_deleted_predicate(df))

    def staging(self, pipeline: str, layout: Layout) -> StoredTable:
        """Return a staging table, isolated per pipeline so that none can merge another's rows."""
        return self.table(f"staging/{pipeline}", layout.folder)

    def quarantine(self, pipeline: str, layout: Layout) -> StoredTable:
        return self.table(f"quarantine/{pipeline}", layout.folder)

    def report(self, name: str) -> StoredTable:
        return self.table("reports", name)

    def publish_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table and read it back."""
        report = self.report(name)
        report.replace(df)
        return report.read()

    def _update_name(self, layout: Layout) -> None:
        if version := self._served_schema.latest():
            target = self.target(layout)
            schema = json.loads(self._served_schema.read(version))
            df = target.read()
            columns = build_schema(
                field for field in layout.fields if field.name in df.columns
            )
            publish_view(
                target, f"{schema}.{layout.name}", columns, _not_deleted_predicate(df)
            )


def _not_deleted_predicate(df: DataFrame) -> str:
    return f"NOT {IS_DELETED}" if IS_DELETED in df.columns else "true"
