"""Versioned copy-on-write Parquet tables with atomic commits.

Spark cannot merge into plain Parquet, and overwriting a directory that the same job reads destroys
the data. Each write therefore goes to a new directory and then commits a manifest of the table's
files. A job that fails before the commit leaves the table unchanged, readers keep the snapshot
they opened, and unaffected files are not copied.

A keyed table is stored as one directory per key range, so a batch's keys can be used to prune the
directories it does not affect.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from posixpath import basename, dirname
from urllib.parse import unquote, urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.sources.files import VersionedDocument, new_scratch_path
from rowferry.sources.key_ranges import (
    MIN_BOUNDARY,
    RANGE_COLUMN,
    sample_range_boundaries,
    in_ranges,
    range_rows,
    with_key_range,
)

Transform = Callable[[DataFrame], DataFrame]
Notes = Mapping[str, str | int]

FILE = "_file"

# Tables with at most this many files are fully rewritten, since file pruning would cost as much.
_FEW_FILES = 4

# A range is split when a batch finds that it exceeds its target size by this factor.
_OVERGROWN = 3


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType
    files: list[str] = field(default_factory=list)
    whole_folders: list[str] = field(default_factory=list)
    rows: int | None = 0
    partition_by: str | None = None
    notes: Notes = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None
    cuts: list[int] = field(default_factory=lambda: [MIN_BOUNDARY])

    def only(self, files: Collection[str]) -> _Version:
        """Return a copy of this version restricted to the given files."""
        partial_dirs = {dirname(file) for file in self.files if file not in files}
        complete_dirs = [
            path for path in self.whole_folders if path not in partial_dirs
        ]
        return replace(self, files=sorted(files), whole_folders=complete_dirs)

    def paths(self) -> list[str]:
        """Return scan paths, using a directory if all its files are current, which is far faster."""
        dirs = set(self.whole_folders)
        return self.whole_folders + [
            file for file in self.files if dirname(file) not in dirs
        ]


class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    A write can include ``notes``, small metadata values committed atomically with the data. Jobs
    use them to track which batch has already been applied. ``key`` is the integer column used for
    range partitioning, and ``on_change`` is called after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        on_change: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._key = key
        self._on_change = on_change
        self._versions = VersionedDocument(spark, f"{path}/_versions")

    def version(self) -> int:
        """Return the version number, incremented by each commit, or 0 if there is no table yet."""
        return self._versions.latest()

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not affect the DataFrame."""
        return self._scan(self._current())

    def read_ranges(self, keys: DataFrame) -> DataFrame:
        """Return the current rows of the key ranges that cover the given keys."""
        return self._scan(self._part_for(self._current(), keys))

    def paths(self) -> list[str]:
        """Return the file and directory paths that make up the current snapshot."""
        return self._current().paths()

    def uses_key_ranges(self) -> bool:
        return self._key is not None and not self._current().partition_by

    def with_derived(self, rows: DataFrame) -> DataFrame:
        """Add any of the table's derived columns that are missing from ``rows``."""
        return _with_derived_columns(rows, self._current().derived)

    def count(self) -> int:
        """Count the rows in the current data files."""
        return self.read().count()

    def size(self) -> int:
        """Return the row count from the manifest, or run a Spark job if adopted files remain."""
        row_count = self._current().rows
        return self.count() if row_count is None else row_count

    def notes(self) -> Notes:
        return self._current().notes

    def create(self, schema: StructType) -> StoredTable:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(_Version(1, schema))
        return self

    def adopt(self, path: str, schema: StructType) -> StoredTable:
        """Create the table from the existing Parquet files at ``path``, without modifying them."""
        self._publish(_Version(1, schema, self._files_in(path, schema), rows=None))
        return self

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        notes: Notes | None = None,
    ) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        empty = _Version(self.version(), rows.schema, partition_by=partition_by)
        return self._fill(empty, rows, notes)

    def reshape(
        self,
        rows: DataFrame,
        *,
        derived: Mapping[str, str] | None = None,
        partition_by: str | None = None,
        notes: Notes | None = None,
    ) -> int:
        """Overwrite the table with ``rows``, preserving notes, derived columns and partitioning.

        ``derived`` maps additional columns to the SQL expressions that compute them when they are
        missing from the input. ``partition_by`` is a column to partition by instead of the key.
        """
        old = self._current()
        derived = {**old.derived, **(derived or {})}
        partition_by = partition_by or old.partition_by
        rows = _with_derived_columns(rows, derived)
        if partition_by:
            # Including the key spreads a large partition across multiple tasks.
            rows = rows.repartitionByRange(*filter(None, (partition_by, self._key)))
        empty = _Version(
            old.number, rows.schema, partition_by=partition_by, derived=derived
        )
        return self._fill(empty, rows, {**old.notes, **(notes or {})})

    def append(self, rows: DataFrame) -> int:
        """Append rows, matching columns by name, and return the number of rows written."""
        return self._extend(self._current(), rows, None)

    def rewrite(
        self, row_filter: Transform, transform: Transform, notes: Notes | None = None
    ) -> None:
        """Rewrite the files that contain affected rows, applying ``transform`` to all their rows.

        ``row_filter`` selects the affected rows and must preserve the extra ``FILE`` column. Only
        the columns it references are read from unaffected files.
        """
        version = self._current()
        touched = self._touched_files(version, row_filter)
        old_df = self._scan(version.only(touched))
        retained = version.only(set(version.files) - touched)
        retained_count = (
            (version.rows and version.rows - old_df.count()) if retained.files else 0
        )
        self._extend(replace(retained, rows=retained_count), transform(old_df), notes)

    def rewrite_ranges(
        self,
        keys: DataFrame,
        transform: Transform,
        notes: Notes | None = None,
        finish: Transform | None = None,
    ) -> None:
        """Rewrite the key ranges that cover ``keys``, applying ``transform`` to all their rows.

        Oversized ranges are split during the rewrite, as is a table that has no ranges yet.
        ``finish`` is applied after the last shuffle, where each row is processed exactly once.
        """
        version, key = self._current(), self._key
        touched = self._part_for(version, keys)
        old_df = self._scan(touched)
        retained = version.only(set(version.files).difference(touched.files))

        all_keys = old_df.selectExpr(key, "true AS is_old").union(
            keys.selectExpr(key, "false")
        )
        by_range = with_key_range(all_keys, key, version.cuts).groupBy(RANGE_COLUMN)
        range_counts = by_range.agg(F.count_if("is_old"), F.count("*")).collect()
        retained_count = (
            (version.rows or 0) - sum(n_old for _, n_old, _ in range_counts)
            if retained.files
            else 0
        )

        target_size = range_rows(retained_count + sum(n for _, _, n in range_counts))
        oversized = {
            boundary: n
            for boundary, _, n in range_counts
            if n > _OVERGROWN * target_size
        }
        keys_to_split = all_keys.where(in_ranges(key, version.cuts, oversized)).select(
            key
        )
        boundaries = sorted(
            {
                *version.cuts,
                *sample_range_boundaries(
                    keys_to_split, sum(oversized.values()), target_size
                ),
            }
        )
        self._extend(
            replace(retained, rows=retained_count, key=key, cuts=boundaries),
            transform(old_df),
            notes,
            finish,
        )

    def superseded_files(self) -> list[str]:
        """List files left by old versions or failed writes, safe to delete if the table is idle."""
        version = self._current()
        all_files = self._files_in(self.path, version.schema)
        return sorted(set(all_files).difference(version.files))

    def _part_for(self, version: _Version, keys: DataFrame) -> _Version:
        if len(version.cuts) == 1:
            return version
        boundaries = (
            with_key_range(keys, version.key, version.cuts)
            .select(RANGE_COLUMN)
            .distinct()
            .collect()
        )
        dirs = {f"{RANGE_COLUMN}={boundary}" for (boundary,) in boundaries}
        return version.only(
            {file for file in version.files if basename(dirname(file)) in dirs}
        )

    def _touched_files(self, version: _Version, row_filter: Transform) -> set[str]:
        if len(version.files) <= (0 if version.partition_by else _FEW_FILES):
            return set(version.files)
        df = self._scan(version).withColumn(FILE, F.col("_metadata.file_path"))
        touched = {
            _uri_to_path(uri)
            for (uri,) in row_filter(df).select(FILE).distinct().collect()
        }
        if not touched.issubset(version.files):
            raise RuntimeError(
                f"files were read that the table at {self.path} does not list"
            )
        return touched

    def _fill(self, empty: _Version, rows: DataFrame, notes: Notes | None) -> int:
        if self._key and not empty.partition_by:
            keys = rows.select(self._key)
            row_count = keys.count()
            boundaries = sorted(
                {
                    MIN_BOUNDARY,
                    *sample_range_boundaries(keys, row_count, range_rows(row_count)),
                }
            )
            empty = replace(empty, key=self._key, cuts=boundaries)
        return self._extend(empty, rows, notes)

    def _extend(
        self,
        base: _Version,
        rows: DataFrame,
        notes: Notes | None,
        finish: Transform | None = None,
    ) -> int:
        """Write ``rows`` and commit a version containing the new files and those of ``base``."""
        next_version = base.number + 1
        observation = Observation()
        output_dir = f"{self.path}/write=v{next_version}-{uuid4().hex[:8]}"
        rows = _with_derived_columns(rows, base.derived)
        columns = base.schema.names
        if base.key and len(base.cuts) > 1:
            rows = with_key_range(rows, base.key, base.cuts).hint(
                "rebalance", RANGE_COLUMN
            )
            columns = [*columns, RANGE_COLUMN]
        elif base.key:
            output_dir = f"{output_dir}/{RANGE_COLUMN}={MIN_BOUNDARY}"
        rows = (finish(rows) if finish else rows).select(columns)
        observed_df = rows.observe(observation, F.expr("count(*) AS rows"))
        if RANGE_COLUMN in columns:
            observed_df.sortWithinPartitions(RANGE_COLUMN, base.key).write.parquet(
                output_dir, partitionBy=RANGE_COLUMN
            )
        else:
            observed_df.write.parquet(output_dir, partitionBy=base.partition_by)
        row_count = observation.get["rows"]
        new_files = self._files_in(output_dir, base.schema) if row_count else []
        self._publish(
            replace(
                base,
                number=next_version,
                files=base.files + new_files,
                whole_folders=base.whole_folders + sorted(set(map(dirname, new_files))),
                rows=None if base.rows is None else base.rows + row_count,
                notes={**base.notes, **(notes or {})},
            )
        )
        return row_count

    def _scan(self, version: _Version) -> DataFrame:
        reader = self.spark.read.schema(version.schema)
        paths = version.paths()
        if not version.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.path)
            .parquet(*paths)
            .select(version.schema.names)
        )

    def _files_in(self, path: str, schema: StructType) -> list[str]:
        uris = (
            self.spark.read.schema(schema)
            .parquet(path, recursiveFileLookup=True)
            .inputFiles()
        )
        return sorted(_uri_to_path(uri) for uri in uris)

    def _current(self) -> _Version:
        version_number = self.version()
        if not version_number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        manifest = json.loads(self._versions.read(version_number))
        return _Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _publish(self, version: _Version) -> None:
        manifest = {**vars(version), "schema": version.schema.jsonValue()}
        self._versions.write(version.number, json.dumps(manifest))
        if self._on_change:
            self._on_change()


def create_scratch_table(rows: DataFrame, prefix: str) -> StoredTable:
    """Write rows to a table in the shared scratch directory, for jobs that need the row count."""
    table = StoredTable(rows.sparkSession, new_scratch_path(rows.sparkSession, prefix))
    table.replace(rows)
    return table


def _with_derived_columns(rows: DataFrame, derived: Mapping[str, str]) -> DataFrame:
    missing = {
        name: F.expr(sql) for name, sql in derived.items() if name not in rows.columns
    }
    return rows.withColumns(missing) if missing else rows


def _uri_to_path(uri: str) -> str:
    """Normalize a file URI. Spark reports escaped URIs in several forms but reads plain paths."""
    parts = urlparse(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"
