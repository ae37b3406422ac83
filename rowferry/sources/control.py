"""ETL control table that stores load checkpoints, with one row per replicated table."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.files import VersionedDocument

SUCCESS = "SUCCESS"
BASELINE = "CDC_BASELINE"

CONTROL_SCHEMA = (
    "table_name string, last_watermark timestamp_ntz, last_processed_lsn string, "
    "last_run_status string, last_run_time timestamp_ntz, column_list string"
)


@dataclass(frozen=True)
class ControlEntry:
    """The replication state of one table.

    ``last_watermark`` is the watermark load's checkpoint and ``last_processed_lsn`` the CDC load's;
    neither load updates the other's. ``column_list`` names the columns that the CDC load copies.
    ``open_lsn`` is the upper bound of a CDC window that has started but is not yet checkpointed.
    ``may_be_ahead`` is set when a stream or a copy of a live source has written to the target,
    which may therefore contain changes past the checkpoint. It stays set because the change log's
    lag behind that copy is unknown.
    """

    table_name: str
    last_watermark: datetime | None
    last_processed_lsn: str | None
    last_run_status: str | None
    last_run_time: datetime | None
    column_list: str
    open_lsn: str | None = None
    may_be_ahead: bool = False


def parse_control_entries(control_df: DataFrame) -> dict[str, ControlEntry]:
    """Collect an external control table into entries keyed by table name."""
    return {
        row.table_name: ControlEntry(**row.asDict()) for row in control_df.collect()
    }


class ControlTable:
    """A control table stored as JSON Lines, so advancing a checkpoint needs no Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._revisions = VersionedDocument(spark, path)
        self._lock = Lock()

    def exists(self) -> bool:
        return self._revisions.latest() > 0

    def read(self) -> DataFrame:
        return self._spark.read.schema(CONTROL_SCHEMA).json(
            self._revisions.path(self._number())
        )

    def entries(self) -> dict[str, ControlEntry]:
        return self._load(self._number())

    def replace(self, entries: Iterable[ControlEntry]) -> None:
        with self._lock:
            self._store(self._revisions.latest() + 1, entries)

    def put(self, entry: ControlEntry) -> None:
        """Upsert the entry for one table."""
        with self._lock:
            version = self._revisions.latest()
            entries = self._load(version) if version else {}
            self._store(version + 1, {**entries, entry.table_name: entry}.values())

    def mark_ahead(self, table: str) -> None:
        self._update(table, may_be_ahead=True)

    def list_columns(self, table: str, column_list: str) -> None:
        self._update(table, column_list=column_list)

    def open_window(self, table: str, lsn: str) -> None:
        """Record the end LSN of the CDC window that is about to be merged."""
        self._update(table, open_lsn=lsn)

    def advance_lsn(self, table: str, lsn: str, now: datetime) -> ControlEntry:
        return self._update(
            table,
            last_processed_lsn=lsn,
            open_lsn=None,
            last_run_status=SUCCESS,
            last_run_time=now,
        )

    def advance_watermark(self, table: str, watermark: datetime, now: datetime) -> None:
        self._update(
            table, last_watermark=watermark, last_run_status=SUCCESS, last_run_time=now
        )

    def _update(self, table: str, **updates) -> ControlEntry:
        with self._lock:
            version = self._number()
            entries = self._load(version)
            if table not in entries:
                raise ValueError(f"the control table has no row for {table!r}")
            updated_entry = replace(entries[table], **updates)
            if updated_entry != entries[table]:
                self._store(version + 1, {**entries, table: updated_entry}.values())
            return updated_entry

    def _number(self) -> int:
        version = self._revisions.latest()
        if not version:
            raise FileNotFoundError(f"there is no control table at {self._path}")
        return version

    def _load(self, version: int) -> dict[str, ControlEntry]:
        entries = {}
        for line in self._revisions.read(version).splitlines():
            row = json.loads(line)
            for name in ("last_watermark", "last_run_time"):
                row[name] = row[name] and datetime.fromisoformat(row[name])
            entries[row["table_name"]] = ControlEntry(**row)
        return entries

    def _store(self, version: int, entries: Iterable[ControlEntry]) -> None:
        lines = [
            json.dumps(asdict(entry), default=datetime.isoformat) + "\n"
            for entry in entries
        ]
        self._revisions.write(version, "".join(lines))
