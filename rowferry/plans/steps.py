"""Steps shared across jobs. The metrics they return are written to the run log."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowferry.functions.times import timestamp_literal
from rowferry.operators.constraints import find_key_violations
from rowferry.operators.merge import (
    ACTION_COLUMN,
    Batch,
    MergeRule,
    merge_actions,
    apply_actions,
)
from rowferry.plans.run import Metrics
from rowferry.sources.tables import FILE, Notes, StoredTable

_ACTION_METRICS = {
    "insert": "rows_inserted",
    "update": "rows_updated",
    "delete": "rows_deleted",
    "ignore": "rows_ignored",
}


class Sink(Protocol):
    """The destination of a copy: a stored table or a database table."""

    def replace(self, rows: DataFrame) -> int: ...

    def count(self) -> int: ...


def copy_rows(rows: DataFrame, sink: Sink) -> Metrics:
    """Overwrite the sink with ``rows`` and verify that the read and written row counts match."""
    rows_read = sink.replace(rows)
    rows_written = sink.count()
    if rows_written != rows_read:
        raise RuntimeError(f"a copy read {rows_read} rows but wrote {rows_written}")
    return {"rows_read": rows_read, "rows_written": rows_written}


def require_unique_keys(batch: Batch) -> None:
    """Raise if the batch has null or duplicate keys, which a merge would write to the target."""
    violations_df = find_key_violations(
        batch.rows.selectExpr(f"{batch.key} AS row_key")
    )
    if violation := violations_df.orderBy(F.desc("row_count")).first():
        raise ValueError(
            f"{violation.row_count} staged rows have {batch.key} = {violation.row_key}"
        )


def read_staged_batch(staging: StoredTable, key: str) -> Batch:
    return Batch(staging.read(), key, staging.size())


def apply_batch(
    target: StoredTable, batch: Batch, rule: MergeRule, notes: Notes | None = None
) -> Metrics:
    """Merge a batch into a stored table, rewriting the files that contain the batch's keys.

    Merge actions are counted during the write to avoid a separate pass.
    """
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if({ACTION_COLUMN} = '{a}') AS {name}")
        for a, name in _ACTION_METRICS.items()
    ]

    def count_and_apply(actions_df: DataFrame) -> DataFrame:
        return apply_actions(actions_df.observe(observation, *count_exprs))

    metrics = dict.fromkeys(_ACTION_METRICS.values(), 0)
    if batch.size:
        batch = replace(batch, rows=target.with_derived(batch.rows))
        get_actions = partial(merge_actions, batch=batch, rule=rule)
        if target.uses_key_ranges():
            target.rewrite_ranges(
                batch.rows, get_actions, notes, finish=count_and_apply
            )
        else:
            target.rewrite(
                lambda rows: batch.reaches(rows, FILE),
                lambda rows: count_and_apply(get_actions(rows)),
                notes,
            )
        metrics.update(observation.get)
    return {**metrics, "target_rows": target.size()}


def quarantine_rows(quarantine: StoredTable, rows: DataFrame, now: datetime) -> int:
    """Quarantine rows with a timestamp and return the number added. Reruns skip existing rows."""
    if not quarantine.exists():
        return quarantine.replace(
            rows.withColumn("quarantined_at", timestamp_literal(now))
        )
    new_df = rows.subtract(quarantine.read().select(rows.columns))
    return quarantine.append(
        new_df.withColumn("quarantined_at", timestamp_literal(now))
    )
