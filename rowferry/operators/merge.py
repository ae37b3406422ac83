"""Merge a staged batch into a target table by key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rowferry.operators.changes import FLAG_COLUMN
from rowferry.operators.joins import can_broadcast, skew_join
from rowferry.sources.files import materialize

ACTION_COLUMN = "action"

_KEYS_PER_BLOCK = 4096
_MATCHED = "_found IS NOT NULL"


@dataclass(frozen=True)
class MergeRule:
    """Maps each change flag to its ``(when matched, when not matched)`` merge actions."""

    by_flag: Mapping[str, tuple[str, str]]
    otherwise: tuple[str, str] = ("ignore", "ignore")

    def action(self, match_condition: str) -> Column:
        """Return a staged row's action, given a SQL condition for whether its key is matched."""

        def action_sql(actions: tuple[str, str]) -> str:
            return f"if({match_condition}, '{actions[0]}', '{actions[1]}')"

        sql = action_sql(self.otherwise)
        for flag, actions in self.by_flag.items():
            sql = f"if({FLAG_COLUMN} = '{flag}', {action_sql(actions)}, {sql})"
        return F.expr(sql)

    def considered(self, staged: DataFrame) -> DataFrame:
        """Filter to the flags this rule handles, or drop the flag column if it uses no flags."""
        if self.by_flag:
            return staged.where(F.col(FLAG_COLUMN).isin(*self.by_flag))
        return staged.drop(FLAG_COLUMN)


UPSERT = MergeRule({}, otherwise=("update", "insert"))
"""Update or insert every staged row, ignoring flags. Never deletes."""

STRICT = MergeRule(
    {"I": ("ignore", "insert"), "U": ("update", "ignore"), "D": ("delete", "ignore")}
)
"""Apply inserts only to unmatched keys, and updates and deletes only to matched keys."""

CONVERGENT = MergeRule(
    {"I": ("update", "insert"), "U": ("update", "insert"), "D": ("delete", "ignore")}
)
"""Upsert inserts and updates, and apply deletes, so a key's prior state does not matter."""


@dataclass(frozen=True)
class Batch:
    """Staged rows that are unique by ``key``. ``size`` is an upper bound on the row count."""

    rows: DataFrame
    key: str
    size: int

    def where(self, condition: Column | str) -> Batch:
        return Batch(self.rows.where(condition), self.key, self.size)

    def reaches(self, target: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns`` from the target rows that match a batch key.

        Large batches join on key blocks to minimize the shuffle, so nearby keys may also match.
        """
        if can_broadcast(self.size):
            keys = F.broadcast(self.rows.select(self.key))
            return target.join(keys, self.key, "left_semi").select(*columns)
        block_sql = f"{self.key} DIV {_KEYS_PER_BLOCK} AS _block"
        blocks = self.rows.selectExpr(block_sql).distinct()
        return (
            target.selectExpr(block_sql, *columns)
            .distinct()
            .join(blocks, "_block", "left_semi")
        )


def merge(target: DataFrame, batch: Batch, rule: MergeRule) -> DataFrame:
    """Return the result of merging ``batch`` into ``target``."""
    return apply_actions(merge_actions(target, batch, rule))


def merge_actions(target: DataFrame, batch: Batch, rule: MergeRule) -> DataFrame:
    """Return the retained target rows (action ``keep``) and every staged row with its action.

    In both strategies, a staged row supersedes all target rows with the same key, and null keys
    never match.
    """
    strategy = (
        _actions_by_broadcast if can_broadcast(batch.size) else _actions_by_sorting
    )
    return strategy(target, batch.rows, batch.key, rule)


def _actions_by_broadcast(
    target: DataFrame, staged: DataFrame, key: str, rule: MergeRule
) -> DataFrame:
    """Compute merge actions by broadcasting the batch keys to avoid a shuffle."""
    matched_keys = F.broadcast(
        target.select(key).join(F.broadcast(staged.select(key)), key, "left_semi")
    )
    matched = staged.join(matched_keys, key, "left_semi").withColumn(
        ACTION_COLUMN, rule.action("true")
    )
    unmatched = staged.join(matched_keys, key, "left_anti").withColumn(
        ACTION_COLUMN, rule.action("false")
    )
    superseding = staged.withColumn(ACTION_COLUMN, rule.action("true")).where(
        f"{ACTION_COLUMN} != 'ignore'"
    )
    retained = target.join(F.broadcast(superseding.select(key)), key, "left_anti")
    labelled = retained.select(*target.columns, F.lit("keep").alias(ACTION_COLUMN))
    return labelled.union(matched.union(unmatched).select(labelled.columns))


def _actions_by_sorting(
    target: DataFrame, staged: DataFrame, key: str, rule: MergeRule
) -> DataFrame:
    """Compute merge actions by range-partitioning target and staged rows in a single shuffle.

    A join would hash-partition the keys, causing every later batch to touch every file.
    """
    action_columns = {
        "_if_matched": rule.action("true"),
        "_if_unmatched": rule.action("false"),
    }
    staged_actions = staged.withColumns(action_columns).select(
        *target.columns, *action_columns
    )
    combined = target.unionByName(
        staged_actions, allowMissingColumns=True
    ).repartitionByRange(key)

    key_window = Window.partitionBy(key)
    is_target_row = F.isnull("_if_matched")
    is_matched = F.isnotnull(key) & F.bool_or(is_target_row).over(key_window)
    is_superseded = is_matched & (
        F.count_if(F.col("_if_matched") != "ignore").over(key_window) > 0
    )
    action = (
        F.when(is_target_row, F.when(~is_superseded, "keep"))
        .when(is_matched, F.col("_if_matched"))
        .otherwise(F.col("_if_unmatched"))
    )
    return combined.select(*target.columns, action.alias(ACTION_COLUMN)).where(
        F.isnotnull(ACTION_COLUMN)
    )


def apply_actions(actions: DataFrame) -> DataFrame:
    return actions.where(f"{ACTION_COLUMN} IN ('keep', 'insert', 'update')").drop(
        ACTION_COLUMN
    )


def key_versions(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, with ``is_conflict`` set if the key has differing rows.

    Comparing min and max allows partial aggregation, so no task needs all of a key's rows.
    """
    values = F.struct(*(name for name in df.columns if name != key))
    min_max = df.groupBy(key).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return min_max.selectExpr(key, "least.*", "least != greatest AS is_conflict")


def split_conflicts(df: DataFrame, key: str) -> tuple[Batch, DataFrame]:
    """Split rows into a deduplicated batch and the distinct conflicting rows.

    Exact duplicates are dropped. Differing rows with the same key are conflicts because there is
    no tiebreaker. Rows with a null key also count as conflicts.
    """
    observation = Observation()
    versions = key_versions(df.where(F.isnotnull(key)), key)
    counts = (F.count("*").alias("keys"), F.count_if("is_conflict").alias("disputed"))
    versions = materialize(versions.observe(observation, *counts), "key-versions")
    deduped = Batch(
        versions.where("NOT is_conflict").select(df.columns),
        key,
        observation.get["keys"],
    )
    conflict_keys = versions.where("is_conflict").select(key)
    conflicts = skew_join(
        df, conflict_keys, [key], "left_semi", right_size=observation.get["disputed"]
    )
    return deduped, conflicts.unionByName(df.where(F.isnull(key))).distinct()


def preview_merge(target: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Return the action that each of the three merge rules would take for every staged key."""
    value_columns = [name for name in target.columns if name != key]
    payload = F.struct(*value_columns)
    flagged_payload = F.when(
        F.col(FLAG_COLUMN).isin(*STRICT.by_flag), F.struct(FLAG_COLUMN, *value_columns)
    )
    key_stats = staged.groupBy(key).agg(
        F.count("*").alias("staged_rows"),
        (F.min(payload) != F.max(payload)).alias("rows_differ"),
        (F.min(flagged_payload) != F.max(flagged_payload)).alias("flagged_rows_differ"),
        F.min(flagged_payload)[FLAG_COLUMN].alias(FLAG_COLUMN),
    )

    def resolve_action(rule: MergeRule, conflict_column: str) -> Column:
        return F.when(F.col(conflict_column), "conflict").otherwise(
            rule.action(_MATCHED)
        )

    return key_stats.join(
        _found(target, staged.select(key).distinct(), key), key, "left"
    ).select(
        key,
        "staged_rows",
        F.expr(_MATCHED).alias("matched"),
        resolve_action(UPSERT, "rows_differ").alias("upsert_action"),
        resolve_action(STRICT, "flagged_rows_differ").alias("strict_action"),
        resolve_action(CONVERGENT, "flagged_rows_differ").alias("convergent_action"),
    )


def _found(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return target.selectExpr(key, "true AS _found").join(keys, key, "left_semi")
