"""Shared DuckDB SQL fragments for the queries' expected results."""

from __future__ import annotations

from collections.abc import Iterable

from rowferry.layouts import Layout, stacked_fields
from rowferry.sales import ORDER_ITEMS, ORDERS, SALES

VALUE_COLUMNS = ", ".join(field.name for field in stacked_fields(SALES))
UNION_COLUMNS = f"table_name, row_key, {VALUE_COLUMNS}"
ORDER_COLUMNS = ", ".join(ORDERS.columns)
ORDER_ITEM_COLUMNS = ", ".join(ORDER_ITEMS.columns)
KEY_COLUMNS = "table_name, row_key"
NEWEST_FIRST = "start_lsn DESC, seqval DESC, op_code DESC"
NOW = "TIMESTAMP '2025-04-01'"
MAX_LSN_SUBQUERY = "(SELECT coalesce(max('0x' || hex(start_lsn)), '0x' || repeat('0', 20)) FROM change_log)"


def utf16_length_sql(expr: str) -> str:
    return rf"(length({expr}) + length(regexp_replace({expr}, '[\x{{0}}-\x{{FFFF}}]', '', 'g')))"


def time_text(time: str) -> str:
    return f"strftime({time}, '%Y-%m-%d %H:%M:%S.%g')"


def union_by_name(selects: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(selects)


def latest(relation: str, partition_by: str = KEY_COLUMNS) -> str:
    """Build SQL that selects the latest change log row in each partition."""
    is_latest = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {NEWEST_FIRST}) = 1"
    )
    return f"FROM {relation} QUALIFY {is_latest}"


def net_changes_sql(changes: str, window: str = KEY_COLUMNS) -> str:
    """Build SQL for the net change per key and window, with its type in ``cdc_operation``."""
    return f"""
        SELECT *,
            CASE WHEN op_code = 1 THEN 'D' WHEN first_op = 2 THEN 'I' ELSE 'U' END AS cdc_operation
        FROM (
            SELECT *, first_value(op_code) OVER (
                PARTITION BY {window} ORDER BY start_lsn, seqval, op_code) AS first_op
            {latest(changes, window)}
        )
        WHERE NOT (first_op = 2 AND op_code = 1)"""


def strict_merge_sql(target: str, batch: str) -> str:
    """Build SQL that applies matched deletes, matched updates and unmatched inserts to a target."""
    return f"""
        SELECT {UNION_COLUMNS} FROM {target}
            ANTI JOIN (FROM {batch} WHERE cdc_operation IN ('U', 'D')) USING ({KEY_COLUMNS})
        UNION ALL
        SELECT {UNION_COLUMNS} FROM {batch} SEMI JOIN {target} USING ({KEY_COLUMNS}) WHERE cdc_operation = 'U'
        UNION ALL
        SELECT {UNION_COLUMNS} FROM {batch} ANTI JOIN {target} USING ({KEY_COLUMNS}) WHERE cdc_operation = 'I'"""


def _union_tables_sql(prefix: str) -> str:
    union_sql = union_by_name(
        f"SELECT '{t.name}' AS table_name, {t.key} AS row_key, * FROM {prefix}_{t.folder}"
        for t in SALES
    )
    return f"SELECT {UNION_COLUMNS} FROM ({union_sql})"


def _log_rows_sql(layout: Layout) -> str:
    return f"""
        SELECT DISTINCT '0x' || hex(start_lsn) AS start_lsn, seqval, op_code, commit_time,
            captured_at, table_name, {layout.key} AS row_key, {", ".join(layout.columns)}
        FROM change_log WHERE table_name = '{layout.name}' AND {layout.key} IS NOT NULL"""


WITH_TABLES = f"""
WITH RECURSIVE
names AS (SELECT unnest({[layout.name for layout in SALES]}) AS table_name),
source AS ({_union_tables_sql("src")}),
target AS ({_union_tables_sql("tgt")}),
sides AS (SELECT 'source' AS side, * FROM source UNION ALL SELECT 'target', * FROM target),
keyed AS ({union_by_name(map(_log_rows_sql, SALES))}),
changes AS (FROM keyed WHERE op_code IN (1, 2, 4)),
pending AS (
    SELECT changes.* FROM changes JOIN etl_control USING (table_name)
    WHERE start_lsn > last_processed_lsn
),
last_pending AS ({latest("pending")}),
net_pending AS ({net_changes_sql("pending")}),
converged AS (
    SELECT {UNION_COLUMNS} FROM target ANTI JOIN last_pending USING ({KEY_COLUMNS})
    UNION ALL
    SELECT {UNION_COLUMNS} FROM last_pending WHERE op_code != 1
),
stamped AS (
    SELECT source.* FROM source JOIN etl_control USING (table_name)
    WHERE last_watermark IS NULL OR modified_date > last_watermark
),
upserted AS (FROM target ANTI JOIN stamped USING ({KEY_COLUMNS}) UNION ALL FROM stamped)
"""
"""CTEs for the unioned tables and the intermediate results shared by several queries."""


def key_diff_sql(target: str) -> str:
    """Build SQL for keys that differ between the source and ``target``, with the ``difference``."""
    return f"""
        SELECT {KEY_COLUMNS}, if(count(*) = 2, 'different', any_value(kind)) AS difference
        FROM (
            SELECT {KEY_COLUMNS}, 'missing' AS kind FROM (FROM source EXCEPT FROM {target})
            UNION ALL
            SELECT {KEY_COLUMNS}, 'extra' FROM (FROM {target} EXCEPT FROM source)
        )
        GROUP BY {KEY_COLUMNS}"""


def violations_sql(relation: str) -> str:
    """Build SQL for constraint violations, one per row and ``column_name``, with the ``rule``."""
    selects = []
    for layout in SALES:
        for field in layout.fields:
            max_length = field.max_length
            too_long = (
                f"{utf16_length_sql(field.name)} > {max_length}"
                if max_length
                else "false"
            )
            selects.append(
                f"""
                SELECT *, '{field.name}' AS column_name,
                    CASE WHEN {field.name} IS NULL AND {field.required} THEN 'not_null'
                        WHEN {too_long} THEN 'length'
                        WHEN NOT ({field.check or "true"}) THEN 'check' END AS rule
                FROM {relation} WHERE table_name = '{layout.name}' AND rule IS NOT NULL"""
            )
    return union_by_name(selects)
