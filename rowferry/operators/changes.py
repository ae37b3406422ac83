"""Filter a CDC log by LSN range and reduce it to one change per key.

A log row is the image of a table row at a delete, at an insert, or before or after an update.
``LOG_ORDER`` is both the sort key and the unique key: rows that share it are duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import ZERO_LSN, lsn_literal, lsn_to_hex
from rowferry.layouts import Layout, stacked_fields

# Values of op_code. UPDATE is the after-image of an update.
DELETE, INSERT, BEFORE_UPDATE, UPDATE = 1, 2, 3, 4

LOG_ORDER = ("start_lsn", "seqval", "op_code")
LOG_TIMES = ("commit_time", "captured_at")
TABLE_AND_KEY = ("table_name", "row_key")
FLAG_COLUMN = "cdc_operation"


def has_op(*codes: int, column: str = "op_code") -> Column:
    return F.expr(f"{column} IN ({', '.join(map(str, codes))})")


def is_change() -> Column:
    """Match deletes, inserts and updates, excluding before-images and unknown operation codes."""
    return has_op(DELETE, INSERT, UPDATE)


def is_known_op() -> Column:
    return has_op(DELETE, INSERT, BEFORE_UPDATE, UPDATE)


def operation_flag() -> Column:
    """Return ``D``, ``I`` or ``U`` for a change, and null for any other log row."""
    return (
        F.when(has_op(DELETE), "D").when(has_op(INSERT), "I").when(has_op(UPDATE), "U")
    )


def with_operation_flag(df: DataFrame, flag: str | None) -> DataFrame:
    """Add the operation flag column used by staging tables. It is null for watermark loads."""
    return df.withColumn(FLAG_COLUMN, F.lit(flag).cast("string"))


def is_pending(checkpoints: Mapping[str, str | None]) -> Column:
    """Match rows after their table's checkpoint. A table without one has no pending rows."""
    conditions = [
        (F.col("table_name") == table) & (F.col("start_lsn") > lsn_literal(lsn))
        for table, lsn in checkpoints.items()
        if lsn is not None
    ]
    return reduce(or_, conditions, F.lit(False))


def row_key(layouts: Sequence[Layout]) -> Column:
    """Return each log row's primary key value, or null if its table is not declared."""
    cases = " ".join(f"WHEN '{layout.name}' THEN {layout.key}" for layout in layouts)
    return F.expr(f"CASE table_name {cases} END")


def get_max_lsn(log: DataFrame) -> DataFrame:
    """Return one row with the ``max_lsn`` across all tables, or the zero LSN for an empty log."""
    return log.agg(
        F.coalesce(lsn_to_hex(F.max("start_lsn")), F.lit(ZERO_LSN)).alias("max_lsn")
    )


def max_lsn(log: DataFrame) -> str:
    return get_max_lsn(log).first().max_lsn


def lsn_window(
    log: DataFrame, from_lsn: str | None, to_lsn: str | None = None
) -> DataFrame:
    """Return rows with ``from_lsn < start_lsn <= to_lsn``, or no rows if ``from_lsn`` is None."""
    filtered = log.where(F.col("start_lsn") > lsn_literal(from_lsn))
    return (
        filtered
        if to_lsn is None
        else filtered.where(F.col("start_lsn") <= lsn_literal(to_lsn))
    )


def get_table_log_rows(log: DataFrame, layout: Layout) -> DataFrame:
    """Return one table's log rows with non-null keys, dropping other tables' columns."""
    table_log = log.where(f"table_name = '{layout.name}' AND {layout.key} IS NOT NULL")
    return table_log.select(*LOG_ORDER, *LOG_TIMES, *layout.columns)


def get_stacked_log_rows(log: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return all tables' log rows with non-null keys in the stacked schema, using one scan."""
    data_columns = []
    for field in stacked_fields(layouts):
        tables = ", ".join(
            f"'{layout.name}'" for layout in layouts if field.name in layout.columns
        )
        data_columns.append(
            F.expr(f"if(table_name IN ({tables}), {field.name}, NULL) {field.name}")
        )
    key = row_key(layouts).alias("row_key")
    stacked = log.select(*LOG_ORDER, *LOG_TIMES, "table_name", key, *data_columns)
    return stacked.where("row_key IS NOT NULL")


def distinct_changes(
    log: DataFrame, layouts: Sequence[Layout], *columns: str
) -> DataFrame:
    """Return deduplicated changes with only ``LOG_ORDER``, ``table_name`` and ``columns``."""
    changes = get_stacked_log_rows(log, layouts).where(is_change())
    return changes.select(*LOG_ORDER, "table_name", *columns).distinct()


def log_order_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    """Pack all non-key columns into a struct that sorts in log order.

    Its ``min`` and ``max`` are a group's first and last row. Unlike a ranking window, they use
    partial aggregation, so a key with a very long history shuffles only one row per task.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *LOG_ORDER)]
    return F.struct(*(name for name in LOG_ORDER if name not in keys), *value_columns)


def get_latest_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each combination of ``keys``."""
    grouped = df.where(is_change()).groupBy(*keys)
    return grouped.agg(F.max(log_order_struct(df, keys)).alias("last")).select(
        *keys, "last.*"
    )


def final_changes(log: DataFrame, layout: Layout) -> DataFrame:
    """Return each key's latest change with its flag and log position, ignoring earlier changes."""
    table_log = get_table_log_rows(log, layout).drop("captured_at")
    return get_latest_changes(table_log, [layout.key]).withColumn(
        FLAG_COLUMN, operation_flag()
    )


def net_changes(log: DataFrame, layout: Layout) -> DataFrame:
    """Return the net change per key: at most one flagged row, with the latest values.

    The first change determines whether the row existed before, and the last whether it exists
    after. Insert then update is ``I``, delete then insert is ``U``, and insert then delete
    produces no row.
    """
    changes = get_table_log_rows(log, layout).drop(*LOG_TIMES).where(is_change())
    bounds = changes.groupBy(layout.key).agg(
        F.min(F.struct(*LOG_ORDER)).alias("first"),
        F.max(log_order_struct(changes, [layout.key])).alias("last"),
    )
    existed = ~has_op(INSERT, column="first.op_code")
    exists = ~has_op(DELETE, column="last.op_code")
    flag = F.when(existed & exists, "U").when(existed, "D").otherwise("I")
    values = [f"last.{name}" for name in layout.columns[1:]]
    return bounds.where(existed | exists).select(
        layout.key, *values, flag.alias(FLAG_COLUMN)
    )


def parse_column_list(layout: Layout, column_list: str) -> list[str]:
    """Parse a control row's column list, raising ``ValueError`` if it omits a required column."""
    names = [layout.field(name.strip()).name for name in column_list.split(",")]
    missing = [
        field.name
        for field in layout.fields
        if field.required and field.name not in names
    ]
    if missing:
        raise ValueError(f"the column list of {layout.name} lacks {', '.join(missing)}")
    return names


def nullify_unlisted_columns(
    df: DataFrame, layout: Layout, column_list: str
) -> DataFrame:
    """Set columns omitted from a control row's list to null so their values are not copied."""
    listed = parse_column_list(layout, column_list)
    unlisted = [field for field in layout.fields if field.name not in listed]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.type) for field in unlisted}
    )
