"""Union the results of multiple tables into one DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.layouts import Layout, stacked_fields

TableReader = Callable[[Layout], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def by_table(layouts: Iterable[Layout], read_table: TableReader) -> DataFrame:
    """Union the results for all tables, adding a ``table_name`` column."""
    return union_all(
        read_table(layout).select(F.lit(layout.name).alias("table_name"), "*")
        for layout in layouts
    )


def stacked_columns(layouts: Iterable[Layout]) -> list[str]:
    return ["table_name", "row_key", *(field.name for field in stacked_fields(layouts))]


def stack_tables(layouts: Sequence[Layout], read_table: TableReader) -> DataFrame:
    """Union the rows of multiple tables under a combined schema.

    The output has ``table_name``, ``row_key``, the declared columns of all tables (null where a
    row's table lacks them), and then any extra columns from the input DataFrames.
    """
    stacked = by_table(
        layouts,
        lambda layout: read_table(layout).selectExpr("*", f"{layout.key} row_key"),
    )
    leading_columns = stacked_columns(layouts)
    return stacked.select(
        *leading_columns, *(c for c in stacked.columns if c not in leading_columns)
    )
