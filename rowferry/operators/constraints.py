"""Queries that validate declared constraints, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.values import utf16_length
from rowferry.layouts import Field, Layout, get_layout
from rowferry.operators.changes import FLAG_COLUMN
from rowferry.operators.joins import broadcast_if_small, skew_join
from rowferry.operators.merge import Batch
from rowferry.operators.stacking import TableReader, union_all


def violated_rule(field: Field) -> Column:
    """Return the violated constraint (``not_null``, ``length`` or ``check``), or null if valid."""
    rule = F.when(F.isnull(field.name), F.lit("not_null" if field.required else None))
    if field.max_length is not None:
        rule = rule.when(utf16_length(field.name) > field.max_length, "length")
    if field.check:
        rule = rule.when(F.expr(f"NOT ({field.check})"), "check")
    return rule.cast("string")


def first_invalid_column(layout: Layout) -> Column:
    """Return the name of the first column that violates a constraint, or null for a valid row."""
    return F.coalesce(
        *(F.when(violated_rule(f).isNotNull(), f.name) for f in layout.fields)
    )


def find_violations(df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``rule`` for every invalid value, in one scan."""
    checks = [
        F.struct(
            F.lit(field.name).alias("column_name"), violated_rule(field).alias("rule")
        )
        for field in layout.fields
    ]
    invalid_rows = df.where(first_invalid_column(layout).isNotNull())
    results = invalid_rows.select(
        F.col(layout.key).alias("row_key"), F.inline(F.array(*checks))
    )
    return results.where("rule IS NOT NULL")


def find_key_violations(keys: DataFrame) -> DataFrame:
    """Find null and duplicate ``row_key`` values within each group of the other columns."""
    counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("row_count"))
    violation = F.when(F.isnull("row_key"), "null_key").otherwise("duplicate")
    return counts.where("row_key IS NULL OR row_count > 1").withColumn(
        "problem", violation
    )


def parent_keys(
    parent_rows: DataFrame, parent: Layout, foreign_key: Field
) -> DataFrame:
    """Select the parent's primary key, aliased to the child's foreign key column."""
    return parent_rows.select(F.col(parent.key).alias(foreign_key.name))


def orphans(
    read_table: TableReader, layouts: Sequence[Layout], child: Layout
) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``parent_key`` for each orphaned foreign key."""

    def find_orphans(field: Field) -> DataFrame:
        parent = get_layout(layouts, field.parent)
        child_refs = (
            read_table(child)
            .select(child.key, field.name)
            .where(F.isnotnull(field.name))
        )
        existing_keys = parent_keys(read_table(parent), parent, field)
        return skew_join(
            child_refs, existing_keys, [field.name], "left_anti"
        ).selectExpr(
            f"{child.key} AS row_key",
            f"'{field.name}' AS column_name",
            f"{field.name} AS parent_key",
        )

    return union_all(map(find_orphans, child.foreign_keys))


def validate_changes(
    changes: Batch, layout: Layout, read_table: TableReader, layouts: Sequence[Layout]
) -> DataFrame:
    """Add each flagged change's ``outcome`` and, if it is held, the offending ``column_name``.

    Deletes always pass (``deleted``). Any other change is ``held_value`` if it violates a column
    constraint, ``held_parent`` if it references a missing parent, and otherwise ``applied``.
    """
    checked = changes.rows
    fk_checks = []
    size = changes.size
    for field in layout.foreign_keys:
        name = field.name
        parent = get_layout(layouts, field.parent)
        fk_values = broadcast_if_small(changes.rows.select(name).distinct(), size)
        matched = parent_keys(read_table(parent), parent, field).join(
            fk_values, name, "left_semi"
        )
        lookup = matched.withColumn(f"_found_{name}", F.lit(True))
        checked = skew_join(
            checked, lookup, [name], "left", right_size=size, skewed_like=changes.rows
        )
        fk_checks.append(F.when(F.isnotnull(name) & F.isnull(f"_found_{name}"), name))

    is_delete = F.col(FLAG_COLUMN) == "D"
    invalid_column = first_invalid_column(layout)
    orphan_fk = F.coalesce(*fk_checks, F.lit(None).cast("string"))
    outcome = (
        F.when(is_delete, "deleted")
        .when(invalid_column.isNotNull(), "held_value")
        .when(orphan_fk.isNotNull(), "held_parent")
        .otherwise("applied")
    )
    failed_column = F.when(~is_delete, F.coalesce(invalid_column, orphan_fk))
    return checked.select(
        *changes.rows.columns,
        outcome.alias("outcome"),
        failed_column.alias("column_name"),
    )


def delete_impact(
    read_target: TableReader,
    read_changes: TableReader,
    layouts: Sequence[Layout],
    parent: Layout,
) -> DataFrame:
    """Count each deleted parent's child rows before and after the child tables' batches apply.

    ``read_changes`` returns one flagged change per key. Children are aggregated before joining on
    the parent key, so a parent with many children contributes only one row to the join.
    """

    def get_child_refs(child: Layout, field: Field) -> DataFrame:
        before = read_target(child).select(child.key, field.name)
        changes = read_changes(child)
        upserts = changes.where(f"{FLAG_COLUMN} != 'D'").select(before.columns)
        after = before.join(changes, child.key, "left_anti").unionByName(upserts)
        key = f"{field.name} AS row_key"
        return before.selectExpr(key, "true AS is_now").union(
            after.selectExpr(key, "false AS is_now")
        )

    child_refs = union_all(
        get_child_refs(child, field)
        for child in layouts
        for field in child.foreign_keys
        if field.parent == parent.name
    )
    counts = child_refs.groupBy("row_key").agg(
        F.expr("count_if(is_now) AS children_now"),
        F.expr("count_if(NOT is_now) AS children_left"),
    )
    deleted = (
        read_changes(parent)
        .where(f"{FLAG_COLUMN} = 'D'")
        .selectExpr(f"{parent.key} AS row_key")
    )
    return deleted.join(counts, "row_key", "left").fillna(
        0, ["children_now", "children_left"]
    )
