"""Parse CSV string fields into typed rows, with a reason for every rejected record.

The input comes from :mod:`rowferry.sources.csv`: one string column per declared field, plus
``CORRUPT_RECORD_COLUMN``, which holds the raw record if its field count is wrong.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from rowferry.functions.lsn import normalize_lsn
from rowferry.functions.times import timestamp_literal
from rowferry.functions.values import parse_value
from rowferry.layouts import Field, Layout
from rowferry.operators.changes import DELETE, UPDATE
from rowferry.sources.csv import CORRUPT_RECORD_COLUMN


def parse_records(
    records: DataFrame,
    fields: Sequence[Field],
    *,
    defaults: Mapping[str, Column] | None = None,
    parsers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse each field, setting ``reason``, ``column_name`` and ``original`` on invalid records.

    The reason is ``empty_record``, ``field_count``, or the error of the first invalid field:
    ``missing_value``, ``too_long`` or ``bad_value``. ``defaults`` fill empty fields. ``parsers``
    override a field's parsing and return null for invalid values. Other columns pass through.
    """
    defaults, parsers = defaults or {}, parsers or {}
    typed_columns = {}
    error_checks = [
        f"if({CORRUPT_RECORD_COLUMN} = '', {_fault('empty_record')}, NULL)",
        f"if({CORRUPT_RECORD_COLUMN} IS NOT NULL, {_fault('field_count')}, NULL)",
    ]
    for field in fields:
        name, typed_name = field.name, f"_typed_{field.name}"
        value = parsers[name] if name in parsers else parse_value(F.col(name), field)
        typed_columns[typed_name] = (
            F.nvl2(name, value, defaults[name]) if name in defaults else value
        )
        invalid_error = _fault(
            "bad_value" if field.max_length is None else "too_long", name
        )
        missing_error = _fault("missing_value", name) if field.required else "NULL"
        error_checks.append(
            f"if({typed_name} IS NULL, if({name} IS NULL, {missing_error}, {invalid_error}), NULL)"
        )

    field_names = [field.name for field in fields]
    extra_columns = [
        name
        for name in records.columns
        if name not in (*field_names, CORRUPT_RECORD_COLUMN)
    ]
    validated = records.withColumns(typed_columns).selectExpr(
        "*", f"coalesce({', '.join(error_checks)}) AS _fault"
    )
    return validated.selectExpr(
        *extra_columns,
        *(f"_typed_{name} AS {name}" for name in field_names),
        "_fault.*",
        f"if(_fault IS NULL, NULL, struct({', '.join(field_names)}, {CORRUPT_RECORD_COLUMN})) AS original",
    )


def parse_table_records(records: DataFrame, layout: Layout, now: datetime) -> DataFrame:
    """Parse a table's records, defaulting an empty modification timestamp to the load time."""
    return parse_records(
        records, layout.fields, defaults={layout.stamp: timestamp_literal(now)}
    )


def change_export_fields(layout: Layout) -> tuple[Field, ...]:
    """Return the fields of a table's CDC text export."""
    return (
        Field("start_lsn", StringType()),
        Field("seqval", LongType()),
        Field("op_code", IntegerType()),
        *layout.fields,
    )


def parse_change_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse exported CDC records, normalizing LSNs and marking unknown op codes ``bad_value``."""
    fields = change_export_fields(layout)
    op_code = parse_value(
        F.col("op_code"), next(f for f in fields if f.name == "op_code")
    )
    parsers = {
        "start_lsn": normalize_lsn(F.col("start_lsn")),
        "op_code": F.when(op_code.between(DELETE, UPDATE), op_code),
    }
    return parse_records(records, fields, parsers=parsers)


def _fault(reason: str, column: str | None = None) -> str:
    column_literal = f"'{column}'" if column else "string(NULL)"
    return f"named_struct('reason', '{reason}', 'column_name', {column_literal})"
