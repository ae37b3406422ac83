"""Table layout definitions, from which every job derives its schemas and validation rules."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``max_length`` is in UTF-16 code units, as is common in relational databases. ``check`` is a SQL
    predicate that valid rows satisfy. ``parent`` names the table that a foreign key references.
    """

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    check: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Layout:
    """The definition of a replicated table.

    The first field is the integer primary key. ``stamp`` names the timestamp column that records a
    row's last insert or update.
    """

    name: str
    fields: tuple[Field, ...]
    stamp: str = "modified_date"

    def __post_init__(self) -> None:
        # Names are interpolated into SQL and paths without quoting.
        for name in (self.name, *self.columns):
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
                raise ValueError(f"{name!r} is not a plain identifier")
        if not isinstance(self.fields[0].type, IntegralType):
            raise ValueError(f"the key of {self.name} must be an integer")
        if not isinstance(self.field(self.stamp).type, TimestampNTZType):
            raise ValueError(f"the stamp of {self.name} must be a time without a zone")

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)

    @property
    def folder(self) -> str:
        """The snake_case table name used in paths: ``OrderItems`` becomes ``order_items``."""
        return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", self.name).lower()

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise ValueError(f"{self.name} has no column {name!r}")


def build_schema(fields: Iterable[Field]) -> StructType:
    """Build a Spark schema. All columns are nullable so that invalid rows can be reported."""
    return StructType([StructField(field.name, field.type) for field in fields])


def get_layout(layouts: Iterable[Layout], name: str) -> Layout:
    for layout in layouts:
        if layout.name == name:
            return layout
    raise ValueError(f"no layout is declared for table {name!r}")


def stacked_fields(layouts: Iterable[Layout]) -> list[Field]:
    """Return the union of the tables' fields in declaration order, with ``stamp`` columns last."""
    fields: dict[str, Field] = {}
    timestamp_columns = set()
    for layout in layouts:
        timestamp_columns.add(layout.stamp)
        for field in layout.fields:
            if fields.setdefault(field.name, field).type != field.type:
                raise ValueError(
                    f"column {field.name!r} is declared with two different types"
                )
    return sorted(fields.values(), key=lambda field: field.name in timestamp_columns)


def group_by_dependency_level(layouts: Iterable[Layout]) -> list[list[Layout]]:
    """Group tables into topological levels, so each table follows the tables it references."""
    by_name = {layout.name: layout for layout in layouts}
    graph = TopologicalSorter()
    for name, layout in by_name.items():
        parents = {field.parent for field in layout.foreign_keys} - {name}
        graph.add(name, *sorted(parents & by_name.keys()))
    graph.prepare()
    levels = []
    while names := graph.get_ready():
        levels.append([by_name[name] for name in names])
        graph.done(*names)
    return levels
