"""Expose stored tables as Spark catalog views so consumers can query them by name."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql.types import StructType

from rowferry.sources.tables import StoredTable


def publish_view(
    table: StoredTable, name: str, schema: StructType, condition: str
) -> None:
    """Create or update the view ``name`` (``schema.table``) over the matching current rows.

    The update is atomic, so readers see either the old snapshot or the new one.
    """
    paths_by_parent = defaultdict(list)
    for path in table.paths():
        parent, separator, suffix = path.rpartition(
            "/write=" if "/write=" in path else "/"
        )
        paths_by_parent[parent].append(separator[1:] + suffix)

    null_casts = ", ".join(
        f"cast(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
    )
    selects = [f"SELECT {null_casts} WHERE false"]
    for parent, children in paths_by_parent.items():
        pattern = f"{parent}/{{{','.join(children)}}}".replace("`", "``")
        column_list = ", ".join(schema.names)
        selects.append(
            f"SELECT {column_list} FROM parquet.`{pattern}` WHERE {condition}"
        )

    spark = table.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {' UNION ALL '.join(selects)}")
