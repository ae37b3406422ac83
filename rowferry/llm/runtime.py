"""Helpers for running Arrow kernels on executors and staging intermediate DataFrames."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.llm.arrays import run_start_mask
from rowferry.sources.files import materialize, new_scratch_path, write_new_file

# A kernel takes Arrow inputs and returns one array or list per column of its output schema.
Kernel = Callable[..., Sequence]

# Approximate bytes of text per kernel call, chosen to keep intermediate arrays small.
_CHUNK_SIZE = 1 << 19

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_initialized_contexts: WeakSet = WeakSet()


def annotate(
    df: DataFrame, kernel: Kernel, schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to ``inputs`` as a scalar Arrow UDF."""
    spark_schema, arrow_schema = _prepare(df, schema)

    def compute(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(kernel(*chunk), arrow_schema)
            for chunk in _iter_chunks(columns)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into every filter on its result.
    udf = F.arrow_udf(compute, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    new_columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, udf(*inputs))
        .withColumns(new_columns)
        .drop(result_col)
    )


def flat_map(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Map input rows to any number of output rows. The kernel receives one array per column."""
    spark_schema, arrow_schema = _prepare(df, schema)

    def compute(batches):
        for batch in batches:
            for chunk in _iter_chunks(batch.columns):
                yield _to_record_batch(kernel(*chunk), arrow_schema)

    return df.mapInArrow(compute, spark_schema)


def map_blocks(
    df: DataFrame, block_rows: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel to each partition in row order, in tables of at most ``block_rows`` rows."""
    spark_schema, arrow_schema = _prepare(df, schema)

    def compute(batches):
        for block in _blocks(batches, block_rows):
            yield _to_record_batch(kernel(block), arrow_schema)

    return df.mapInArrow(compute, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel to each group as a single table. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare(df, schema)

    def compute(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(kernel(group.combine_chunks()), arrow_schema)]
        )

    return df.groupBy(*keys).applyInArrow(compute, spark_schema)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP).lower() == "false"
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, purpose, compression="zstd")
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP, "false")


def valid_text() -> Column:
    """Sanitize ``text`` for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch into chunks by the cumulative length of its first (string or list) column."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(columns[0]).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [*np.flatnonzero(run_start_mask(ends // _CHUNK_SIZE)), len(ends)]
    for start, end in pairwise(boundaries):
        yield [column[start:end] for column in columns]


def _blocks(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        remaining = pa.Table.from_batches([*pending, batch])
        while len(remaining) > max_rows:
            yield remaining[:max_rows]
            remaining = remaining[max_rows:]
        pending = remaining.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for column, field in zip(columns, schema, strict=True):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        is_arrow = isinstance(column, pa.Array)
        arrays.append(
            column.cast(field.type) if is_arrow else pa.array(column, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    _distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_new_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)
