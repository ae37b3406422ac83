"""Column and key statistics, computed in scans that do not shuffle the input rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from rowferry.functions.values import utf16_length
from rowferry.layouts import Field, Layout

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A KLL quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def column_profile(df: DataFrame, layout: Layout) -> DataFrame:
    """Profile each column: null count and, by type, empty count and max length or min and max."""

    def build_metrics(field: Field) -> list[Column]:
        name = field.name
        metrics_by_type = (
            (StringType, "empty_count", "bigint", F.expr(f"count_if({name} = '')")),
            (StringType, "max_length", "int", F.max(utf16_length(name))),
            (NumericType, "min_number", "decimal(38,2)", F.min(name)),
            (NumericType, "max_number", "decimal(38,2)", F.max(name)),
            (TimestampNTZType, "min_time", "timestamp_ntz", F.min(name)),
            (TimestampNTZType, "max_time", "timestamp_ntz", F.max(name)),
        )
        return [
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            *(
                (metric if isinstance(field.type, input_type) else F.lit(None))
                .cast(result_type)
                .alias(alias)
                for input_type, alias, result_type, metric in metrics_by_type
            ),
        ]

    return _aggregate_per_column(df, layout, build_metrics)


def column_cardinality(df: DataFrame, layout: Layout) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_metrics(field: Field) -> list[Column]:
        value_hash = F.when(F.isnotnull(field.name), F.xxhash64(field.name))
        estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)
        )
        return [
            F.count(field.name).alias("filled"),
            estimate.alias("distinct_estimate"),
        ]

    return _aggregate_per_column(df, layout, build_metrics)


def split_key_ranges(df: DataFrame, layout: Layout, num_ranges: int) -> DataFrame:
    """Split the keys into at most ``num_ranges`` ranges with roughly equal row counts.

    Boundaries are quantiles, so gaps between keys do not matter. They come from a bigint sketch
    because ``approxQuantile`` uses doubles and would lose precision on large keys.
    """
    key = layout.key
    probabilities = F.lit([i / num_ranges for i in range(1, num_ranges + 1)])
    key_stats = df.agg(
        F.count(key).alias("keys"),
        F.kll_sketch_agg_bigint(key, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = F.when(
        F.col("keys") > 0, F.kll_sketch_get_quantile_bigint("sketch", probabilities)
    )
    upper_bounds = sorted(set(key_stats.select(quantiles).first()[0] or ()))

    range_no_sql = " + ".join(
        ["1", *(f"int({key} > {bound})" for bound in upper_bounds[:-1])]
    )
    return df.groupBy(F.expr(f"int({range_no_sql}) AS range_no")).agg(
        F.min(key).alias("lower_key"),
        F.max(key).alias("upper_key"),
        F.count("*").alias("row_count"),
    )


def _aggregate_per_column(
    df: DataFrame, layout: Layout, build_metrics: Callable[[Field], list[Column]]
) -> DataFrame:
    column_stats = [
        F.struct(F.lit(field.name).alias("column_name"), *build_metrics(field))
        for field in layout.fields
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
