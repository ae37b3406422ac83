"""Integer helpers that are exact over the full range of a long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. Spark's ``/`` casts to double, losing precision."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return quotient - (value % divisor < 0).cast("long")


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Compute a null-aware 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so swapping a value with an adjacent null would not change the hash.
    Including each column's null flag distinguishes such rows.
    """
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), name)]
    return F.xxhash64(F.lit(seed), *hash_inputs)
