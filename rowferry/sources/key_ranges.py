"""Range partitioning on a table's integer key, with one directory per range.

A range is identified by its inclusive lower boundary. Boundaries follow the row distribution
rather than the span of the keys, which may have large gaps.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import groupby, pairwise
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_COLUMN = "keys_from"
MIN_BOUNDARY = -(2**63)

_MAX_KEY = 2**63 - 1
_SAMPLES_PER_RANGE = 32


def range_rows(row_count: int) -> int:
    """Return the target rows per range: about 7,000 for 50,000 rows, 32 million for a trillion.

    Both the cost of updating one key and the number of directories grow sublinearly with the table.
    """
    return 32 * isqrt(row_count) + 1


def with_key_range(df: DataFrame, key: str, boundaries: Sequence[int]) -> DataFrame:
    """Add ``RANGE_COLUMN``, the lower boundary of each key's range. Nulls go in the first range.

    Each binary search step is a projection, so it stays within codegen. Use :func:`in_ranges` to
    select ranges: a filter on this column would multiply in size as it is pushed through each step.
    """
    array_sql = f"cast(split('{','.join(map(str, boundaries))}', ',') AS array<bigint>)"
    df = df.withColumn(RANGE_COLUMN, F.lit(0))
    for bit in reversed(range((len(boundaries) - 1).bit_length())):
        next_index = f"{RANGE_COLUMN} + {1 << bit}"
        step_sql = (
            f"if(get({array_sql}, {next_index}) <= {key}, {next_index}, {RANGE_COLUMN})"
        )
        df = df.withColumn(RANGE_COLUMN, F.expr(step_sql))
    return df.withColumn(RANGE_COLUMN, F.expr(f"get({array_sql}, {RANGE_COLUMN})"))


def in_ranges(key: str, boundaries: Sequence[int], selected: Collection[int]) -> Column:
    """Build a pushdown-friendly predicate that matches non-null keys in the selected ranges."""
    predicates = []
    ranges = pairwise([*boundaries, _MAX_KEY + 1])
    for is_selected, adjacent_ranges in groupby(
        ranges, lambda bounds: bounds[0] in selected
    ):
        if is_selected:
            starts, ends = zip(*adjacent_ranges, strict=True)
            predicates.append(f"{key} BETWEEN {starts[0]}L AND {ends[-1] - 1}L")
    return F.expr(" OR ".join(predicates) or "false")


def sample_range_boundaries(
    keys: DataFrame, row_count: int, rows_per_range: int
) -> list[int]:
    """Sample a single column of ``row_count`` keys to find boundaries of evenly sized ranges."""
    num_ranges = row_count // rows_per_range
    if num_ranges < 2:
        return []
    sample_df = keys.dropna().sample(
        min(_SAMPLES_PER_RANGE * num_ranges / row_count, 1.0), seed=0
    )
    samples = sorted(key for (key,) in sample_df.collect())
    return [
        samples[len(samples) * i // num_ranges] for i in range(1, num_ranges) if samples
    ]
