"""Joins for skewed data, where a few hot keys (such as a best-selling product) dominate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcasting a million narrow rows (little more than a key) takes about 50 MB.
MOST_BROADCAST_ROWS = 1_000_000

# Only the hottest keys are salted. Adaptive query execution handles milder skew.
_LEAST_HOT_ROWS = 1000

# Sketch counters per requested key, and Spark's limit on the total number of counters.
_COUNTERS_PER_KEY = 16
_MOST_COUNTERS = 1_000_000


def can_broadcast(size: int | None) -> bool:
    """Return whether the row count is known and small enough to broadcast, assuming narrow rows."""
    return size is not None and size <= MOST_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, size: int | None) -> DataFrame:
    return F.broadcast(rows) if can_broadcast(size) else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return hashes of the join keys that would each fill over half a shuffle partition.

    A frequent-items sketch finds them in one scan of the key columns, without shuffling rows.
    """
    top_k = min(2 * get_shuffle_partitions(rows), _MOST_COUNTERS // _COUNTERS_PER_KEY)
    num_counters = max(top_k * _COUNTERS_PER_KEY, 10_000)
    sketch = F.call_function(
        "approx_top_k", F.xxhash64(*on), F.lit(top_k), F.lit(num_counters)
    )
    total_rows, top_keys = rows.agg(F.count("*"), sketch).first()
    threshold = max(_LEAST_HOT_ROWS, total_rows // top_k)
    return [key for key, count in top_keys if count > threshold]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    condition: Column | None = None,
    right_size: int | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, spreading the left side's hot keys across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``condition`` is an extra
    join predicate. A narrow right side is broadcast if ``right_size`` is small enough. Otherwise,
    left rows with hot keys are salted and the few matching right rows are replicated per salt.
    ``skewed_like`` is a cheaper DataFrame to scan for hot keys instead of ``left``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if can_broadcast(right_size):
        right = F.broadcast(right)
    elif hot_hashes := find_hot_keys(left if skewed_like is None else skewed_like, on):
        left, right = _add_salt(left, right, on, hot_hashes)
        on = [*on, "_salt"]

    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [F.expr(f"{name} = {alias}") for name, alias in right_aliases.items()]
    if condition is not None:
        conditions.append(condition)
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    return joined.drop("_salt", *right_aliases.values())


def _add_salt(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    num_salts = get_shuffle_partitions(left)

    # Hashes depend on the data type, so cast both sides' join keys to the left side's types.
    is_hot = F.xxhash64(
        *(F.col(name).cast(left.schema[name].dataType) for name in on)
    ).isin(hot_hashes)
    left_salt = F.when(
        is_hot, F.pmod(F.hash(*left.columns), F.lit(num_salts))
    ).otherwise(0)
    right_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return left.withColumn("_salt", left_salt), right.withColumn(
        "_salt", F.explode(right_salts)
    )
