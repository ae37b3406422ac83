"""Window functions for skewed groups that are too large for one task.

A regular window sends a whole group to one task, and a single hot key can account for a third of a
change log. :class:`OrderedGroups` splits such groups into slices at hash-sampled boundaries, so
the slice count is proportional to group size and small groups are not split. Windows run within
each slice, and state from the group's other slices comes from a summary with one row per slice.
The result is identical to a regular window, regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowferry.operators.joins import get_shuffle_partitions

# The boundary count limits how much data is collected and broadcast, regardless of input size.
_MAX_BOUNDARIES = 65_535
_BOUNDARIES_PER_PARTITION = 8
_MIN_ROWS_PER_BOUNDARY = 512
_MIN_BOUNDARIES_PER_GROUP = 3


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null ``value`` in the preceding rows, or following rows if ``backwards``."""

    value: Column
    backwards: bool = False

    def over_rows(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Use the same ordering in both directions so that all scans share one sort.
        offset_expr = F.expr(
            f"{'lead' if self.backwards else 'lag'}({column}) IGNORE NULLS"
        )
        return offset_expr.over(Window.partitionBy(*partition_by).orderBy(*order_by))

    def of_slice(self, column: str) -> Column:
        agg_func = F.min_by if self.backwards else F.max_by
        return agg_func(column, F.expr(f"if({column} IS NULL, NULL, _place)"))

    def over_slices(self, column: str) -> Column:
        return self.over_rows(column, ["_group"], ["_slice"])

    def combine(self, slice_column: str, carry_column: str) -> Column:
        return F.coalesce(slice_column, carry_column)


@dataclass(frozen=True)
class RunningCount:
    """Inclusive running count of rows where ``value`` is true, in reverse if ``backwards``."""

    value: Column
    backwards: bool = False

    def over_rows(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.count_if(column).over(
            self._passed(partition_by, order_by, Window.currentRow)
        )

    def of_slice(self, column: str) -> Column:
        return F.count_if(column)

    def over_slices(self, column: str) -> Column:
        return F.sum(column).over(self._passed(["_group"], ["_slice"], -1))

    def combine(self, slice_column: str, carry_column: str) -> Column:
        return F.expr(f"{slice_column} + coalesce({carry_column}, 0)")

    def _passed(
        self, partition_by: Sequence[str], order_by: Sequence[str], end: int
    ) -> WindowSpec:
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, end)


class OrderedGroups:
    """Runs skew-aware window scans. ``order_by`` must have no ties within a group.

    The constructor reads the ``partition_by`` and ``order_by`` columns of ``df`` once to detect
    large groups. Any DataFrame with similar rows works, such as the log before deduplication.
    """

    def __init__(
        self, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        self._group, self._order = partition_by, order_by
        max_boundaries = min(
            _MAX_BOUNDARIES, _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df)
        )
        hash_sql = f"xxhash64({', '.join([*partition_by, *order_by])})"
        self._cuts = (
            self._placed(df.where(f"{hash_sql} % {_MIN_ROWS_PER_BOUNDARY} = 0"))
            .groupBy(F.expr(f"pmod(hash({hash_sql}), {max_boundaries})"))
            .agg(F.expr(f"min(struct({hash_sql}, _group, _place)) AS _cut"))
            .groupBy("_cut._group")
            .agg(F.expr("sort_array(collect_list(_cut._place)) AS _cuts"))
            .where(f"size(_cuts) >= {_MIN_BOUNDARIES_PER_GROUP}")
            .toArrow()
        )

    def scan(self, df: DataFrame, **scans: NearestNonNull | RunningCount) -> DataFrame:
        """Add one result column per scan, named after its keyword argument."""
        with_values = df.withColumns({name: scan.value for name, scan in scans.items()})

        def build_window_columns(*partition_by: str) -> dict[str, Column]:
            return {
                name: scan.over_rows(name, partition_by, self._order)
                for name, scan in scans.items()
            }

        if not self._cuts:
            return with_values.withColumns(build_window_columns(*self._group))

        boundaries = F.broadcast(df.sparkSession.createDataFrame(self._cuts))
        keyed = self._placed(with_values)
        carryover = (
            self._sliced(keyed.join(boundaries, "_group", "left_semi"), boundaries)
            .groupBy("_group", "_slice")
            .agg(*(scan.of_slice(name).alias(name) for name, scan in scans.items()))
            .withColumns(
                {f"_carried_{name}": scans[name].over_slices(name) for name in scans}
            )
            .drop(*scans)
        )
        slice_results = self._sliced(keyed, boundaries).withColumns(
            build_window_columns(*self._group, "_slice")
        )

        # Rebuild the _group struct after the window to keep it out of the shuffle.
        return (
            self._placed(slice_results)
            .join(F.broadcast(carryover), ["_group", "_slice"], "left")
            .withColumns(
                {name: scans[name].combine(name, f"_carried_{name}") for name in scans}
            )
            .select(with_values.columns)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"_group": F.struct(*self._group), "_place": F.struct(*self._order)}
        )

    def _sliced(self, keyed: DataFrame, boundaries: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row in its group."""
        sliced = keyed.join(boundaries, "_group", "left").withColumn("_slice", F.lit(0))

        # Unroll the binary search so that it stays within whole-stage codegen.
        for bit in reversed(range(max(map(len, self._cuts["_cuts"])).bit_length())):
            probe_sql = f"_slice + {1 << bit}"
            step_sql = (
                f"if(try_element_at(_cuts, {probe_sql}) <= _place, {probe_sql}, _slice)"
            )
            sliced = sliced.withColumn("_slice", F.expr(step_sql))
        return sliced.drop("_cuts")
