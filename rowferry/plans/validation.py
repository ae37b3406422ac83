"""Jobs that reconcile targets against the source and write the results to the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowferry.layouts import Layout
from rowferry.operators.compare import differences, sample_by_key, compare_rows
from rowferry.operators.digests import (
    find_missing_keys,
    compare_digests,
    disagreeing_ranges,
    key_bitmaps,
    range_digests,
    row_digests,
    filter_by_key_ranges,
)
from rowferry.operators.joins import broadcast_if_small
from rowferry.operators.stacking import by_table, union_all
from rowferry.parallel import run_in_parallel
from rowferry.plans.run import Metrics, RunOptions, start_run
from rowferry.sources.files import materialize
from rowferry.sources.readers import Source
from rowferry.sources.tables import StoredTable, create_scratch_table
from rowferry.sources.warehouse import Warehouse

DRILL_DOWN_WIDTHS = (32**4, 32**3, 32**2, 32, 1)

_BITMAP_WIDTH = 4096


def reconcile(
    source: Source,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    *,
    digests_first: bool = False,
) -> DataFrame:
    """Report every key on which a target differs from its source.

    With ``digests_first``, only rows in key ranges with mismatched digests are joined. This
    costs a second scan but avoids nearly all of the shuffle when few rows differ.
    """
    report = warehouse.report("differences")

    def diff_table(layout: Layout) -> DataFrame:
        return differences(
            *get_comparison_inputs(source, warehouse, layout, digests_first), layout
        )

    with start_run(warehouse, "reconcile", options) as run:

        def compare_tables() -> Metrics:
            diffs = run.for_each(warehouse.layouts, diff_table)
            return {"differences": report.replace(by_table(diffs, diffs.get))}

        run.step(None, "compare", compare_tables)
    return report.read()


def get_comparison_inputs(
    source: Source, warehouse: Warehouse, layout: Layout, digests_first: bool
) -> list[DataFrame]:
    """Return source and target rows, optionally filtered to key ranges with mismatched digests."""
    dfs = [source.read(layout), warehouse.live_rows(layout)]
    if not digests_first:
        return dfs
    digests = [row_digests(df, layout) for df in dfs]
    ranges = create_scratch_table(
        disagreeing_ranges(*digests, _BITMAP_WIDTH), "disagreeing-ranges"
    )
    return [filter_by_key_ranges(df, layout.key, ranges, _BITMAP_WIDTH) for df in dfs]


def reconcile_sample(
    source: Source, warehouse: Warehouse, layout: Layout, sample_one_in: int
) -> tuple[int, int]:
    """Compare a deterministic sample of keys and return the sample size and mismatch count."""
    dfs = (source.read(layout), warehouse.live_rows(layout))
    observation = Observation()
    compared_df = compare_rows(
        *(sample_by_key(df, layout, sample_one_in) for df in dfs), layout
    )
    results_df = compared_df.select("row_key", "difference").observe(
        observation, F.count("*").alias("keys")
    )
    report = warehouse.table("reports/sampled_differences", layout.folder)
    mismatch_count = report.replace(results_df.where("difference IS NOT NULL"))
    return observation.get["keys"], mismatch_count


def compare_ranges(
    source: Source, warehouse: Warehouse, layout: Layout, width: int
) -> DataFrame:
    """Write range digests for the source and the target, then compare them."""

    def publish_digests(side: str, df: DataFrame) -> DataFrame:
        digests_df = range_digests(row_digests(df, layout), width)
        return warehouse.publish_report(f"digests/{side}/{layout.folder}", digests_df)

    return compare_digests(
        publish_digests("source", source.read(layout)),
        publish_digests("target", warehouse.live_rows(layout)),
    )


def drill_down(
    source_df: DataFrame,
    target_df: DataFrame,
    layout: Layout,
    widths: Sequence[int] = DRILL_DOWN_WIDTHS,
) -> DataFrame:
    """Find mismatched key ranges at each width, searching only the previous level's mismatches."""
    if any(
        parent_width % child_width for parent_width, child_width in pairwise(widths)
    ):
        raise ValueError("each width must divide the one before it")

    def compare_level(dfs: Sequence[DataFrame], width: int) -> StoredTable:
        ranges_df = disagreeing_ranges(*dfs, width).selectExpr(
            f"{widths.index(width) + 1} AS round_no",
            "range_no",
            f"{width}L AS width",
            "source_rows",
            "target_rows",
        )
        return create_scratch_table(ranges_df, "disagreeing-ranges")

    digests = [row_digests(df, layout) for df in (source_df, target_df)]
    levels = [compare_level(digests, widths[0])]

    # Materialize the row digests in the mismatched ranges to avoid rescanning either table.
    def materialize_candidates(df: DataFrame) -> DataFrame:
        return materialize(
            filter_by_key_ranges(df, "row_key", levels[0], widths[0]), "suspects"
        )

    candidates = run_in_parallel(
        source_df.sparkSession, materialize_candidates, digests
    ).values()
    for parent_width, width in pairwise(widths):
        filtered = [
            filter_by_key_ranges(df, "row_key", levels[-1], parent_width)
            for df in candidates
        ]
        levels.append(compare_level(filtered, width))
    return union_all(ranges.read() for ranges in levels)


def detect_deleted_keys(
    source: Source, warehouse: Warehouse, layout: Layout
) -> DataFrame:
    """Write bitmaps of the source keys and return target rows whose keys are missing from them."""
    bitmaps = warehouse.table("key_bitmaps", layout.folder)
    target_df = warehouse.live_rows(layout)
    bitmaps.replace(
        key_bitmaps(source.read(layout), layout.key).sortWithinPartitions("block")
    )
    deleted = create_scratch_table(
        find_missing_keys(target_df, layout.key, bitmaps.read()), "deleted-keys"
    )
    return target_df.join(
        broadcast_if_small(deleted.read(), deleted.size()), layout.key, "left_semi"
    )
