from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rowferry.operators.joins import MOST_BROADCAST_ROWS
from rowferry.operators.merge import (
    CONVERGENT,
    STRICT,
    UPSERT,
    Batch,
    merge,
    split_conflicts,
)
from rowferry.plans.steps import apply_batch
from rowferry.sources.frames import create_small_df
from rowferry.sources.tables import StoredTable
from tests.helpers import get_query_plan, settings

STAGING_SCHEMA = "id bigint, value string, cdc_operation string"

# Each case lists the CDC operation, whether the key exists in the target, and the expected value
# after an upsert, a strict merge and a convergent merge.
OUTCOMES = [
    ("I", False, "new", "new", "new"),
    ("I", True, "new", "old", "new"),
    ("U", False, "new", None, "new"),
    ("U", True, "new", "new", "new"),
    ("D", False, "new", None, None),
    ("D", True, "new", None, None),
    (None, False, "new", None, None),
    (None, True, "new", "old", "old"),
    ("u", True, "new", "old", "old"),
]


@pytest.mark.parametrize("rule, column", [(UPSERT, 2), (STRICT, 3), (CONVERGENT, 4)])
def test_each_cdc_operation_on_matched_and_unmatched_keys(
    spark, small_and_large, rule, column
):
    existing_rows = [(key, "old") for key, case in enumerate(OUTCOMES) if case[1]]
    target_df = create_small_df(
        spark, [*existing_rows, (99, "untouched")], "id bigint, value string"
    )
    staged_df = create_small_df(
        spark,
        [(key, "new", case[0]) for key, case in enumerate(OUTCOMES)],
        STAGING_SCHEMA,
    )
    batch = Batch(staged_df, "id", len(OUTCOMES))
    expected = [
        (key, case[column]) for key, case in enumerate(OUTCOMES) if case[column]
    ]

    merged_df = merge(target_df, batch, rule)
    assert sorted(map(tuple, merged_df.collect())) == [*expected, (99, "untouched")]
    assert sorted(merge(merged_df, batch, rule).collect()) == sorted(
        merged_df.collect()
    )


def test_duplicate_and_null_keys_merge_consistently_at_any_batch_size(
    spark, small_and_large
):
    target_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], "id bigint, value string"
    )
    staged_df = create_small_df(
        spark, [(1, "new", None), (None, "d", None)], STAGING_SCHEMA
    )
    merged_rows = merge(target_df, Batch(staged_df, "id", 2), UPSERT).collect()
    assert sorted(map(tuple, merged_rows), key=str) == [
        (1, "new"),
        (None, "c"),
        (None, "d"),
    ]


def test_apply_batch_reports_metrics_and_keeps_unaffected_files(
    spark, tmp_path, small_and_large
):
    target = StoredTable(spark, str(tmp_path))
    target.replace(spark.range(0, 800_000, 1000, 8).withColumn("value", F.lit("old")))
    files_before = set(target.read().inputFiles())
    rows = [
        (10_000, None, "U"),
        (11_000, "old", "D"),
        (12_000, "new", "I"),
        (900_000, "new", "I"),
    ]

    metrics = apply_batch(
        target, Batch(create_small_df(spark, rows, STAGING_SCHEMA), "id", 4), STRICT
    )

    assert metrics == {
        "rows_inserted": 1,
        "rows_updated": 1,
        "rows_deleted": 1,
        "rows_ignored": 1,
        "target_rows": 800,
    }
    assert len(files_before & set(target.read().inputFiles())) == 7
    assert target.read().where("id = 10000").first().value is None


def test_small_batch_merges_without_shuffle(spark):
    target_df = spark.range(1000).withColumn("value", F.lit("old"))
    batch = Batch(create_small_df(spark, [(1, "new", "U")], STAGING_SCHEMA), "id", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert " Exchange" not in get_query_plan(merge(target_df, batch, STRICT))


def test_large_batch_is_not_broadcast_and_output_is_range_partitioned(spark):
    target_df = spark.range(4000).withColumn("value", F.lit("old"))
    staged_df = spark.range(0, 8000, 3).selectExpr(
        "id", "'new' AS value", "'U' AS cdc_operation"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        merged_df = merge(
            target_df, Batch(staged_df, "id", MOST_BROADCAST_ROWS + 1), CONVERGENT
        )
        plan = get_query_plan(merged_df)
        bounds = (
            merged_df.groupBy(F.spark_partition_id())
            .agg(F.min("id"), F.max("id"))
            .collect()
        )
    assert "Broadcast" not in plan and plan.count(") Exchange") == 1
    assert len(bounds) == 8
    assert all(left[2] < right[1] for left, right in pairwise(sorted(bounds)))


def test_split_conflicts_deduplicates_and_separates_conflicting_rows(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, None), (2, None), (3, None), (None, "a")]
    valid_batch, conflicts_df = split_conflicts(
        create_small_df(spark, rows, "id bigint, value string"), "id"
    )
    assert sorted(map(tuple, valid_batch.rows.collect())) == [(1, "a"), (3, None)]
    assert sorted(map(tuple, conflicts_df.collect()), key=str) == [
        (2, "a"),
        (2, None),
        (None, "a"),
    ]
