"""With a third of all rows on one key, results stay correct and the hot key spans partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowferry.operators.joins import find_hot_keys, skew_join
from rowferry.operators.key_moves import resolve_key_moves
from rowferry.operators.ordered import NearestNonNull, OrderedGroups, RunningCount
from tests.helpers import settings

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Keep Spark from broadcasting or coalescing the small test data."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, spark_conf):
        yield


def make_skewed_df(spark, hot_key="7"):
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        f"if(id % 3 = 0, {hot_key}, id % 2000) AS key",
        "if(id % 7001 < 3, id, NULL) AS rare",
    )


def get_max_partition_fraction(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(row_count for _, row_count, _ in partition_stats_df.collect()) / NUM_ROWS


def have_same_rows(left, right):
    return (
        left.toArrow().sort_by("id").to_pylist()
        == right.toArrow().sort_by("id").to_pylist()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = make_skewed_df(spark)
    right = spark.range(1, 2000, 2).selectExpr("int(id) AS key", "id * 2 AS value")
    assert len(find_hot_keys(left, ["key"])) == 1
    assert have_same_rows(
        skew_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_skew_join_splits_hot_key_across_partitions(spark, hot):
    left = make_skewed_df(spark, hot)
    right = spark.range(2000).selectExpr("id AS key", "id AS value")
    assert get_max_partition_fraction(left.join(right, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(skew_join(left, right, ["key"], "left")) < 1 / 4


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(make_skewed_df(spark), make_skewed_df(spark), ["key"], "full")


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_scan_matches_window_functions_and_splits_hot_key(spark, hot):
    df = make_skewed_df(spark, hot)
    is_even = F.col("id") % 2 == 0
    actual_df = OrderedGroups(df, ["key"], ["id"]).scan(
        df,
        before=NearestNonNull(F.col("rare")),
        after=NearestNonNull(F.col("rare"), backwards=True),
        up=RunningCount(is_even),
        down=RunningCount(is_even, backwards=True),
    )
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(sort_order("id"))
        for sort_order in (F.asc, F.desc)
    )
    expected_df = df.withColumns(
        {
            "before": F.last("rare", True).over(
                asc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.last("rare", True).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "up": F.count_if(is_even).over(asc_window),
            "down": F.count_if(is_even).over(desc_window),
        }
    )
    assert have_same_rows(actual_df, expected_df)
    assert get_max_partition_fraction(expected_df) > 1 / 3
    assert get_max_partition_fraction(actual_df) < 1 / 4


def test_resolve_key_moves_follows_long_chain_to_final_key(spark):
    moves_df = spark.range(50).selectExpr(
        "unhex(lpad(hex(id), 20, '0')) AS start_lsn",
        "0L AS seqval",
        "'Orders' AS table_name",
        "id % 3 AS old_key",
        "(id + 1) % 3 AS new_key",
    )
    resolved = resolve_key_moves(moves_df).orderBy("start_lsn").collect()
    assert [(row.final_key, row.hops) for row in resolved] == [
        (50 % 3, 50 - n) for n in range(50)
    ]
