"""Check that batch cost scales with the affected key ranges rather than the table size."""

from bisect import bisect_right
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rowferry.operators.merge import CONVERGENT, Batch
from rowferry.plans.drills import PlannedFailure
from rowferry.plans.steps import apply_batch
from rowferry.sales import CUSTOMERS
from rowferry.sources.frames import create_small_df
from rowferry.sources.key_ranges import (
    MIN_BOUNDARY,
    RANGE_COLUMN,
    in_ranges,
    with_key_range,
)
from rowferry.sources.tables import StoredTable
from rowferry.streaming import replicate
from rowferry.streaming.replicate import LogReplication
from tests.helpers import FakeSource, customer

NUM_ROWS = 40_000


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with unsorted keys, split into two halves by a very large gap."""
    stored_table = StoredTable(spark, str(tmp_path), "id")
    df = spark.range(NUM_ROWS).selectExpr(
        "id + id % 2 * 1000000000000000 AS id", "'old' AS value"
    )
    stored_table.replace(df.repartition(4))
    return stored_table


def files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def get_folder_names(paths):
    return {path.parent.name for path in paths}


def change(table, keys_df, operation):
    changes_df = keys_df.withColumns(
        {"value": F.lit("new"), "cdc_operation": F.lit(operation)}
    )
    return apply_batch(table, Batch(changes_df, "id", changes_df.count()), CONVERGENT)


@pytest.mark.parametrize("ranges", [1, 2, 8, 9, 30_000])
def test_keys_map_to_correct_range_for_any_range_count(spark, tmp_path, ranges):
    boundaries = [MIN_BOUNDARY, *range(0, 10 * (ranges - 1), 10)]
    keys = [MIN_BOUNDARY, -1, 0, 9, 10, 29, 30, 69, 70, 299_979, 299_980, 2**63 - 1]
    expected = {key: boundaries[bisect_right(boundaries, key) - 1] for key in keys}
    input_path = str(tmp_path / "given")
    output_path = str(tmp_path / "laid_out")
    create_small_df(
        spark, [(key,) for key in (None, *keys)], "id bigint"
    ).write.parquet(input_path)
    df = spark.read.parquet(input_path)

    with_key_range(df, "id", boundaries).hint("rebalance", RANGE_COLUMN).write.parquet(
        output_path
    )
    assert dict(spark.read.parquet(output_path).collect()) == {
        None: MIN_BOUNDARY,
        **expected,
    }
    for selected in (set(), {MIN_BOUNDARY}, {*boundaries[1:4], boundaries[-1]}):
        actual = {
            key for (key,) in df.where(in_ranges("id", boundaries, selected)).collect()
        }
        assert actual == {
            key for key, boundary in expected.items() if boundary in selected
        }


def test_single_key_batch_reads_and_rewrites_one_partition(
    spark, table, small_and_large
):
    files_before = files(table.read())
    range_files = files(table.read_ranges(spark.range(500, 501)))
    assert (
        len(get_folder_names(files_before)) == 6
        and len(get_folder_names(range_files)) == 1
    )

    # Corrupt the other files so that any attempt to read them fails.
    for path in files_before - range_files:
        path.write_bytes(b"not parquet")
    metrics = change(table, spark.range(500, 501), "U")

    assert (metrics["rows_updated"], metrics["target_rows"]) == (1, NUM_ROWS)
    assert files_before - files(table.read()) == range_files
    assert get_folder_names(files(table.read()) - files_before) == get_folder_names(
        range_files
    )


def test_oversized_range_is_split(spark, table):
    change(table, spark.range(2 * 10**15, 2 * 10**15 + 2 * NUM_ROWS), "I")
    rows_per_file_df = table.read().groupBy(F.input_file_name()).count()
    assert table.size() == table.count() == 3 * NUM_ROWS
    assert rows_per_file_df.agg(F.max("count")).first()[0] < NUM_ROWS / 2


def test_table_can_be_emptied_and_repopulated(spark, table):
    metrics = change(table, table.read(), "D")
    assert (metrics["rows_deleted"], metrics["target_rows"], table.count()) == (
        NUM_ROWS,
        0,
        0,
    )
    edge_keys_df = spark.sql(
        f"SELECT explode(array(NULL, {-(2**63)}L, {2**63 - 1}L)) AS id"
    )
    assert (
        change(table, edge_keys_df, "I")["target_rows"]
        == table.read_ranges(edge_keys_df).count()
        == 3
    )


def test_stream_stores_one_log_position_per_key_and_prunes_lookups(spark, tmp_path):
    shop = FakeSource(spark)
    warehouse = shop.copied_to(tmp_path, CUSTOMERS)
    stream = LogReplication(warehouse)
    shop.insert(CUSTOMERS, *map(customer, range(12_000)))
    stream.absorb(shop.log(), "first")
    for batch_id in range(50):
        shop.update(CUSTOMERS, 7, city=f"city {batch_id}")
        stream.absorb(shop.log(shop.log_rows[-2:]), str(batch_id))

    lookup_key_df = spark.range(7, 8).toDF("row_key")
    assert stream.positions.count() == 12_000
    assert (
        len(get_folder_names(files(stream.positions.read_ranges(lookup_key_df)))) == 1
    )
    assert len(get_folder_names(files(stream.positions.read()))) > 1
    shop.assert_copied(warehouse)


def test_batch_is_reapplied_after_failure_between_position_and_row_writes(
    spark, tmp_path, monkeypatch
):
    def fail(*args):
        raise PlannedFailure

    shop = FakeSource(spark)
    warehouse = shop.copied_to(tmp_path, CUSTOMERS)
    shop.insert(CUSTOMERS, customer(1))
    with monkeypatch.context() as patch, pytest.raises(PlannedFailure):
        patch.setattr(replicate, "apply_batch", fail)
        LogReplication(warehouse).absorb(shop.log(), "0")
    LogReplication(warehouse).absorb(shop.log(), "0")
    shop.assert_copied(warehouse)
