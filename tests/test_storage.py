from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rowferry.sources.control import ControlEntry, ControlTable
from rowferry.sources.files import new_scratch_path
from rowferry.sources.tables import StoredTable


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with IDs 0 to 79 in eight files, at a path that requires URI escaping."""
    stored_table = StoredTable(spark, str(tmp_path / "my table é%"))
    stored_table.replace(spark.range(80, numPartitions=8))
    return stored_table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_rewrite_skips_files_without_affected_rows(table):
    original_files = set(table.read().inputFiles())
    table.rewrite(lambda df: df.where("id = 15"), lambda df: df.where("id != 15"))
    assert ids(table.read()) == [n for n in range(80) if n != 15]
    assert len(original_files & set(table.read().inputFiles())) == 7
    assert len(table.superseded_files()) == 1
    assert table.size() == 79


def test_replace_accepts_df_derived_from_same_table(table):
    original_df = table.read()
    assert table.replace(original_df.where("id < 2")) == 2
    assert ids(table.read()) == [0, 1]
    assert original_df.count() == 80


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("disk full"))
        .alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, notes={"batch": 2})
    assert table.count() == 80
    assert table.notes() == {}


def test_rewrite_fails_on_concurrent_commit(spark, table):
    def transform_with_concurrent_append(df):
        StoredTable(spark, table.path).append(spark.range(100, 101))
        return df.where("false")

    with pytest.raises(FileExistsError):
        table.rewrite(lambda df: df, transform_with_concurrent_append)
    assert table.count() == 81


def test_append_matches_columns_by_name(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(spark.sql("SELECT 1 AS a, 2 AS b"))
    stored_table.append(spark.sql("SELECT 4 AS b, 3 AS a"))
    assert sorted(map(tuple, stored_table.read().collect())) == [(1, 2), (3, 4)]


def test_rewrite_does_not_modify_adopted_files(spark, tmp_path):
    source_dir = tmp_path / "given"
    spark.range(5).write.parquet(str(source_dir))
    original_contents = {file: file.read_bytes() for file in source_dir.iterdir()}
    stored_table = StoredTable(spark, str(tmp_path / "own")).adopt(
        str(source_dir), spark.range(0).schema
    )
    stored_table.rewrite(lambda df: df, lambda df: df.where("id > 2"))
    assert ids(stored_table.read()) == [3, 4]
    assert {
        file: file.read_bytes() for file in source_dir.iterdir()
    } == original_contents


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_watermark_and_lsn_advance_independently(spark, tmp_path):
    control = ControlTable(spark, str(tmp_path))
    now = datetime(2025, 3, 9, 2, 30, 0, 123456)
    entry = ControlEntry(
        "Orders", None, "0x" + "0" * 20, "CDC_BASELINE", None, "order_id"
    )
    control.replace([entry])
    control.advance_watermark("Orders", now, now)
    expected = replace(
        entry, last_watermark=now, last_run_status="SUCCESS", last_run_time=now
    )
    assert control.entries() == {"Orders": expected}
    assert control.advance_lsn("Orders", "0x" + "1" * 20, now).last_watermark == now
    assert control.read().first().last_watermark == now
    with pytest.raises(ValueError, match="Invoices"):
        control.advance_watermark("Invoices", now, now)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert Path(first_path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
