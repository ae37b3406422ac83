from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from rowferry.plans import run
from rowferry.plans.drills import PlannedFailure, with_injected_failure
from rowferry.plans.full_load import full_load, full_load_with_baseline
from rowferry.plans.run import RunOptions, read_run_log, start_run
from rowferry.plans.steps import copy_rows
from rowferry.plans.watermark_load import WatermarkLoadWithDeletes, WatermarkLoad
from rowferry.sales import CUSTOMERS
from rowferry.sources import readers
from rowferry.sources.readers import FolderSource
from rowferry.sources.tables import StoredTable
from rowferry.sources.warehouse import Warehouse
from tests.helpers import OPTIONS, FakeSource, collect_by_key, customer, make_df


@pytest.fixture
def shop(spark):
    source = FakeSource(spark)
    source.insert(CUSTOMERS, customer(1), customer(2), customer(3))
    return source


@pytest.fixture
def warehouse(shop, tmp_path):
    return shop.copied_to(tmp_path, CUSTOMERS)


def entry(warehouse):
    return warehouse.control.entries()["Customers"]


def test_full_load_overwrites_target(shop, warehouse):
    shop.delete(CUSTOMERS, 1)
    reports = full_load(shop, warehouse, OPTIONS)
    shop.assert_copied(warehouse)
    assert reports["Customers"].figures == {"rows_read": 2, "rows_written": 2}


def test_failed_copy_is_retried_once_after_30_seconds(shop, warehouse, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(run, "sleep", retry_delays.append)
    full_load(shop, warehouse, with_injected_failure(RunOptions(), CUSTOMERS, "copy"))
    assert retry_delays == [30]


def test_baseline_is_not_stored_when_copy_fails(spark, shop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [CUSTOMERS])
    with pytest.raises(PlannedFailure):
        full_load_with_baseline(
            shop,
            shop.log(),
            warehouse,
            with_injected_failure(replace(OPTIONS, retries=0), CUSTOMERS, "copy"),
        )
    assert not warehouse.control.exists()
    assert {row.outcome for row in read_run_log(warehouse).collect()} == {"failed"}


def test_copy_fails_on_row_count_mismatch(shop):
    class LossySink:
        def replace(self, df):
            return df.count()

        def count(self):
            return 1

    with pytest.raises(RuntimeError, match="read 3 rows but wrote 1"):
        copy_rows(shop.read(CUSTOMERS), LossySink())


def test_run_is_logged_as_running_until_complete(warehouse):
    def get_outcomes():
        return [
            row.outcome
            for row in read_run_log(warehouse).where("pipeline = 'slow'").collect()
        ]

    with start_run(warehouse, "slow", OPTIONS):
        assert get_outcomes() == ["running"]
    assert get_outcomes() == ["succeeded"]


def test_load_applies_inserts_and_updates_but_not_deletes(shop, warehouse):
    initial_entry = entry(warehouse)
    deleted_row = shop.tables[CUSTOMERS][2]
    shop.delete(CUSTOMERS, 2)
    shop.update(CUSTOMERS, 1, city=None)
    shop.insert(CUSTOMERS, customer(4))

    metrics = WatermarkLoad(shop, warehouse, OPTIONS).run()["Customers"].figures

    assert collect_by_key(warehouse.target(CUSTOMERS).read()) == {
        **shop.tables[CUSTOMERS],
        2: deleted_row,
    }
    assert (
        metrics["rows_read"],
        metrics["rows_inserted"],
        metrics["rows_updated"],
    ) == (2, 1, 1)
    assert entry(warehouse) == replace(
        initial_entry, last_watermark=shop.clock, last_run_status="SUCCESS"
    )


def test_run_without_changes_clears_staging_and_rewrites_no_files(shop, warehouse):
    shop.update(CUSTOMERS, 1, city="Bexley")
    load = WatermarkLoad(shop, warehouse, OPTIONS)
    load.run()
    target_files = warehouse.target(CUSTOMERS).read().inputFiles()
    load.run()
    assert load.staging(CUSTOMERS).count() == 0
    assert warehouse.target(CUSTOMERS).read().inputFiles() == target_files


def test_stage_only_run_does_not_advance_checkpoint(shop, warehouse):
    initial_entry = entry(warehouse)
    shop.update(CUSTOMERS, 1, city="Bexley")
    WatermarkLoad(shop, warehouse, OPTIONS).run(stage_only=True)
    assert entry(warehouse) == initial_entry


@pytest.mark.parametrize("step", ["merge", "checkpoint"])
def test_rerun_after_failure_does_not_lose_or_duplicate_rows(shop, warehouse, step):
    initial_entry = entry(warehouse)
    shop.insert(CUSTOMERS, customer(4))
    with pytest.raises(PlannedFailure):
        WatermarkLoad(
            shop, warehouse, with_injected_failure(OPTIONS, CUSTOMERS, step)
        ).run()
    assert entry(warehouse) == initial_entry

    shop.update(CUSTOMERS, 1, city="Bexley")
    WatermarkLoad(shop, warehouse, OPTIONS).run()
    shop.assert_copied(warehouse)


def make_daily_partitioned_df(spark):
    rows = [customer(day, modified_date=datetime(2025, 3, day)) for day in range(1, 5)]
    return make_df(spark, rows, CUSTOMERS.schema).repartitionByRange(4, "customer_id")


@pytest.mark.parametrize("kind", ["plain", "stored"])
def test_files_with_no_rows_after_watermark_are_skipped(spark, tmp_path, kind):
    daily_df = make_daily_partitioned_df(spark)
    path = str(tmp_path / "my source" / "customers")
    if kind == "stored":
        StoredTable(spark, path).replace(daily_df)
    else:
        daily_df.write.parquet(path)

    recent = FolderSource(spark, str(tmp_path / "my source")).recent(
        CUSTOMERS, datetime(2025, 3, 2)
    )

    # Corrupt the oldest file so that any attempt to read it fails.
    next(tmp_path.rglob("part-00000-*.parquet")).write_bytes(b"unreadable")
    assert recent.high_watermark == datetime(2025, 3, 4)
    assert sorted(collect_by_key(recent.rows)) == [3, 4]


def test_no_rows_are_missed_when_file_list_exceeds_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(readers, "_MOST_NAMED_FILES", 2)
    make_daily_partitioned_df(spark).write.parquet(str(tmp_path / "customers"))
    recent = FolderSource(spark, str(tmp_path)).recent(CUSTOMERS, datetime(2025, 3, 1))
    assert collect_by_key(recent.rows).keys() >= {2, 3, 4}


def test_duplicate_source_keys_are_rejected_before_merge(shop, warehouse):
    initial_entry = entry(warehouse)
    shop.insert(CUSTOMERS, customer(4))
    shop.tables[CUSTOMERS]["again"] = shop.tables[CUSTOMERS][4]
    with pytest.raises(ValueError, match="2 staged rows have customer_id = 4"):
        WatermarkLoad(shop, warehouse, OPTIONS).run()
    assert warehouse.target(CUSTOMERS).count() == 3
    assert entry(warehouse) == initial_entry


def test_empty_source_resets_watermark_to_1900(shop, warehouse):
    shop.tables[CUSTOMERS].clear()
    WatermarkLoad(shop, warehouse, OPTIONS).run()
    assert entry(warehouse).last_watermark == datetime(1900, 1, 1)


def test_load_with_deletes_detects_deleted_rows_and_late_commits(
    shop, warehouse, small_and_large
):
    shop.delete(CUSTOMERS, 2)
    shop.insert(CUSTOMERS, customer(4, modified_date=shop.clock - timedelta(hours=23)))
    load = WatermarkLoadWithDeletes(shop, warehouse, OPTIONS)
    load.run()
    shop.assert_copied(warehouse)
    assert list(collect_by_key(load.removed_keys(CUSTOMERS).read())) == [2]
