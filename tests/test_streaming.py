"""Test streaming jobs with out-of-order, replayed and partially failed micro-batches."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from rowferry.plans.drills import PlannedFailure
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, SALES
from rowferry.sources.readers import log_schema
from rowferry.sources.warehouse import Warehouse
from rowferry.streaming.archive import DeduplicatedLog, LogArchive
from rowferry.streaming.feed import file_stream, start_stream
from rowferry.streaming.order_matching import OrderLineMatcher
from rowferry.streaming.period_history import Scd2History
from rowferry.streaming.replicate import LogReplication, LatestRowUpsert
from rowferry.streaming.totals import customer_revenue_deltas
from tests.helpers import (
    START,
    FakeSource,
    collect_by_key,
    customer,
    make_df,
    line,
    order,
)


@pytest.fixture
def shop(spark):
    source = FakeSource(spark)
    source.insert(CUSTOMERS, customer(1), customer(2))
    return source


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), SALES)


def test_late_or_replayed_log_rows_do_not_revert_newer_changes(
    shop, tmp_path, small_and_large
):
    warehouse = shop.copied_to(tmp_path, CUSTOMERS)
    shop.update(CUSTOMERS, 1, city="Bexley")
    shop.insert(CUSTOMERS, customer(3), customer(4))
    older_rows = list(shop.log_rows)
    shop.update(CUSTOMERS, 1, city="Crewe")
    shop.delete(CUSTOMERS, 3)

    for batch_id, rows in enumerate(
        [shop.log_rows[len(older_rows) :], older_rows, older_rows]
    ):
        LogReplication(warehouse).absorb(shop.log(rows), str(batch_id))

    shop.assert_copied(warehouse)


def test_upsert_ignores_stale_rows(spark, shop, tmp_path):
    warehouse = shop.copied_to(tmp_path, CUSTOMERS)
    next_day = START + timedelta(days=1)
    latest_row = customer(1, city="Crewe", modified_date=next_day)
    job = LatestRowUpsert(warehouse, CUSTOMERS, ["city"])

    for rows in (
        [latest_row],
        [
            customer(1, city="Bexley", modified_date=next_day),
            customer(2, city="Derby", modified_date=START),
        ],
    ):
        job.absorb(make_df(spark, rows, CUSTOMERS.schema), "any")

    assert collect_by_key(warehouse.target(CUSTOMERS).read()) == {
        **shop.tables[CUSTOMERS],
        1: latest_row,
    }


def test_archive_deduplicates_valid_and_quarantined_rows(spark, shop, tmp_path):
    valid = shop.log_rows
    invalid = [
        {**valid[0], "seqval": 8, "customer_id": None},
        {**valid[0], "seqval": 9, "op_code": 5},
    ]
    archive = LogArchive(
        spark, str(tmp_path / "rows"), str(tmp_path / "quarantine"), SALES
    )

    for batch_id, rows in enumerate([valid[:1] * 2 + invalid, valid + invalid]):
        archive.absorb(shop.log(rows), str(batch_id))

    assert sorted(row.row_key for row in archive.read().collect()) == [1, 2]
    reasons = [row.reason for row in archive.read_quarantine().collect()]
    assert sorted(reasons) == ["no_key", "unknown_op"]
    assert (
        tmp_path / "rows" / "table_name=Customers" / "commit_date=2025-03-01"
    ).is_dir()


def test_uncommitted_files_from_killed_append_are_not_published(spark, shop, tmp_path):
    # Hadoop's committer keeps the output of finished tasks here until their job commits.
    task_output_dir = (
        tmp_path / "rows" / "_temporary" / "0" / "task_202503010000_0001_m_000000"
    )
    for path in (task_output_dir, tmp_path / "rows"):
        archive = LogArchive(spark, str(path), str(tmp_path / "quarantine"), SALES)
        archive.absorb(shop.log(), "0")
    assert archive.read().count() == len(shop.log_rows)


def test_stream_resumes_after_mid_batch_failure_without_double_counting(
    spark, shop, warehouse, tmp_path, monkeypatch
):
    input_path = str(tmp_path / "inbox")

    def run_stream():
        job = customer_revenue_deltas(warehouse)
        stream_df = file_stream(spark, input_path, log_schema(SALES))
        start_stream(
            stream_df, job.absorb, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return sorted(map(tuple, job.table.read().collect()))

    def failing_add(self, df):
        raise PlannedFailure

    shop.insert(ORDERS, order(1), order(2))
    shop.log().write.parquet(input_path)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DeduplicatedLog, "add", failing_add)
        run_stream()

    shop.update(ORDERS, 2, customer_id=2, total_amount=Decimal(25))
    shop.log().write.parquet(input_path, mode="append")
    assert run_stream() == [(1, 1, Decimal(10)), (2, 1, Decimal(25))]


def test_late_change_splits_or_merges_scd2_periods(shop, warehouse, small_and_large):
    for customer_id, city in [
        (1, "Bexley"),
        (1, "Ashford"),
        (2, "Crewe"),
        (2, "Crewe"),
    ]:
        shop.update(CUSTOMERS, customer_id, city=city)
    late_rows = [row for row in shop.log_rows if row["commit_time"].minute in (2, 4)]
    history = Scd2History(warehouse, "cities", CUSTOMERS, ["city"])

    def process_and_collect(rows):
        history.absorb(shop.log(rows), "any")
        periods_df = history.table.read().selectExpr(
            "customer_id", "minute(valid_from)", "minute(valid_to)", "city"
        )
        return sorted(map(tuple, periods_df.collect()))

    assert process_and_collect(
        [row for row in shop.log_rows if row not in late_rows]
    ) == [
        (1, 1, None, "Ashford"),
        (2, 1, 5, "Ashford"),
        (2, 5, None, "Crewe"),
    ]
    assert (
        process_and_collect(late_rows)
        == process_and_collect(late_rows)
        == [
            (1, 1, 2, "Ashford"),
            (1, 2, 3, "Bexley"),
            (1, 3, None, "Ashford"),
            (2, 1, 4, "Ashford"),
            (2, 4, None, "Crewe"),
        ]
    )


def test_order_line_matches_late_arriving_order(shop, warehouse, small_and_large):
    shop.insert(ORDERS, order(1, customer_id=2))
    shop.clock += timedelta(minutes=59)
    shop.insert(ORDER_ITEMS, line(1))
    shop.insert(ORDER_ITEMS, line(2))
    matcher = OrderLineMatcher(warehouse)

    def process_and_collect(rows):
        matcher.absorb(matcher.inserts(shop.log(rows), shop.log(rows)), "any")
        return sorted(
            map(tuple, matcher.read().select("order_item_id", "customer_id").collect())
        )

    assert process_and_collect(shop.log_rows[-2:]) == [(1, None), (2, None)]
    assert process_and_collect(shop.log_rows[:-2]) == [(1, 2), (2, None)]
    assert process_and_collect(shop.log_rows) == [(1, 2), (2, None)]
