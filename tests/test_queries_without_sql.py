"""Check queries that return estimates or timings against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest

from rowferry.queries import (
    copies,
    log_health,
    models,
    quality,
    upkeep,
    validation,
    watermarks,
)
from rowferry.queries.catalog import all_queries, get_reference_sql
from rowferry.queries.shared_sql import KEY_COLUMNS, WITH_TABLES, key_diff_sql
from rowferry.sales import SALES
from tests.helpers import connect_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, folders):
    return folders[request.param]


def exact(folder, select_sql):
    return connect_duckdb(folder).sql(f"{WITH_TABLES} {select_sql}").fetchall()


def is_close(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def test_every_query_is_tested():
    untested = [
        name
        for name, query in all_queries().items()
        if not get_reference_sql(query) and f"test_{name}" not in globals()
    ]
    assert untested == []


def test_extract_key_ranges(spark, folder):
    ranges = copies.extract_key_ranges(spark, folder).orderBy("range_no").collect()
    for layout in SALES:
        keys = [
            key
            for (key,) in exact(
                folder, f"SELECT {layout.key} FROM src_{layout.folder} ORDER BY 1"
            )
        ]
        table_ranges = [row for row in ranges if row.table_name == layout.name]
        assert [row.range_no for row in table_ranges] == list(
            range(1, min(16, len(keys)) + 1)
        )
        start = 0
        for row in table_ranges:
            assert (row.lower_key, row.upper_key) == (
                keys[start],
                keys[start + row.row_count - 1],
            )
            assert (
                abs(row.row_count - len(keys) / len(table_ranges))
                <= len(keys) / 100 + 2
            )
            start += row.row_count
        assert start == len(keys)


def test_approx_column_cardinality(spark, folder):
    rows = quality.approx_column_cardinality(spark, folder).collect()
    conn = connect_duckdb(folder)
    assert len(rows) == 46
    for side, table, column, non_null_count, estimate in rows:
        from_clause = f"{side} WHERE table_name = '{table}'"
        counts_sql = (
            f"SELECT count({column}), count(DISTINCT {column}) FROM {from_clause}"
        )
        [(expected_count, distinct_count)] = conn.sql(
            f"{WITH_TABLES} {counts_sql}"
        ).fetchall()
        assert non_null_count == expected_count
        assert is_close(estimate, distinct_count) and (estimate == 0) == (
            expected_count == 0
        )


def test_capture_lag_quantiles(spark, folder):
    lag_sql = "floor((epoch_us(captured_at) - epoch_us(commit_time)) / 1000)::bigint"
    daily_lags = exact(
        folder,
        f"SELECT table_name, commit_time::date, list_sort(list({lag_sql})) FROM changes GROUP BY ALL",
    )
    rows = {
        row[:2]: row
        for row in log_health.capture_lag_quantiles(spark, folder).collect()
    }
    assert len(rows) == len(daily_lags)
    for table, day, lags in daily_lags:
        row, n = rows[table, day], len(lags)
        assert (row.changes, row.max_ms) == (n, lags[-1])
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(bisect_left(lags, value) + 1, bisect_right(lags, value) + 1)
            assert any(abs(rank - quantile * n) <= n / 200 + 1 for rank in ranks)


def test_changed_keys_rolling(spark, folder):
    daily_keys = exact(
        folder,
        "SELECT table_name, commit_time::date, list(row_key) FROM changes GROUP BY ALL",
    )
    rows = {
        row[:2]: row for row in log_health.changed_keys_rolling(spark, folder).collect()
    }
    assert len(rows) == len(daily_keys)
    for table, day, keys in daily_keys:
        week_keys = {
            key
            for t, d, day_keys in daily_keys
            if t == table and 0 <= (day - d).days < 7
            for key in day_keys
        }
        row = rows[table, day]
        assert row.changes == len(keys)
        assert is_close(row.keys_day, len(set(keys))) and is_close(
            row.keys_week, len(week_keys)
        )


def test_sampled_reconciliation(spark, folder):
    key_counts = Counter(
        table for table, _ in exact(folder, f"SELECT DISTINCT {KEY_COLUMNS} FROM sides")
    )
    diff_counts = Counter(table for table, *_ in exact(folder, key_diff_sql("target")))
    rows = validation.sampled_reconciliation(spark, folder).collect()
    assert len(rows) == 4
    for table, sample_size, mismatches, estimate in rows:
        assert (
            abs(sample_size - key_counts[table] / 10)
            <= 1.5 * sqrt(key_counts[table]) + 2
        )
        assert abs(estimate - diff_counts[table]) <= 15 * sqrt(diff_counts[table]) + 20
        assert estimate == 10 * mismatches and mismatches <= diff_counts[table]


def test_deleted_key_screen(spark, folder):
    deleted = set(
        exact(
            folder,
            f"SELECT {KEY_COLUMNS}, modified_date FROM target ANTI JOIN source USING ({KEY_COLUMNS})",
        )
    )
    reported = set(map(tuple, validation.deleted_key_screen(spark, folder).collect()))
    assert reported <= deleted
    deleted_counts = Counter(table for table, *_ in deleted)
    for table, missed_count in Counter(
        table for table, *_ in deleted - reported
    ).items():
        assert missed_count <= 0.03 * deleted_counts[table] + 3


def test_range_checksums(spark, folder):
    row_counts = Counter(
        (side, table, key // 100)
        for side, table, key in exact(folder, f"SELECT side, {KEY_COLUMNS} FROM sides")
    )
    diff_ranges = {
        (table, key // 100) for table, key, _ in exact(folder, key_diff_sql("target"))
    }
    rows = validation.range_checksums(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        {group_key[1:] for group_key in row_counts}
    )
    for row in rows:
        assert (row.source_rows, row.target_rows) == (
            row_counts["source", *row[:2]],
            row_counts["target", *row[:2]],
        )
        assert (
            row.in_sync
            == (row[:2] not in diff_ranges)
            == (row.source_digest == row.target_digest)
        )
        assert (row.source_digest is None) == (row.source_rows == 0)


def test_load_metrics(spark, folder):
    def count_by_table(relation):
        return Counter(
            table for (table,) in exact(folder, f"SELECT table_name FROM {relation}")
        )

    staged = count_by_table("stamped")
    totals = count_by_table("upserted")
    updated = count_by_table(f"stamped SEMI JOIN target USING ({KEY_COLUMNS})")
    rows = watermarks.load_metrics(spark, folder).collect()
    assert len(rows) == 4
    for table, *metrics, duration_ms in rows:
        inserted = staged[table] - updated[table]
        assert metrics == [
            staged[table],
            staged[table],
            inserted,
            updated[table],
            totals[table],
        ]
        assert duration_ms >= 0


def test_run_history(spark, folders):
    rows = (
        upkeep.run_history(spark, folders["sample"])
        .orderBy("run_id", "step_no")
        .collect()
    )
    runs = [(row.pipeline, row.outcome) for row in rows if row.step == "run"]
    assert runs == [
        ("watermark_load", "succeeded"),
        ("cdc_load", "failed"),
        ("cdc_load", "succeeded"),
    ]
    attempts = [
        row
        for row in rows
        if (row.pipeline, row.table_name, row.step)
        == ("watermark_load", "Products", "stage")
    ]
    assert [(row.attempt, row.outcome) for row in attempts] == [
        (1, "failed"),
        (2, "succeeded"),
    ]
    assert all(
        "PlannedFailure" in row.detail for row in rows if row.outcome == "failed"
    )


def area_under_roc(labelled_scores):
    negatives = sorted(score for label, score in labelled_scores if not label)
    positives = [score for label, score in labelled_scores if label]
    doubled_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u_statistic / (2 * len(positives) * len(negatives))


def test_order_change_likelihood(spark, folder):
    active_orders = exact(
        folder,
        """
        SELECT row_key, bool_or(commit_time >= '2025-03-22' AND commit_time < '2025-03-29'),
            max((start_lsn, seqval, op_code, commit_time)) FILTER (commit_time < '2025-03-22')
                AS last
        FROM changes WHERE table_name = 'Orders' GROUP BY row_key HAVING last[3] != 1""",
    )
    rows = models.order_change_likelihood(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in active_orders)
    assert all(0 <= row.probability <= 1 for row in rows)
    label_counts = Counter(row.changed for row in rows)
    if min(label_counts[True], label_counts[False]) >= 100:
        recency_auc = area_under_roc(
            [(changed, latest[3]) for _, changed, latest in active_orders]
        )
        assert area_under_roc([row[1:] for row in rows]) >= recency_auc
