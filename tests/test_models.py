from datetime import date, datetime, timedelta

import numpy as np
import pytest

from rowferry.models import order_changes, volumes
from rowferry.sales import ORDERS
from rowferry.sources.frames import create_small_df
from tests.helpers import START, FakeSource, order

COUNTS_SCHEMA = (
    "table_name string, op_code int, hour_start timestamp_ntz, changes bigint"
)


def make_hourly_counts(spark, series):
    """Build a DataFrame of hourly counts starting on March 1, omitting hours with no changes."""
    rows = [
        ("Orders", 4, START + timedelta(hours=n), int(c))
        for n, c in enumerate(series)
        if c
    ]
    return create_small_df(spark, rows, COUNTS_SCHEMA)


def test_seasonality_matches_least_squares_fit_on_training_weeks_only(spark):
    series = np.random.default_rng(0).choice([0, 0, 0, 3, 40], size=3 * 168)
    hours = np.arange(len(series))
    design_matrix = np.hstack([np.eye(24)[hours % 24], np.eye(7)[hours // 24 % 7]])
    coefficients = np.linalg.lstsq(design_matrix[:336], series[:336])[0]
    counts_df = make_hourly_counts(spark, series)

    seasonality = volumes.fit_seasonality(counts_df, [ORDERS], START.date(), weeks=2)
    forecast_df = volumes.forecast(
        seasonality, counts_df, [ORDERS], date(2025, 3, 15), days=7
    )

    rows = forecast_df.orderBy("hour_start").collect()
    expected = np.maximum(design_matrix[336:] @ coefficients, 0)
    assert [row.predicted for row in rows] == pytest.approx(expected, abs=1e-4)
    assert [row.actual for row in rows] == list(series[336:])


def test_burst_is_detected_without_skewing_baseline(spark):
    series = [10] * 24 * 5
    series[30], series[31] = 10_000, 16
    counts_df = make_hourly_counts(spark, series)
    bursts = volumes.detect_bursts(
        counts_df, volumes.fit_baselines(counts_df, [ORDERS])
    ).collect()
    assert list(map(tuple, bursts)) == [
        ("Orders", 4, datetime(2025, 3, 2, 6), 10_000, 10.0, 1.0)
    ]


def test_changes_at_or_after_cutoff_affect_only_label(spark):
    shop = FakeSource(spark)
    shop.insert(ORDERS, order(1), order(2), order(3), order(4, status=None))
    shop.delete(ORDERS, 3)
    cutoff = shop.clock + timedelta(minutes=1)
    pre_cutoff_log_df = shop.log()
    shop.update(ORDERS, 1, status="Paid")
    shop.clock = cutoff + order_changes.PREDICTION_HORIZON
    shop.delete(ORDERS, 2)

    features_df = order_changes.build_order_features(shop.log(), cutoff)

    assert {row.order_id: row.changed for row in features_df.collect()} == {
        1: True,
        2: False,
        4: False,
    }
    expected_df = order_changes.build_order_features(pre_cutoff_log_df, cutoff)
    assert sorted(features_df.drop("changed").collect()) == sorted(
        expected_df.drop("changed").collect()
    )
