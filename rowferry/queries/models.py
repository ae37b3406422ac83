"""Queries that fit models on the change log, save them and score with the saved models."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rowferry.models import order_changes, volumes
from rowferry.queries.data import SalesData
from rowferry.queries.shared_sql import WITH_TABLES
from rowferry.sales import SALES
from rowferry.sources.files import materialize
from rowferry.sources.frames import create_small_df

logger = logging.getLogger(__name__)

_HOURLY_COUNTS_CTE = """
counts AS (
    SELECT table_name, op_code, date_trunc('hour', commit_time) AS hour_start, count(*) AS n
    FROM changes GROUP BY ALL
)"""


def change_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each table's hourly change volume for week 4 of March 2025 from weeks 1-3."""
    data = SalesData(spark, sf_dir)
    counts_df = materialize(volumes.hourly_counts(data.log, SALES), "hourly-counts")
    seasonality_table = data.empty_warehouse().table("models", "volume_rhythm")
    seasonality_table.replace(
        volumes.fit_seasonality(counts_df, SALES, date(2025, 3, 1), weeks=3)
    )
    return volumes.forecast(
        seasonality_table.read(), counts_df, SALES, date(2025, 3, 22), days=7
    )


CHANGE_VOLUME_FORECAST_SQL = f"""{WITH_TABLES}, {_HOURLY_COUNTS_CTE},
hours AS (
    SELECT table_name,
        unnest(range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-29', INTERVAL 1 HOUR)) AS hour_start
    FROM names
),
filled AS (
    SELECT table_name, hour_start, coalesce(sum(n), 0)::bigint AS actual,
        if(hour_start < '2025-03-22', actual, NULL) AS known
    FROM hours LEFT JOIN counts USING (table_name, hour_start) GROUP BY table_name, hour_start
)
SELECT table_name, hour_start,
    round(greatest(0, avg(known) OVER (PARTITION BY table_name, hour(hour_start))
        + avg(known) OVER (PARTITION BY table_name, dayofweek(hour_start))
        - avg(known) OVER (PARTITION BY table_name)), 4) AS predicted,
    actual
FROM filled QUALIFY hour_start >= '2025-03-22'
"""


def change_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect hours in which a table's insert, update or delete count far exceeds its baseline."""
    data = SalesData(spark, sf_dir)
    counts_df = materialize(volumes.hourly_counts(data.log, SALES), "hourly-counts")
    baselines_table = data.empty_warehouse().table("models", "volume_baselines")
    baselines_table.replace(volumes.fit_baselines(counts_df, SALES))
    return volumes.detect_bursts(counts_df, baselines_table.read())


CHANGE_VOLUME_ANOMALIES_SQL = f"""{WITH_TABLES}, {_HOURLY_COUNTS_CTE},
days AS (SELECT DISTINCT hour_start::date::timestamp AS day FROM counts),
hours AS (SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start FROM days),
filled AS (
    SELECT table_name, op_code, hour_start, coalesce(n, 0) AS changes
    FROM (SELECT *, unnest((SELECT list(hour_start) FROM hours)) AS hour_start
        FROM (SELECT DISTINCT table_name, op_code FROM counts))
    LEFT JOIN counts USING (table_name, op_code, hour_start)
),
centred AS (
    SELECT *, median(changes) OVER (PARTITION BY table_name, op_code, hour(hour_start)) AS usual
    FROM filled
)
SELECT *, greatest(1, median(abs(changes - usual)) OVER (
    PARTITION BY table_name, op_code, hour(hour_start))) AS spread
FROM centred QUALIFY changes > usual + 6 * spread
"""


def order_change_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each order existing on 22 March 2025 changes within a week.

    The result includes the actual outcome. The model is trained on the previous week, and its
    ROC AUC is published as a report in the same warehouse.
    """
    data = SalesData(spark, sf_dir)
    warehouse = data.empty_warehouse()
    model_path = f"{warehouse.root}/models/order_changes"
    train_df = materialize(
        order_changes.build_order_features(data.log, datetime(2025, 3, 15)), "examples"
    )
    order_changes.train(train_df).save(model_path)

    test_df = order_changes.build_order_features(data.log, datetime(2025, 3, 22))
    predictions_df = warehouse.publish_report(
        "order_changes", order_changes.score(PipelineModel.load(model_path), test_df)
    )
    auc_scores = order_changes.evaluate_auc(predictions_df)
    logger.info("area under the ROC curve: %s", auc_scores)
    warehouse.publish_report(
        "order_change_quality",
        create_small_df(
            spark, auc_scores.items(), "ranking string, area_under_roc double"
        ),
    )
    return predictions_df.select("order_id", "changed", "probability")
