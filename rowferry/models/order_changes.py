"""Predict which orders will change again soon.

A merge rewrites every file that contains a changed row, so storing orders that are likely to change
separately from stable ones reduces write amplification.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.times import millis_between, timestamp_literal
from rowferry.operators.changes import (
    DELETE,
    LOG_ORDER,
    has_op,
    is_change,
    get_table_log_rows,
)
from rowferry.sales import ORDERS

PREDICTION_HORIZON = timedelta(days=7)

_DAY_MS = 86_400_000


def build_order_features(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Build point-in-time features for the orders that exist at ``cutoff``.

    The ``changed`` label is true if the order changes within the horizon starting at the cutoff.
    """
    start = timestamp_literal(cutoff)
    end = timestamp_literal(cutoff + PREDICTION_HORIZON)
    commit_time = F.col("commit_time")
    changes = get_table_log_rows(log, ORDERS).where(is_change() & (commit_time < end))
    state = F.when(commit_time < start, F.struct(*LOG_ORDER, "commit_time", "status"))
    orders = changes.groupBy(ORDERS.key).agg(
        F.max(state).alias("last"), F.bool_or(commit_time >= start).alias("changed")
    )
    return orders.where(~has_op(DELETE, column="last.op_code")).select(
        ORDERS.key,
        "changed",
        F.expr("lower(trim(last.status)) AS status"),
        F.log1p(millis_between(F.col("last.commit_time"), start) / _DAY_MS).alias(
            "idleness"
        ),
    )


def train(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on order status and time since the last change.

    Statuses are free text, so they are hashed into a fixed number of features. If the training data
    does not contain both classes, fall back to a heuristic based only on ``idleness``.
    """
    if orders.select("changed").distinct().count() < 2:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, exp(-idleness) AS chance FROM __THIS__"
                )
            ]
        )
    hasher = FeatureHasher(
        inputCols=["status", "idleness"], outputCol="features", numFeatures=256
    )
    examples = hasher.transform(
        orders.withColumn("label", F.col("changed").cast("double"))
    )
    regression = LogisticRegression(
        regParam=0.001, maxIter=20, tol=1e-3, probabilityCol="chances"
    )
    return PipelineModel([hasher, regression.fit(examples)])


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add each order's ``probability`` of changing within the prediction horizon."""
    predictions = model.transform(orders)
    probability = (
        vector_to_array("chances")[1]
        if "chances" in predictions.columns
        else F.col("chance")
    )
    return predictions.select(*orders.columns, probability.alias("probability"))


def evaluate_auc(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC of the model and of a baseline that ranks by last change time."""
    score_exprs = {"model": "probability", "baseline": "-idleness"}
    if predictions.select("changed").distinct().count() < 2:
        return dict.fromkeys(score_exprs)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rank", numBins=0)
    return {
        name: evaluator.evaluate(
            predictions.selectExpr(f"{expr} AS rank", "double(changed) AS label")
        )
        for name, expr in score_exprs.items()
    }
