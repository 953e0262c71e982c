"""Predict an asset's next-day volatility class with multinomial logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    ln,
    log1p,
    transform,
)

from quotelake.functions.bands import VOLATILITY
from quotelake.operators.assets import closing_ticks, with_previous_day
from quotelake.sources.schemas import CHANGE
from quotelake.sources.scratch import materialize

CLASSES = ("high", "medium", "low")

_FEATURE_COUNT = 3 + len(CLASSES)
_PROBABILITY_FLOOR = 1e-6


def build_examples(ticks: DataFrame) -> DataFrame:
    """Build one example per asset and ``target_date``, with ``signals`` as of the previous close.

    The features are the magnitude of the latest change, its three-day rolling and expanding means,
    and the asset's smoothed frequency of each class.
    """
    magnitude = log1p(F.abs(CHANGE))
    category = VOLATILITY.label(F.abs(CHANGE))
    asset_window = Window.partitionBy("id").orderBy("trade_date")
    num_days = count("*").over(asset_window)
    features = array(
        magnitude,
        avg(magnitude).over(asset_window.rowsBetween(-2, Window.currentRow)),
        avg(magnitude).over(asset_window),
        *(
            ln((count_if(category == name).over(asset_window) + 1) / (num_days + 3))
            for name in CLASSES
        ),
    )
    features_df = (
        closing_ticks(ticks)
        .filter(col(CHANGE).isNotNull())
        .withColumn("signals", features)
    )
    return (
        with_previous_day(features_df, "id", "signals")
        .filter(col("day_before").isNotNull())
        .select(
            "id",
            col("trade_date").alias("target_date"),
            category.alias("actual_class"),
            "day_before.signals",
        )
    )


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one all-zero example per class so small datasets cover every class."""
    prior_df = train_df.sparkSession.range(len(CLASSES), numPartitions=1).select(
        col("id").alias("label"), lit([0.0] * _FEATURE_COUNT).alias("signals")
    )
    label = array_position(lit(list(CLASSES)), col("actual_class")) - 1
    labelled_df = train_df.select(label.alias("label"), "signals").unionByName(prior_df)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return estimator.fit(
        labelled_df.select("label", array_to_vector("signals").alias("features"))
    )


def predict(model: LogisticRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Predict the most likely class and the per-class probabilities from the ``signals`` column."""
    scored_df = model.transform(
        examples_df.withColumn("features", array_to_vector("signals"))
    )
    smoothed_probs = transform(
        vector_to_array("probability"),
        lambda p: p * (1 - len(CLASSES) * _PROBABILITY_FLOOR) + _PROBABILITY_FLOOR,
    )
    probs = col("chances")
    predicted_position = array_position(probs, array_max(probs)).cast("int")
    return scored_df.withColumn("chances", smoothed_probs).select(
        *(name for name in examples_df.columns if name != "signals"),
        element_at(lit(list(CLASSES)), predicted_position).alias("predicted_class"),
        *(probs[index].alias(f"p_{name}") for index, name in enumerate(CLASSES)),
    )


def backtest(ticks: DataFrame, first_test_day: date) -> DataFrame:
    """Train on the target dates before ``first_test_day`` and predict from that day onwards."""
    examples_df = materialize(build_examples(ticks))
    is_test = col("target_date") >= first_test_day
    return predict(train(examples_df.filter(~is_test)), examples_df.filter(is_test))
