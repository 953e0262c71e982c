"""Forecast an asset's next daily close with a calibrated prediction interval.

Prices are close to a random walk, so the point forecast is the last close. Only the interval is
learned: each asset's recent volatility times one market-wide multiplier, chosen to reach the target
coverage on the training returns (split conformal prediction).
"""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    least,
    lit,
    percentile,
    row_number,
    sqrt,
)

from quotelake.operators.prices import ASSET, daily_closes
from quotelake.operators.returns import with_log_return
from quotelake.sources.schemas import PRICE
from quotelake.sources.scratch import materialize

COVERAGE = 0.8
MIN_HISTORY_CLOSES = 10

_RECENT_CLOSES = 30
_PRIOR_MOVE = 0.02
_PRIOR_SAMPLES = 30
_MAX_MULTIPLIER = 20.0
_MAX_LOG_RANGE = 50.0


def build_forecast_samples(history: DataFrame) -> DataFrame:
    """Return each forecastable close with the previous close and the trailing ``usual_move``.

    Absolute returns are averaged on a square-root scale, which limits how much one bad print
    widens later intervals.
    """
    asset_window = Window.partitionBy(ASSET).orderBy("trade_date")
    trailing_window = asset_window.rowsBetween(-_RECENT_CLOSES, -1)
    sqrt_sum = coalesce(
        F.sum(sqrt(F.abs("log_return"))).over(trailing_window), lit(0.0)
    )
    sqrt_mean = (sqrt_sum + _PRIOR_MOVE**0.5) / (
        F.count("log_return").over(trailing_window) + 1
    )
    return (
        with_log_return(daily_closes(history))
        .withColumns(
            {
                "usual_move": F.pow(sqrt_mean, 2),
                "closes": row_number().over(asset_window),
            }
        )
        .filter(col("day_before").isNotNull() & (col("closes") > MIN_HISTORY_CLOSES))
        .select(
            ASSET,
            col("trade_date").alias("target_date"),
            col(PRICE).alias("actual_close"),
            col(f"day_before.{PRICE}").cast("double").alias("forecast_close"),
            "log_return",
            "usual_move",
        )
    )


def calibrate(train_df: DataFrame, coverage: float = COVERAGE) -> float:
    """Return the ``usual_move`` multiplier that reaches the target coverage on the training data.

    The estimate is shrunk towards a prior that assumes normally distributed returns, so it shifts
    smoothly from the theoretical to the empirical value as the history grows.
    """
    # Quantise the scores so the exact percentile uses little memory and is independent of row order.
    nonconformity = least(F.abs("log_return") / col("usual_move"), lit(_MAX_MULTIPLIER))
    quantised = ceil(nonconformity * 100) / 100
    count, multiplier = train_df.agg(
        F.count("*"), percentile(quantised, coverage)
    ).first()
    prior = NormalDist().inv_cdf((1 + coverage) / 2) / NormalDist().inv_cdf(0.75)
    return (count * (multiplier or 0.0) + _PRIOR_SAMPLES * prior) / (
        count + _PRIOR_SAMPLES
    )


def backtest(
    history: DataFrame, first_test_day: date, coverage: float = COVERAGE
) -> DataFrame:
    """Calibrate on the dates before ``first_test_day`` and forecast from that day onwards."""
    samples_df = materialize(build_forecast_samples(history))
    is_test = col("target_date") >= first_test_day
    multiplier = calibrate(samples_df.filter(~is_test), coverage)
    interval_factor = exp(least(multiplier * col("usual_move"), lit(_MAX_LOG_RANGE)))
    return samples_df.filter(is_test).select(
        ASSET,
        "target_date",
        "actual_close",
        "forecast_close",
        (col("forecast_close") / interval_factor).alias("lower_close"),
        (col("forecast_close") * interval_factor).alias("upper_close"),
    )
