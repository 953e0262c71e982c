"""Estimate a quote's 24-hour volume from its market cap and the asset's historical turnover.

Log volume is modelled as a market-wide linear regression on log cap, plus a per-asset offset that
is shrunk towards zero for assets with few ticks. A quote without a cap falls back to the asset's
mean volume, and an unseen asset uses only the market-wide terms.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
)

from quotelake.functions.clock import before, start_of_day
from quotelake.operators.assets import distinct_ticks
from quotelake.operators.joins import join_lookup
from quotelake.sources.schemas import CAP, PRICE, VOLUME
from quotelake.sources.scratch import materialize

_PRIOR_TICKS = 0.25
_SLOPE_PRIOR_WEIGHT = 1.0


@dataclass(frozen=True)
class VolumeModel:
    """Market-wide regression coefficients and mean log volume, plus per-asset statistics."""

    slope: float
    intercept: float
    market_mean: float
    assets: DataFrame


def _log_cap() -> Column:
    """Return the log market cap, falling back to price times supply if the feed omits the cap."""
    return coalesce(ln(CAP), ln(PRICE) + ln("supply"))


def _prepare_features(ticks: DataFrame) -> DataFrame:
    return distinct_ticks(
        ticks.select("seq", "id", VOLUME, _log_cap().alias("log_cap"))
    )


def train(ticks: DataFrame) -> VolumeModel:
    """Fit the model, weighting assets equally so frequently quoted ones do not bias the fit."""
    log_volume = ln(VOLUME)
    asset_stats = materialize(
        _prepare_features(ticks.filter(col(VOLUME) > 0))
        .groupBy("id")
        .agg(
            count("*").alias("ticks"),
            avg(log_volume).alias("mean_volume"),
            count("log_cap").alias("capped_ticks"),
            regr_avgx(log_volume, "log_cap").alias("x"),
            regr_avgy(log_volume, "log_cap").alias("y"),
        )
    )
    moments = asset_stats.agg(
        avg("x"), avg("y"), regr_sxx("y", "x"), regr_sxy("y", "x"), avg("mean_volume")
    ).first()
    mean_x, mean_y, sxx, sxy, market_mean = (value or 0.0 for value in moments)
    # Regularise the slope towards 1: with few assets, assume volume is proportional to cap.
    slope = (sxy + _SLOPE_PRIOR_WEIGHT) / (sxx + _SLOPE_PRIOR_WEIGHT)
    return VolumeModel(slope, mean_y - slope * mean_x, market_mean, asset_stats)


def estimate(model: VolumeModel, ticks: DataFrame) -> DataFrame:
    """Return actual and estimated volume per distinct tick. Actual volume is not a model input."""

    def predict_log_volume(log_cap_col: str) -> Column:
        return model.intercept + model.slope * col(log_cap_col)

    def apply_shrinkage(offset: Column, count_col: str) -> Column:
        return coalesce(
            offset * col(count_col) / (col(count_col) + _PRIOR_TICKS), lit(0.0)
        )

    regression_estimate = predict_log_volume("log_cap") + apply_shrinkage(
        col("y") - predict_log_volume("x"), "capped_ticks"
    )
    fallback_estimate = model.market_mean + apply_shrinkage(
        col("mean_volume") - model.market_mean, "ticks"
    )
    return join_lookup(_prepare_features(ticks), model.assets, ["id"], "left").select(
        "seq",
        "id",
        col(VOLUME).alias("actual_volume"),
        exp(coalesce(regression_estimate, fallback_estimate)).alias("estimated_volume"),
    )


def backtest(ticks: DataFrame, first_test_day: date) -> DataFrame:
    """Train on the ticks before ``first_test_day`` and estimate volume for the remaining ticks."""
    is_training = before(start_of_day(first_test_day)).holds("observed_at")
    return estimate(train(ticks.filter(is_training)), ticks.filter(~is_training))
