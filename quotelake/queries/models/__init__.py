"""Unsupervised and predictive models; predictions are evaluated on a final holdout week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import (
    anomalies,
    factor,
    forecast,
    next_day,
    peers,
    segments,
    volume,
)
from quotelake.operators.returns import daily_returns
from quotelake.queries.inputs import FIRST_TEST_DAY, read_table
from quotelake.sources.schemas import ASSETS, PRICE_HISTORY, TICKS, WATCH_HISTORY


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's exposure to the dominant common factor in daily returns."""
    return factor.compute_market_factor(
        daily_returns(read_table(spark, data_dir, PRICE_HISTORY))
    )


def asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into five segments by size, trading volume and volatility."""
    return segments.segment_assets(read_table(spark, data_dir, ASSETS))


def next_day_volatility_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return predicted and actual next-day volatility classes for the holdout period."""
    return next_day.backtest(read_table(spark, data_dir, TICKS), first_test_day)


def volume_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return predicted and actual 24-hour volumes for ticks in the holdout period."""
    return volume.backtest(read_table(spark, data_dir, TICKS), first_test_day)


def price_forecast(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return forecast and actual closes for the holdout period, with 80% prediction intervals."""
    return forecast.backtest(read_table(spark, data_dir, PRICE_HISTORY), first_test_day)


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pumps, bad prints, frozen quotes and depegs against each asset's own baseline."""
    return anomalies.detect_price_anomalies(read_table(spark, data_dir, PRICE_HISTORY))


def watch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pumps, frozen quotes, depegs and market cap errors on the high-frequency watchlist."""
    return anomalies.detect_price_anomalies(read_table(spark, data_dir, WATCH_HISTORY))


def similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five nearest neighbours by cosine similarity of daily returns."""
    return peers.find_similar_assets(
        daily_returns(read_table(spark, data_dir, PRICE_HISTORY))
    )
