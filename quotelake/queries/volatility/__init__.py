"""Volatility classification and price volatility metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.clock import last_24_hours, since_midnight
from quotelake.operators import returns, sketches, volatility
from quotelake.plans import backfill
from quotelake.queries.inputs import AS_OF, read_table, create_working_store
from quotelake.sources.schemas import ASSETS, PRICE_HISTORY, TICKS, VOLATILITY_ANALYSIS


def current_volatility(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise today's stored volatility rows by category."""
    volatility_df = read_table(
        spark, data_dir, VOLATILITY_ANALYSIS, since_midnight(as_of)
    )
    return volatility.current_volatility(volatility_df, as_of)


def volatility_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the volatility class of every archived tick."""
    ticks_df = read_table(spark, data_dir, TICKS)
    return backfill.append_volatility_records(
        create_working_store(spark, data_dir), ticks_df
    )


def volatility_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition frequencies between volatility classes."""
    return volatility.compute_volatility_transitions(read_table(spark, data_dir, TICKS))


def price_volatility_top(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 assets by price volatility over the last 24 hours."""
    history_df = read_table(spark, data_dir, PRICE_HISTORY, last_24_hours(as_of))
    return volatility.price_volatility_top(
        history_df, read_table(spark, data_dir, ASSETS), as_of
    )


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling 24-hour price mean and standard deviation per history row."""
    return volatility.rolling_price_volatility(
        read_table(spark, data_dir, PRICE_HISTORY)
    )


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's exponentially smoothed daily volatility."""
    history_df = read_table(spark, data_dir, PRICE_HISTORY)
    return returns.smoothed_volatility(returns.daily_returns(history_df))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each day's 24-hour changes."""
    return sketches.estimate_change_quantiles(read_table(spark, data_dir, TICKS))
