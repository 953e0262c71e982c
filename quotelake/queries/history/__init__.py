"""Time series and statistics from the tick archive and the price history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.clock import last_24_hours, up_to
from quotelake.operators import assets, indicators, prices, returns, sketches
from quotelake.plans import backfill
from quotelake.queries.inputs import AS_OF, read_table, create_working_store
from quotelake.sources.schemas import ASSETS, PRICE_HISTORY, TICKS

WEEK_EARLIER = AS_OF - timedelta(days=7)


def daily_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each asset's end-of-day quote for every archived date."""
    ticks_df = read_table(spark, data_dir, TICKS)
    return backfill.rebuild(
        create_working_store(spark, data_dir), backfill.ASSETS_REBUILD, ticks_df
    )


def assets_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = WEEK_EARLIER
) -> DataFrame:
    """Return a point-in-time snapshot of each asset's latest quote at ``as_of``."""
    return assets.assets_as_of(read_table(spark, data_dir, TICKS, up_to(as_of)), as_of)


def symbol_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, symbol: str = "BTC"
) -> DataFrame:
    """Return the latest 20 prices from the last 24 hours for one ticker symbol."""
    history_df = read_table(spark, data_dir, PRICE_HISTORY, last_24_hours(as_of))
    return prices.symbol_history(
        history_df, read_table(spark, data_dir, ASSETS), symbol, as_of
    )


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price history into daily OHLC candles and store them."""
    history_df = read_table(spark, data_dir, PRICE_HISTORY)
    return backfill.rebuild(
        create_working_store(spark, data_dir), backfill.CANDLES_REBUILD, history_df
    )


def daily_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price series per asset, forward-filling closes on days without quotes."""
    return prices.daily_price_grid(read_table(spark, data_dir, PRICE_HISTORY))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum peak-to-trough drawdown."""
    return prices.max_drawdown(read_table(spark, data_dir, PRICE_HISTORY))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the top 50 assets."""
    history_df = read_table(spark, data_dir, PRICE_HISTORY)
    return returns.return_correlations(history_df, read_table(spark, data_dir, ASSETS))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's market beta from daily returns."""
    return returns.market_beta(read_table(spark, data_dir, PRICE_HISTORY))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, Bollinger bands and RSI per asset and day."""
    return indicators.technical_indicators(read_table(spark, data_dir, PRICE_HISTORY))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct assets quoted per day and trailing week."""
    return sketches.estimate_active_assets(read_table(spark, data_dir, PRICE_HISTORY))


def approx_most_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: assets with at least 0.1% of the price history rows."""
    return sketches.estimate_most_polled(read_table(spark, data_dir, PRICE_HISTORY))
