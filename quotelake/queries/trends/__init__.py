"""Trends over the last seven days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.clock import last_days
from quotelake.operators import momentum, trends
from quotelake.queries.inputs import AS_OF, read_table
from quotelake.sources.schemas import RANKING_HISTORY, TICKS


def top_performers_7d(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 20 assets by mean change over the week's ranking snapshots."""
    snapshots_df = read_table(
        spark, data_dir, RANKING_HISTORY, trends.get_weekly_snapshot_period(as_of)
    )
    return trends.get_top_performers(snapshots_df, as_of)


def weekly_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each asset's price trend, volatility and volume over the week's ranking snapshots."""
    snapshots_df = read_table(
        spark, data_dir, RANKING_HISTORY, trends.get_weekly_snapshot_period(as_of)
    )
    return trends.weekly_trends(snapshots_df, as_of)


def symbol_trends_7d(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each symbol's mean change and trend over the week's end-of-day ticks."""
    ticks_df = read_table(spark, data_dir, TICKS, last_days(as_of, trends.WEEK_DAYS))
    return trends.compute_tick_symbol_trends(ticks_df, as_of)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 10 portfolios, sorted daily by seven-day mean change, over the whole archive."""
    return momentum.backtest_momentum(read_table(spark, data_dir, TICKS))
