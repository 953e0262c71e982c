"""Market-wide aggregate metrics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotelake.functions.clock import since_midnight
from quotelake.operators import market
from quotelake.operators.selection import union_by_name
from quotelake.plans import backfill
from quotelake.queries.inputs import AS_OF, read_table, create_working_store
from quotelake.sources.schemas import (
    ASSETS,
    DAILY_PERFORMANCE,
    MARKET_SENTIMENT,
    REPORTS,
    TICKS,
)


def market_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's asset count, total market cap, total volume and mean change."""
    return market.market_summary(read_table(spark, data_dir, ASSETS), as_of)


def volume_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the count, mean, min, max and sum of today's trading volumes."""
    return market.volume_stats(read_table(spark, data_dir, ASSETS), as_of)


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all priced assets: count, mean price and change, total market cap and volume."""
    return market.compute_market_stats(read_table(spark, data_dir, ASSETS))


def market_stats_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean price, total market cap and total volume of priced assets."""
    return market_stats(spark, data_dir).drop("avg_change_24h")


def market_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute today's market sentiment without storing it."""
    return market.compute_sentiment_today(read_table(spark, data_dir, ASSETS), as_of)


def daily_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute today's gainer and loser counts, extremes and means without storing them."""
    return market.compute_performance_for_date(
        read_table(spark, data_dir, ASSETS), as_of.date()
    )


def daily_report_record(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a report record of today's key metrics without storing it."""
    return market.build_daily_report_record(read_table(spark, data_dir, ASSETS), as_of)


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved report of each type."""
    return market.latest_reports(read_table(spark, data_dir, REPORTS))


def current_market_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest stored sentiment since the start of yesterday."""
    return market.current_market_sentiment(
        read_table(spark, data_dir, MARKET_SENTIMENT), as_of
    )


def _union_by_basis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    assets_df = read_table(spark, data_dir, ASSETS)
    ticks_df = read_table(
        spark, data_dir, TICKS, since_midnight(as_of, market.SERIES_DAYS)
    )
    return union_by_name(
        *(
            transform(series_df).select(lit(basis).alias("basis"), "*")
            for basis, series_df in market.build_series_by_basis(
                assets_df, ticks_df, as_of
            ).items()
        )
    )


def daily_market_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute daily means and totals for the last 30 days, separately from assets and ticks."""
    return _union_by_basis(spark, data_dir, as_of, lambda df: df)


def market_correlations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Correlate price with volume, and market cap with change, over the 30-day series."""
    return _union_by_basis(spark, data_dir, as_of, market.series_correlations)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted daily market index."""
    return market.market_index(read_table(spark, data_dir, TICKS))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest assets' share of each day's total market cap."""
    return market.market_concentration(read_table(spark, data_dir, TICKS))


def sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every six-hourly sentiment run from the tick archive."""
    ticks_df = read_table(spark, data_dir, TICKS)
    return backfill.rebuild(
        create_working_store(spark, data_dir), backfill.SENTIMENT_REBUILD, ticks_df
    )


def performance_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute the performance of every archived date and merge it into the stored table."""
    store = create_working_store(spark, data_dir, DAILY_PERFORMANCE)
    return backfill.rebuild_performance(
        store, read_table(spark, data_dir, TICKS), as_of
    )
