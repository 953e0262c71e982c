"""Top-N lists, movers and rankings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.operators import rankings
from quotelake.operators.assets import filter_updated_today
from quotelake.plans import backfill
from quotelake.queries.inputs import AS_OF, read_table, create_working_store
from quotelake.sources.schemas import (
    ASSETS,
    MOVER_COLUMNS,
    RANKING_HISTORY,
    TICKS,
    TOP_MOVERS,
)


def top_by_rank(
    spark: SparkSession, data_dir: str, top_n: int = rankings.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top N assets (default 10) by feed rank, with rounded metrics and update times."""
    return rankings.top_by_rank(read_table(spark, data_dir, ASSETS), top_n)


def top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 assets by trading volume."""
    return rankings.top_volume(read_table(spark, data_dir, ASSETS))


def extreme_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest and 10 lowest 24-hour changes across all assets."""
    return rankings.get_extreme_changes(read_table(spark, data_dir, ASSETS))


def best_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest 24-hour changes, which may include negative values."""
    return rankings.get_extreme_changes(read_table(spark, data_dir, ASSETS), ["best"])


def worst_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest 24-hour changes, which may include positive values."""
    return rankings.get_extreme_changes(read_table(spark, data_dir, ASSETS), ["worst"])


def daily_leaders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top five assets by market cap, top five gainers and top five losers."""
    return rankings.daily_leaders(read_table(spark, data_dir, ASSETS), as_of)


def top_market_cap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top five assets by market cap."""
    return rankings.daily_leaders(
        read_table(spark, data_dir, ASSETS), as_of, ["market_cap"]
    )


def top_gainers_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top five gainers."""
    return rankings.daily_leaders(
        read_table(spark, data_dir, ASSETS), as_of, ["gainers"]
    )


def top_losers_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top five losers."""
    return rankings.daily_leaders(
        read_table(spark, data_dir, ASSETS), as_of, ["losers"]
    )


def _get_movers_by_type(
    spark: SparkSession, data_dir: str, as_of: datetime, movement_type: str
) -> DataFrame:
    movers_df = rankings.rank_movers(
        filter_updated_today(read_table(spark, data_dir, ASSETS), as_of)
    )
    return movers_df.filter(col("movement_type") == movement_type).select(
        "asset_id", *MOVER_COLUMNS
    )


def ranked_gainers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top five gainers as mover rows without storing them."""
    return _get_movers_by_type(spark, data_dir, as_of, "gainer")


def ranked_losers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top five losers as mover rows without storing them."""
    return _get_movers_by_type(spark, data_dir, as_of, "loser")


def mover_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every archived tick as a gainer or loser record, using the tick's own rank."""
    ticks_df = read_table(spark, data_dir, TICKS)
    return backfill.append_mover_records(
        create_working_store(spark, data_dir), ticks_df
    )


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rank change between consecutive ranking snapshots."""
    return rankings.rank_changes(read_table(spark, data_dir, RANKING_HISTORY))


def ranking_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full end-of-day ranking for every archived date."""
    ticks_df = read_table(spark, data_dir, TICKS)
    return backfill.rebuild(
        create_working_store(spark, data_dir), backfill.RANKINGS_REBUILD, ticks_df
    )


def movers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top five gainers and losers for every archived date."""
    ticks_df = read_table(spark, data_dir, TICKS)
    return backfill.rebuild(
        create_working_store(spark, data_dir), backfill.MOVERS_REBUILD, ticks_df
    )


def mover_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day forward return of each historical top mover."""
    movers_df = read_table(spark, data_dir, TOP_MOVERS)
    ticks_df = read_table(spark, data_dir, TICKS)
    return rankings.compute_mover_forward_returns(movers_df, ticks_df)
