"""Seven-day trends computed from ranking snapshots and quotes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    floor,
    isnull,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quotelake.functions import bands, clock
from quotelake.functions.decimals import (
    CHANGE_SCALE,
    MONEY_SCALE,
    mean,
    percent_change,
    rounded_mean,
)
from quotelake.functions.moments import power_sums, with_price_stats
from quotelake.operators.assets import TICK_ORDER, closing_ticks
from quotelake.operators.ordered import with_row_number, with_bucketed_row_number
from quotelake.operators.selection import get_top_n
from quotelake.sources.schemas import CHANGE, PRICE
from quotelake.sources.scratch import materialize

WEEK_DAYS = 7
MIN_SNAPSHOTS = 3
TOP_PERFORMERS = 20

# Buckets per natural-log unit of price; the full price range spans fewer than 10,000 buckets.
_PRICE_BUCKETS_PER_UNIT = 100

# Thresholds for market_trends, applied to the mean 24-hour change and the weekly price change.
TREND_DIRECTION = bands.Bands(
    above={"bullish": 1}, below={"bearish": -1}, otherwise="neutral"
)
PRICE_DIRECTION = bands.Bands(above={"up": 5}, below={"down": -5}, otherwise="stable")


def get_weekly_snapshot_period(as_of: datetime) -> clock.TimeRange:
    """Return the time range of the snapshots used for weekly metrics."""
    return clock.since_midnight(as_of, WEEK_DAYS)


def get_top_performers(
    rankings: DataFrame, as_of: datetime, n: int = TOP_PERFORMERS
) -> DataFrame:
    """Return the top ``n`` assets by mean change over the week's snapshots, nulls first."""
    avg_changes = (
        rankings.filter(get_weekly_snapshot_period(as_of).holds("snapshot_date"))
        .groupBy("symbol", "name")
        .agg(
            mean(CHANGE, CHANGE_SCALE).alias("avg_change_7d"),
            count("*").alias("data_points"),
        )
        .filter(col("data_points") >= MIN_SNAPSHOTS)
    )
    order_by = [desc_nulls_first("avg_change_7d"), "symbol", asc_nulls_last("name")]
    return get_top_n(avg_changes, n, order_by).select("position", *avg_changes.columns)


def compute_weekly_statistics(rankings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute weekly metrics per symbol and name; ``price_move`` is computed per symbol only.

    Snapshots are scanned once. The symbol window runs after aggregation, on one row per name.
    """
    snapshot = struct(
        "snapshot_date", isnull("rank_position"), "rank_position", "id", PRICE
    )
    window = Window.partitionBy("symbol")
    price_move = percent_change(
        F.min("first").over(window)[PRICE], F.max("last").over(window)[PRICE]
    )
    aggregates = (
        rankings.filter(get_weekly_snapshot_period(as_of).holds("snapshot_date"))
        .groupBy("symbol", "name")
        .agg(
            count("*").alias("data_points"),
            rounded_mean(PRICE, 20, 8).alias("avg_price"),
            rounded_mean(CHANGE, 10, 4).alias("avg_change_7d"),
            mean("volume_24hr", MONEY_SCALE).alias("avg_volume"),
            F.min(snapshot).alias("first"),
            F.max(snapshot).alias("last"),
            *power_sums(col(PRICE)),
        )
        .withColumn("price_move", price_move)
        .filter(col("data_points") >= MIN_SNAPSHOTS)
    )
    # Round so that floating-point error cannot push a ratio that is exactly on a threshold over it.
    variation = F.round(try_divide("price_deviation", "price_mean"), 14)
    return with_price_stats(aggregates).withColumn("price_variation", variation)


def compute_weekly_labels(rankings: DataFrame, as_of: datetime) -> DataFrame:
    """Label each asset's weekly price, volatility and volume trends."""
    return compute_weekly_statistics(rankings, as_of).select(
        "symbol",
        "name",
        "avg_price",
        bands.PRICE_TREND.label(col("price_move")).alias("price_trend"),
        bands.VOLATILITY_TREND.label(col("price_variation")).alias("volatility_trend"),
        bands.VOLUME_TREND.label(col("avg_volume")).alias("volume_trend"),
        col("data_points").alias("days_analyzed"),
    )


def _price_order() -> list[Column | str]:
    """Return sort keys for descending mean price, nulls first."""
    return [-col("avg_price"), "symbol", isnull("name"), "name"]


def weekly_trends(rankings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the weekly trend labels of all assets, ranked by descending mean price."""
    labels = materialize(compute_weekly_labels(rankings, as_of))
    ranked = with_row_number(labels, "position", _price_order())
    return ranked.select(col("position").cast("int"), *labels.columns)


def build_weekly_trends_plan(rankings: DataFrame, as_of: datetime) -> DataFrame:
    """Build a fully lazy equivalent of ``weekly_trends`` for use in a table function."""
    labels = compute_weekly_labels(rankings, as_of)
    scaled_price = col("avg_price").cast("double") * 1e8
    price_bucket = floor(
        -signum(scaled_price) * log1p(F.abs(scaled_price)) * _PRICE_BUCKETS_PER_UNIT
    )
    symbol_bucket = when(
        zeroifnull(scaled_price) == 0, least(F.ascii("symbol"), lit(128))
    )
    bucket = struct(price_bucket, symbol_bucket)
    ranked = with_bucketed_row_number(labels, "position", _price_order(), bucket)
    return ranked.select(col("position").cast("int"), *labels.columns)


def market_trends(rankings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each asset's weekly trend direction and price trend.

    The direction is ``volatile`` if weekly volatility is high, otherwise based on the mean change.
    """
    is_volatile = (
        bands.VOLATILITY_TREND.label(col("price_variation")) == "high_volatility"
    )
    direction = TREND_DIRECTION.label(col("avg_change_7d"))
    return compute_weekly_statistics(rankings, as_of).select(
        clock.timestamp(as_of).alias("analysis_date"),
        "symbol",
        "name",
        "avg_change_7d",
        when(is_volatile, "volatile").otherwise(direction).alias("trend_direction"),
        PRICE_DIRECTION.label(col("price_move")).alias("price_trend"),
        "data_points",
    )


def _aggregate_symbol_trends(quotes: DataFrame, name_agg: Column) -> DataFrame:
    change = coalesce(CHANGE, lit(0))
    return quotes.groupBy("symbol").agg(
        name_agg.alias("name"),
        count("*").alias("data_points"),
        rounded_mean(change, 10, 2, half_even=True).alias("avg_change"),
        bands.SYMBOL_TREND.label(mean(change, CHANGE_SCALE)).alias("trend"),
    )


def compute_asset_symbol_trends(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each symbol's seven-day mean change from the latest quotes, treating null as 0."""
    recent_assets = assets.filter(clock.last_days(as_of, WEEK_DAYS).holds("created_at"))
    newest_first = struct(-clock.epoch_micros("created_at"), "id")
    return _aggregate_symbol_trends(recent_assets, min_by("name", newest_first))


def compute_tick_symbol_trends(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each symbol's seven-day mean change from end-of-day ticks, treating null as 0."""
    recent_ticks = ticks.filter(clock.last_days(as_of, WEEK_DAYS).holds("observed_at"))
    return _aggregate_symbol_trends(
        closing_ticks(recent_ticks), max_by("name", struct(*TICK_ORDER))
    )
