"""Time series derived from price history: candles, closes, recent prices and drawdowns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from quotelake.functions.clock import day_of, epoch_micros, last_24_hours
from quotelake.functions.decimals import display_price, to_scaled_units
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import OrderedGroups, running_max
from quotelake.operators.selection import get_latest_records, get_top_n
from quotelake.sources.schemas import CAP, PRICE, VOLUME

ASSET = "cryptocurrency_id"
HISTORY_ORDER = ("timestamp", "id")
RECENT_PRICES = 20


def placed_prices(history: DataFrame) -> DataFrame:
    """Return history rows with a non-null asset ID and timestamp."""
    return history.filter(col(ASSET).isNotNull() & col("timestamp").isNotNull())


def ohlc_aggregates(sort_key: Column) -> list[Column]:
    """Return open, high, low and close price aggregates for rows ordered by ``sort_key``."""
    return [
        min_by(PRICE, sort_key).alias("open_price"),
        F.max(PRICE).alias("high_price"),
        F.min(PRICE).alias("low_price"),
        max_by(PRICE, sort_key).alias("close_price"),
    ]


def daily_candles(history: DataFrame) -> DataFrame:
    """Build one OHLC candle per asset and date. Volume is rolling, so its last value is used."""
    sort_key = struct(*HISTORY_ORDER)
    return (
        placed_prices(history)
        .groupBy(ASSET, day_of("timestamp").alias("trade_date"))
        .agg(
            *ohlc_aggregates(sort_key),
            count("*").alias("price_records"),
            max_by(CAP, sort_key).alias("close_market_cap"),
            max_by(VOLUME, sort_key).alias("close_volume"),
        )
    )


def daily_closes(history: DataFrame) -> DataFrame:
    """Return the last positive price for each asset and ``trade_date``."""
    positive_prices = placed_prices(history).filter(col(PRICE) > 0)
    dated_prices = positive_prices.withColumn("trade_date", day_of("timestamp"))
    return get_latest_records(
        dated_prices, [ASSET, "trade_date"], HISTORY_ORDER
    ).select(ASSET, "trade_date", PRICE)


def daily_price_grid(history: DataFrame) -> DataFrame:
    """Build a daily price series per asset, forward-filling gaps with the previous close."""
    next_close_date = lead("trade_date").over(
        Window.partitionBy(ASSET).orderBy("trade_date")
    )
    days_valid = coalesce(datediff(next_close_date, "trade_date"), lit(1))
    return (
        daily_closes(history)
        .withColumn("days_valid", days_valid)
        .withColumn("days_stale", explode(sequence(lit(0), col("days_valid") - 1)))
        .select(
            ASSET,
            date_add("trade_date", "days_stale").alias("trade_date"),
            PRICE,
            "days_stale",
        )
    )


def symbol_history(
    history: DataFrame,
    assets: DataFrame,
    symbol: str,
    as_of: datetime,
    limit: int = RECENT_PRICES,
) -> DataFrame:
    """Return the latest prices from the last 24 hours across all assets with the given symbol."""
    asset_ids = assets.filter(col("symbol") == symbol).select(col("id").alias(ASSET))
    recent_history = history.filter(last_24_hours(as_of).holds("timestamp"))
    prices = join_lookup(recent_history, asset_ids, [ASSET], "left_semi")
    return get_top_n(prices, limit, [desc(name) for name in HISTORY_ORDER]).select(
        "position", ASSET, "timestamp", display_price(PRICE).alias(PRICE), CAP
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each asset's maximum peak-to-trough drawdown, keeping the earliest on ties."""
    price = col(PRICE)
    peak_price = col(f"peak.{PRICE}")
    prices = placed_prices(history).filter(price > 0)
    peak_sort_key = struct(price, -epoch_micros("timestamp"), "timestamp")
    drawdown = struct(
        (col("share_lost") * 100).alias("drawdown_percent"),
        peak_price.alias("peak_price"),
        col("peak.timestamp").alias("peak_at"),
        price.alias("trough_price"),
        col("timestamp").alias("trough_at"),
    )
    return (
        OrderedGroups(prices, [ASSET], HISTORY_ORDER)
        .scan(peak=running_max(peak_sort_key))
        .withColumn(
            "share_lost",
            to_scaled_units(peak_price - price) / to_scaled_units(peak_price),
        )
        .groupBy(ASSET)
        .agg(min_by(drawdown, struct(-col("share_lost"), *HISTORY_ORDER)).alias("fall"))
        .select(ASSET, "fall.*")
    )
