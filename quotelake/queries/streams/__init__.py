"""Streaming jobs run with an available-now trigger: they process existing files, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.plans.ingest import read_loaded_quotes
from quotelake.queries.inputs import create_working_store
from quotelake.sources.landing import export_path
from quotelake.sources.schemas import (
    ASSETS,
    FEED_RESPONSES,
    PRICE_HISTORY,
    TICKS,
    Table,
)
from quotelake.sources.store import Store
from quotelake.streaming import feed, history, ticks
from quotelake.streaming.runner import AVAILABLE_NOW, StreamOptions

StreamStarter = Callable[[Store, str, StreamOptions], StreamingQuery]


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_stream: StreamStarter,
    source_table: Table,
    *seed_tables: Table,
) -> Store:
    store = create_working_store(spark, data_dir, *seed_tables)
    start_stream(
        store, export_path(data_dir, source_table), AVAILABLE_NOW
    ).awaitTermination()
    return store


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream; return each loaded quote with its direction."""
    store = _run_stream_to_completion(
        spark, data_dir, feed.start_collector, FEED_RESPONSES, ASSETS, PRICE_HISTORY
    )
    return read_loaded_quotes(store.snapshot())


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's failed, malformed, empty and successful polls per hour."""
    store = _run_stream_to_completion(
        spark, data_dir, feed.start_feed_health, FEED_RESPONSES
    )
    return store.read(feed.FEED_HEALTH)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest quote and direction from the tick stream."""
    return _run_stream_to_completion(
        spark, data_dir, ticks.start_quote_board, TICKS
    ).read(ticks.QUOTE_BOARD)


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into hourly OHLC candles per asset."""
    return _run_stream_to_completion(
        spark, data_dir, ticks.start_hourly_candles, TICKS
    ).read(ticks.HOURLY_CANDLES)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment from each asset's latest quote of the day."""
    store = _run_stream_to_completion(
        spark, data_dir, ticks.start_daily_sentiment, TICKS
    )
    return store.read(ticks.DAILY_SENTIMENT)


def stream_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per asset and day when its price change reaches the high volatility class."""
    store = _run_stream_to_completion(
        spark, data_dir, ticks.start_volatility_alerts, TICKS
    )
    return store.read(ticks.VOLATILITY_ALERTS)


def stream_collection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each asset's ticks into sessions of continuous quoting."""
    return _run_stream_to_completion(
        spark, data_dir, ticks.start_quoted_spells, TICKS
    ).read(ticks.QUOTED_SPELLS)


def stream_sliding_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 24-hour price standard deviation at every six-hourly analysis time."""
    store = _run_stream_to_completion(
        spark, data_dir, history.start_sliding_volatility, PRICE_HISTORY, ASSETS
    )
    return store.read(history.SLIDING_VOLATILITY)
