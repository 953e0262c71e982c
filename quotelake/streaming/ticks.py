"""Streaming jobs over tick files. Late data, duplicates and restarts don't change final results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions import clock
from quotelake.functions.bands import DIRECTION, VOLATILITY
from quotelake.functions.clock import DAY, HOUR
from quotelake.operators.assets import TICK_ORDER
from quotelake.operators.market import sentiment
from quotelake.operators.prices import ohlc_aggregates
from quotelake.sources.landing import stream_files
from quotelake.sources.layout import read_folders
from quotelake.sources.schemas import (
    CAP,
    CHANGE,
    CHANGE_TYPE,
    PRICE,
    PRICE_TYPE,
    SENTIMENT_COLUMNS,
    TICKS,
    TIME_TYPE,
    Table,
)
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store, Transaction
from quotelake.streaming import runner
from quotelake.streaming.runner import CONTINUOUS, EXPIRY_COLUMN, StreamOptions

SESSION_GAP = clock.ANALYSIS_INTERVAL

_BOARD_FIELDS = ("symbol", "name", PRICE, CAP, CHANGE)

QUOTE_BOARD = Table(
    "quote_board",
    "Latest quote and direction of each asset",
    {
        **{name: TICKS.columns[name] for name in ("id", "observed_at", *_BOARD_FIELDS)},
        "direction": "string",
        "tick_count": "bigint",
    },
    time="observed_at",
)

HOURLY_CANDLES = Table(
    "hourly_candles",
    "Open, high, low and close price of each asset and hour",
    {
        "id": "string",
        "hour_start": TIME_TYPE,
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), PRICE_TYPE
        ),
        "tick_count": "bigint",
    },
    time="hour_start",
    by_day=True,
)

CLOSING_CHANGES = Table(
    "closing_changes",
    "Latest 24-hour change of each asset on each date",
    {"id": "string", "trade_date": "date", CHANGE: CHANGE_TYPE},
    time="trade_date",
    by_day=True,
)

DAILY_SENTIMENT = Table(
    "daily_sentiment",
    "Market sentiment of each date, by each asset's latest quote of that date",
    {"trade_date": "date", **SENTIMENT_COLUMNS},
    time="trade_date",
)

VOLATILITY_ALERTS = Table(
    "volatility_alerts",
    "First highly volatile tick of each asset and date",
    {
        "id": "string",
        "trade_date": "date",
        "alert_at": TIME_TYPE,
        "symbol": "string",
        PRICE: PRICE_TYPE,
        CHANGE: CHANGE_TYPE,
        "direction": "string",
        "high_ticks": "bigint",
        "peak_abs_change": CHANGE_TYPE,
    },
    time="trade_date",
    by_day=True,
)

QUOTED_SPELLS = Table(
    "quoted_spells",
    "Unbroken spells in which an asset was quoted",
    {
        "id": "string",
        "first_at": TIME_TYPE,
        "last_at": TIME_TYPE,
        "tick_count": "bigint",
    },
    time="last_at",
    by_day=True,
)


def _read_tick_stream(
    store: Store, input_dir: str, options: StreamOptions, *columns: str
) -> DataFrame:
    ticks = stream_files(store.spark, input_dir, TICKS, options.files_per_batch)
    return ticks.select("id", *TICK_ORDER, *columns)


def _deduplicate_ticks(
    ticks: DataFrame, bucket_size: timedelta, options: StreamOptions
) -> DataFrame:
    """Deduplicate ticks on ``seq`` and add the start of each tick's time bucket as ``slot``."""
    bucketed_ticks = ticks.withColumn(
        "slot", clock.time_bucket_start("observed_at", bucket_size)
    )
    return runner.deduplicate_stream(
        bucketed_ticks, "seq", "slot", bucket_size, options
    )


def start_quote_board(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Maintain the latest quote, direction and tick count for each asset."""
    latest_quotes = (
        _deduplicate_ticks(
            _read_tick_stream(store, input_dir, options, *_BOARD_FIELDS), DAY, options
        )
        .groupBy("id")
        .agg(
            F.max(struct(*TICK_ORDER, *_BOARD_FIELDS)).alias("latest"),
            count("*").alias("tick_count"),
        )
        .select("id", "latest.*", "tick_count")
        .withColumn("direction", DIRECTION.label(col(CHANGE)))
    )
    return runner.start_upserts(store, QUOTE_BOARD, ["id"], latest_quotes, options)


def start_hourly_candles(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Maintain one OHLC candle per asset and clock hour."""
    candles = (
        _deduplicate_ticks(
            _read_tick_stream(store, input_dir, options, PRICE), HOUR, options
        )
        .groupBy(col("slot").alias("hour_start"), "id", EXPIRY_COLUMN)
        .agg(*ohlc_aggregates(struct(*TICK_ORDER)), count("*").alias("tick_count"))
    )
    return runner.start_upserts(
        store, HOURLY_CANDLES, ["id", "hour_start"], candles, options
    )


def start_daily_sentiment(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Maintain daily market sentiment.

    The stream tracks the latest 24-hour change per asset and date. A newer tick can supersede an
    asset's earlier contribution, so the dates affected by a batch are re-aggregated.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            rewritten_folders = txn.upsert(
                CLOSING_CHANGES, batch_df, ["id", "trade_date"]
            )
            affected_df = read_folders(store.spark, CLOSING_CHANGES, rewritten_folders)
            txn.upsert(
                DAILY_SENTIMENT, sentiment(affected_df, ["trade_date"]), ["trade_date"]
            )

    ticks = _read_tick_stream(store, input_dir, options, CHANGE)
    dated_ticks = ticks.withColumn("trade_date", clock.day_of("observed_at"))
    closing_changes = (
        runner.with_expiry(dated_ticks, "trade_date", DAY, options)
        .groupBy("id", "trade_date", EXPIRY_COLUMN)
        .agg(max_by(CHANGE, struct(*TICK_ORDER)).alias(CHANGE))
    )
    return runner.start(
        store, DAILY_SENTIMENT.name, closing_changes, upsert_batch, options
    )


def start_volatility_alerts(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Alert on each asset's first high-volatility tick per day; later ticks update the alert."""
    abs_change = F.abs(CHANGE)
    ticks = _read_tick_stream(store, input_dir, options, "symbol", PRICE, CHANGE)
    alert_fields = struct(col("observed_at").alias("alert_at"), "symbol", PRICE, CHANGE)
    alerts = (
        _deduplicate_ticks(
            ticks.filter(VOLATILITY.label(abs_change) == "high"), DAY, options
        )
        .groupBy("id", clock.day_of("slot").alias("trade_date"), EXPIRY_COLUMN)
        .agg(
            min_by(alert_fields, struct(*TICK_ORDER)).alias("first"),
            count("*").alias("high_ticks"),
            F.max(abs_change).alias("peak_abs_change"),
        )
        .select("id", "trade_date", "first.*", "high_ticks", "peak_abs_change")
        .withColumn("direction", DIRECTION.label(col(CHANGE)))
    )
    return runner.start_upserts(
        store, VOLATILITY_ALERTS, ["id", "trade_date"], alerts, options
    )


def start_quoted_spells(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Sessionize each asset's ticks, starting a new session after a gap of more than six hours.

    Sessions are partitioned by end date, so a batch reads only the partitions it could affect and
    rewrites only those in which a session changes.
    """

    def update_sessions(
        txn: Transaction, partial_sessions: DataFrame, dates: set[date]
    ) -> None:
        candidates = txn.read(QUOTED_SPELLS, clock.date_range(min(dates) - DAY, None))
        existing = candidates.join(partial_sessions, "id", "left_semi")
        merged = materialize(merge_sessions(existing.unionByName(partial_sessions)))
        changed_dates = runner.collect_distinct_dates(
            existing.subtract(merged).union(merged.subtract(existing)), "last_at"
        )
        unaffected = txn.read_dates(QUOTED_SPELLS, changed_dates).join(
            partial_sessions, "id", "left_anti"
        )
        sessions = unaffected.unionByName(
            merged.filter(clock.is_on_dates("last_at", changed_dates))
        )
        txn.replace_dates(QUOTED_SPELLS, changed_dates, sessions)

    deduped_ticks = _deduplicate_ticks(
        _read_tick_stream(store, input_dir, options), DAY, options
    )
    write_batch = runner.make_incremental_writer(
        store, QUOTED_SPELLS.name, spell_pieces, "first_at", update_sessions
    )
    return runner.start(store, QUOTED_SPELLS.name, deduped_ticks, write_batch, options)


def spell_pieces(ticks: DataFrame) -> DataFrame:
    """Pre-aggregate ticks into one partial session per asset and six-hour bucket.

    A bucket is no longer than the session gap, so it cannot span two sessions.
    """
    bucket_start = clock.time_bucket_start("observed_at", SESSION_GAP).alias("slot")
    return (
        ticks.groupBy("id", bucket_start)
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            count("*").alias("tick_count"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``SESSION_GAP`` apart.

    An asset has only a few per day, so the window partitions stay small.
    """
    asset_window = Window.partitionBy("id").orderBy("first_at", "last_at")
    prev_end = F.max("last_at").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "breaks", col("first_at") > prev_end + clock.interval(SESSION_GAP)
        )
        .withColumn("spell", count_if("breaks").over(asset_window))
        .groupBy("id", "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("tick_count").alias("tick_count"),
        )
        .drop("spell")
    )
