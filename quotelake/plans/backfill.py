"""Backfill daily tables from the tick archive and the price history.

All dates are processed in a single Spark job. A rebuild overwrites ``start_date`` through
``end_date``, which default to the date range of the input, and leaves other dates unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import date_range, day_of
from quotelake.operators import assets, market, prices, rankings, volatility
from quotelake.plans.analysis import upsert_performance
from quotelake.plans.maintenance import first_intact_date
from quotelake.sources import schemas
from quotelake.sources.schemas import (
    MONEY_TYPE,
    PRICE_HISTORY,
    PRICE_TYPE,
    TICKS,
    TIME_TYPE,
    Table,
)
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store


def _define_daily_table(
    name: str, description: str, columns: dict[str, str], by_day: bool = True
) -> Table:
    return Table(name, description, columns, time="trade_date", by_day=by_day)


DAILY_ASSETS = _define_daily_table(
    "daily_assets",
    "End-of-day quote of each asset",
    {"trade_date": "date", **schemas.ASSETS.columns, "tick_count": "bigint"},
)

DAILY_RANKINGS = _define_daily_table(
    "daily_rankings",
    "End-of-day place of each asset by market cap",
    {"trade_date": "date", "asset_id": "string", **schemas.RANKING_COLUMNS},
)

DAILY_MOVERS = _define_daily_table(
    "daily_movers",
    "Biggest end-of-day gainers and losers",
    {"trade_date": "date", "asset_id": "string", **schemas.MOVER_COLUMNS},
    by_day=False,
)

DAILY_CANDLES = _define_daily_table(
    "daily_candles",
    "Open, high, low and close price of each asset and date",
    {
        "cryptocurrency_id": "string",
        "trade_date": "date",
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), PRICE_TYPE
        ),
        "price_records": "bigint",
        "close_market_cap": MONEY_TYPE,
        "close_volume": MONEY_TYPE,
    },
)

SENTIMENT_RUNS = Table(
    "sentiment_runs",
    "Market sentiment as each six-hourly run would have seen it",
    {"analysis_date": TIME_TYPE, **schemas.SENTIMENT_COLUMNS},
    time="analysis_date",
)

VOLATILITY_RECORDS = Table(
    "volatility_records",
    "Volatility class of individually supplied quotes",
    {"seq": "bigint", "analysis_date": TIME_TYPE, **schemas.VOLATILITY_COLUMNS},
    time="analysis_date",
    by_day=True,
)

MOVER_RECORDS = Table(
    "mover_records",
    "Gainer or loser record of individually supplied quotes",
    {"seq": "bigint", "analysis_date": TIME_TYPE, **schemas.MOVER_COLUMNS},
    time="analysis_date",
    by_day=True,
)


@dataclass(frozen=True)
class RebuildSpec:
    """A target table, its source table, and a transform of the source rows and a date spine."""

    table: Table
    source: Table
    rows: Callable[[DataFrame, DataFrame], DataFrame]


def _build_daily_rankings(ticks: DataFrame, days: DataFrame) -> DataFrame:
    quote_cols = (
        "symbol",
        "name",
        schemas.PRICE,
        schemas.CAP,
        schemas.VOLUME,
        schemas.CHANGE,
    )
    closing_ticks = materialize(
        assets.closing_ticks(ticks).select("trade_date", "id", *quote_cols)
    )
    return rankings.rank_by_market_cap(closing_ticks, ["trade_date"])


def _build_daily_movers(ticks: DataFrame, days: DataFrame) -> DataFrame:
    return rankings.rank_movers(assets.closing_ticks(ticks), ["trade_date"])


ASSETS_REBUILD = RebuildSpec(
    DAILY_ASSETS, TICKS, lambda ticks, days: assets.daily_assets(ticks)
)
RANKINGS_REBUILD = RebuildSpec(DAILY_RANKINGS, TICKS, _build_daily_rankings)
MOVERS_REBUILD = RebuildSpec(DAILY_MOVERS, TICKS, _build_daily_movers)
SENTIMENT_REBUILD = RebuildSpec(SENTIMENT_RUNS, TICKS, market.sentiment_runs)
CANDLES_REBUILD = RebuildSpec(
    DAILY_CANDLES, PRICE_HISTORY, lambda history, days: prices.daily_candles(history)
)

REBUILDS = (
    ASSETS_REBUILD,
    RANKINGS_REBUILD,
    MOVERS_REBUILD,
    SENTIMENT_REBUILD,
    CANDLES_REBUILD,
)


def rebuild(
    store: Store,
    spec: RebuildSpec,
    source: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    unpruned: bool = False,
) -> DataFrame:
    """Overwrite a date range, including dates that now have no rows, and return the full table.

    Dates before the source table's retention watermark keep their existing rows, unless
    ``unpruned`` indicates that retention has not been applied to ``source``.
    """
    watermark = (
        date.min if unpruned else first_intact_date(store.snapshot(), spec.source)
    )
    if bounds := _resolve_date_range(
        source, spec.source.time, start_date, end_date, watermark
    ):
        period = date_range(*bounds)
        rows = spec.rows(
            source.filter(period.holds(spec.source.time)),
            _build_date_spine(store, *bounds),
        )
        with store.transaction() as changes:
            changes.replace(spec.table, period, rows)
    return store.read(spec.table)


def rebuild_performance(
    store: Store,
    ticks: DataFrame,
    as_of: datetime,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Upsert daily performance metrics for a date range and return the full table."""
    if bounds := _resolve_date_range(ticks, TICKS.time, start_date, end_date):
        ticks_in_range = ticks.filter(date_range(*bounds).holds(TICKS.time))
        metrics = market.compute_performance_by_day(
            ticks_in_range, _build_date_spine(store, *bounds)
        )
        with store.transaction() as changes:
            upsert_performance(changes, metrics, as_of)
    return store.read(schemas.DAILY_PERFORMANCE)


def append_volatility_records(store: Store, ticks: DataFrame) -> DataFrame:
    """Append the ticks' volatility records, deduplicated by ``seq``, and return the full table."""
    return _append_records(
        store, VOLATILITY_RECORDS, volatility.volatility_records(ticks)
    )


def append_mover_records(store: Store, ticks: DataFrame) -> DataFrame:
    """Append the ticks' gainer/loser records, deduplicated by ``seq``, and return the full table."""
    return _append_records(store, MOVER_RECORDS, rankings.mover_records(ticks))


def _append_records(store: Store, table: Table, records: DataFrame) -> DataFrame:
    incoming = records.withColumnRenamed("observed_at", table.time).select(
        *table.columns
    )
    with store.transaction() as changes:
        existing = changes.read_dated_like(table, incoming, table.time)
        changes.append(
            table, assets.distinct_ticks(incoming).join(existing, "seq", "left_anti")
        )
    return changes.read(table)


def _resolve_date_range(
    source: DataFrame,
    time_col: str,
    start: date | None,
    end: date | None,
    min_date: date = date.min,
) -> tuple[date, date] | None:
    """Return the date range to rebuild, or ``None`` if empty. Missing bounds come from the source."""
    if start is None or end is None:
        earliest, latest = source.agg(
            F.min(day_of(time_col)), F.max(day_of(time_col))
        ).first()
        start, end = start or earliest, end or latest
    start = start and max(start, min_date)
    return (start, end) if start and end and start <= end else None


def _build_date_spine(store: Store, start: date, end: date) -> DataFrame:
    return store.spark.sql(
        f"SELECT explode(sequence(DATE '{start}', DATE '{end}')) AS trade_date"
    )
