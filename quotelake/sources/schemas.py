"""Declared schemas of the incoming files and of the store's core tables."""

from __future__ import annotations

from dataclasses import dataclass, field

PRICE = "price_usd"
CAP = "market_cap_usd"
VOLUME = "volume_usd_24hr"
CHANGE = "change_percent_24hr"

TIME_TYPE = "timestamp_ntz"
PRICE_TYPE = "decimal(20,8)"
MONEY_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"
CHANGE_TYPE = "decimal(10,4)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``time`` names the table's time column. Tables that grow with the data set ``by_day`` to
    partition on that column's date, so that a job reads and replaces only the partitions it needs.
    ``lineage`` columns record where a row came from; they are null on rows imported from elsewhere.
    ``notes_last_id`` tracks each folder's maximum id, so that new ids can be assigned without
    scanning other partitions.
    """

    name: str
    description: str
    columns: dict[str, str]
    time: str | None = None
    by_day: bool = False
    lineage: dict[str, str] = field(default_factory=dict)
    notes_last_id: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns stored in the table's files, including lineage columns."""
        return self.columns | self.lineage

    @property
    def ddl(self) -> str:
        """The stored columns as a DDL schema string."""
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.stored_columns.items()
        )


QUOTE_COLUMNS = {
    "id": "string",
    "rank": "int",
    "symbol": "string",
    "name": "string",
    "supply": PRICE_TYPE,
    "max_supply": PRICE_TYPE,
    CAP: MONEY_TYPE,
    VOLUME: MONEY_TYPE,
    PRICE: PRICE_TYPE,
    CHANGE: CHANGE_TYPE,
    "vwap_24hr": PRICE_TYPE,
    "explorer": "string",
}

SENTIMENT_COLUMNS = {
    "total_analyzed": "bigint",
    "assets_up": "bigint",
    "assets_down": "bigint",
    "assets_stable": "bigint",
    "positive_ratio": "decimal(5,2)",
    "sentiment_score": "string",
    "avg_volatility": CHANGE_TYPE,
    "max_volatility": CHANGE_TYPE,
}

VOLATILITY_COLUMNS = {
    "symbol": "string",
    "name": "string",
    PRICE: PRICE_TYPE,
    CHANGE: CHANGE_TYPE,
    "volatility_category": "string",
    "abs_change": CHANGE_TYPE,
    CAP: TOTAL_TYPE,
    "volume_24hr": TOTAL_TYPE,
}

MOVER_COLUMNS = {
    "symbol": "string",
    "name": "string",
    PRICE: PRICE_TYPE,
    CHANGE: CHANGE_TYPE,
    "movement_type": "string",
    "rank_position": "int",
    CAP: TOTAL_TYPE,
    "volume_24hr": TOTAL_TYPE,
}

RANKING_COLUMNS = {
    "symbol": "string",
    "name": "string",
    "rank_position": "int",
    PRICE: PRICE_TYPE,
    CAP: TOTAL_TYPE,
    "volume_24hr": TOTAL_TYPE,
    CHANGE: CHANGE_TYPE,
}


def _with_audit_columns(columns: dict[str, str]) -> dict[str, str]:
    """Add a leading row id and a trailing write timestamp to a report table's columns."""
    return {"id": "bigint", **columns, "created_at": TIME_TYPE}


FEED_RESPONSES = Table(
    "feed_responses",
    "List responses of the quote feed, as landed",
    {
        "poll_id": "bigint",
        "observed_at": TIME_TYPE,
        "request_limit": "int",
        "http_status": "int",
        "body": "string",
    },
    time="observed_at",
)

FEED_LOOKUPS = Table(
    "feed_lookups",
    "Single-asset responses of the quote feed, as landed",
    {
        "lookup_id": "bigint",
        "observed_at": TIME_TYPE,
        "requested_id": "string",
        "http_status": "int",
        "body": "string",
    },
    time="observed_at",
)

TICKS = Table(
    "ticks",
    "Typed, valid quotes with their arrival number",
    {"seq": "bigint", "observed_at": TIME_TYPE, **QUOTE_COLUMNS},
    time="observed_at",
    by_day=True,
    lineage={"poll_id": "bigint", "position": "int", "direction": "string"},
)

ASSETS = Table(
    "assets",
    "Latest quote of each asset; created_at is the time of its last update",
    {**QUOTE_COLUMNS, "created_at": TIME_TYPE},
    time="created_at",
    lineage={"origin": "string", "origin_id": "bigint", "origin_position": "int"},
)

PRICE_HISTORY = Table(
    "price_history",
    "One price per loaded quote",
    {
        "id": "bigint",
        "cryptocurrency_id": "string",
        PRICE: PRICE_TYPE,
        CAP: MONEY_TYPE,
        VOLUME: MONEY_TYPE,
        "timestamp": TIME_TYPE,
    },
    time="timestamp",
    by_day=True,
    lineage={
        "origin": "string",
        "origin_id": "bigint",
        "origin_position": "int",
        "direction": "string",
        "copies_removed": "bigint",
    },
)

WATCH_HISTORY = Table(
    "watch_history",
    "Prices of a closely polled watchlist, from a second feed",
    PRICE_HISTORY.columns,
    time="timestamp",
    by_day=True,
)

VOLATILITY_ANALYSIS = Table(
    "volatility_analysis",
    "Volatility class of each asset at an analysis run",
    _with_audit_columns({"analysis_date": TIME_TYPE, **VOLATILITY_COLUMNS}),
    time="analysis_date",
    by_day=True,
    lineage={"asset_id": "string"},
    notes_last_id=True,
)

TOP_MOVERS = Table(
    "top_movers",
    "Biggest gainers and losers at an analysis run",
    _with_audit_columns({"analysis_date": TIME_TYPE, **MOVER_COLUMNS}),
    time="analysis_date",
    lineage={"asset_id": "string"},
)

MARKET_TRENDS = Table(
    "market_trends",
    "Seven-day direction and price trend of each asset",
    _with_audit_columns(
        {
            "analysis_date": TIME_TYPE,
            "symbol": "string",
            "name": "string",
            "avg_change_7d": CHANGE_TYPE,
            "trend_direction": "string",
            "price_trend": "string",
            "data_points": "bigint",
        }
    ),
    time="analysis_date",
    by_day=True,
    notes_last_id=True,
)

MARKET_SENTIMENT = Table(
    "market_sentiment",
    "Share of rising assets and size of their moves at an analysis run",
    _with_audit_columns({"analysis_date": TIME_TYPE, **SENTIMENT_COLUMNS}),
    time="analysis_date",
)

DAILY_PERFORMANCE = Table(
    "daily_performance",
    "Gainer and loser counts, extremes and means of each date",
    _with_audit_columns(
        {
            "report_date": "date",
            "total_gainers": "bigint",
            "total_losers": "bigint",
            "total_stable": "bigint",
            "biggest_gainer_symbol": "string",
            "biggest_gainer_change": CHANGE_TYPE,
            "biggest_loser_symbol": "string",
            "biggest_loser_change": CHANGE_TYPE,
            "market_cap_change": CHANGE_TYPE,
            "avg_volume": TOTAL_TYPE,
        }
    ),
    time="report_date",
)

RANKING_HISTORY = Table(
    "ranking_history",
    "Place of each asset by market cap at an analysis run",
    _with_audit_columns({"snapshot_date": TIME_TYPE, **RANKING_COLUMNS}),
    time="snapshot_date",
    by_day=True,
    lineage={"asset_id": "string"},
    notes_last_id=True,
)

REPORTS = Table(
    "reports",
    "Headline figures and text of each saved report",
    _with_audit_columns(
        {
            "report_type": "string",
            "report_date": TIME_TYPE,
            "total_cryptos": "bigint",
            "avg_price": PRICE_TYPE,
            "total_market_cap": TOTAL_TYPE,
            "report_content": "string",
        }
    ),
    time="created_at",
)

ANALYSIS_TABLES = (
    VOLATILITY_ANALYSIS,
    TOP_MOVERS,
    MARKET_SENTIMENT,
    DAILY_PERFORMANCE,
    RANKING_HISTORY,
    REPORTS,
)

CORE_TABLES = (ASSETS, PRICE_HISTORY, *ANALYSIS_TABLES, MARKET_TRENDS)
