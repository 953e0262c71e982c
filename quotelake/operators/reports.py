"""The six market reports, as DataFrames of ``section``, ``position``, metrics and a text ``line``.

Reports classify and sort assets by the displayed change, which is rounded to two decimal places.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from quotelake.functions import bands
from quotelake.functions.decimals import percentage, rounded_mean
from quotelake.functions.text import (
    format_dollars,
    line,
    percent,
    format_signed_percent,
)
from quotelake.operators.market import compute_market_stats
from quotelake.operators.rankings import (
    DEFAULT_TOP_N,
    MOVERS_PER_SIDE,
    get_top_ranked_assets,
    top_by_rank,
)
from quotelake.operators.selection import union_by_name, get_top_n
from quotelake.operators.trends import compute_asset_symbol_trends
from quotelake.sources.schemas import CAP, PRICE
from quotelake.sources.scratch import materialize

# Number of assets or symbols that each report covers.
SUMMARY_ASSETS = 5
PERFORMANCE_ASSETS = 20
VOLATILITY_ASSETS = 20
MOVER_ASSETS = 50
TREND_SYMBOLS = 10

_CHANGE_COLUMN = "change_24h"
_TOTALS_COLUMNS = ("asset_count", "avg_price", "total_market_cap")


class ReportInputs:
    """Small DataFrames shared by the reports, each computed once from the same assets snapshot."""

    def __init__(self, assets: DataFrame, as_of: datetime, listed: int = DEFAULT_TOP_N):
        self._assets = assets
        self.as_of = as_of
        self.listed = listed

    @cached_property
    def leaders(self) -> DataFrame:
        """Top-ranked assets, with enough rows to cover every report."""
        return materialize(
            get_top_ranked_assets(self._assets, max(self.listed, MOVER_ASSETS))
        )

    @cached_property
    def stats(self) -> DataFrame:
        """Market statistics across all priced assets."""
        return materialize(compute_market_stats(self._assets))

    @cached_property
    def trends(self) -> DataFrame:
        """Seven-day trends for the first ``TREND_SYMBOLS`` symbols in lexicographic order."""
        return materialize(
            get_top_n(
                compute_asset_symbol_trends(self._assets, self.as_of),
                TREND_SYMBOLS,
                ["symbol"],
            )
        )


def _get_top_assets(assets: DataFrame, n: int) -> DataFrame:
    return (
        top_by_rank(assets, n)
        .withColumnRenamed("change_24h_percent", _CHANGE_COLUMN)
        .withColumn("direction", bands.DIRECTION.label(col(_CHANGE_COLUMN)))
    )


def _single_row_section(section: str) -> list[Column]:
    return [lit(section).alias("section"), lit(1).alias("position")]


def _rank_by_abs_change(top_assets: DataFrame, section: Column) -> DataFrame:
    """Rank assets within each section by descending absolute change, with ties in rank order."""
    window = Window.partitionBy("section").orderBy(
        F.abs(_CHANGE_COLUMN).desc(), "position"
    )
    return top_assets.withColumn("section", section).withColumn(
        "position", row_number().over(window)
    )


def _counted(buckets: DataFrame, section: str, template: str) -> DataFrame:
    """Return one row with the section's asset count, or no rows if the section is empty."""
    return (
        buckets.filter(col("section") == section)
        .agg(*_single_row_section(section), count("*").alias("asset_count"))
        .filter(col("asset_count") > 0)
        .select("*", line(template, "asset_count"))
    )


def _build_totals_section(stats: DataFrame) -> DataFrame:
    return stats.withColumnRenamed("total_cryptocurrencies", "asset_count").select(
        *_single_row_section("totals"),
        *_TOTALS_COLUMNS,
        line(
            "%s priced assets, mean price %s, total market cap %s",
            "asset_count",
            format_dollars("avg_price", 4),
            format_dollars("total_market_cap"),
        ),
    )


def _union_sections(sections: list[DataFrame], *data_cols: str) -> DataFrame:
    return union_by_name(*sections).select("section", "position", *data_cols, "line")


def bucket_by_performance(assets: DataFrame) -> DataFrame:
    """Classify the top 20 assets as ``gainers``, ``losers`` or ``stable``."""
    top_assets = _get_top_assets(assets, PERFORMANCE_ASSETS)
    return _rank_by_abs_change(
        top_assets, bands.PERFORMANCE.label(col(_CHANGE_COLUMN))
    ).select("section", "position", "symbol", "name", _CHANGE_COLUMN)


def bucket_by_volatility(assets: DataFrame) -> DataFrame:
    """Classify the top 20 assets as ``high``, ``medium`` or ``low`` volatility."""
    top_assets = _get_top_assets(assets, VOLATILITY_ASSETS)
    return _rank_by_abs_change(
        top_assets, bands.VOLATILITY.label(F.abs(_CHANGE_COLUMN))
    ).select("section", "position", "symbol", "name", _CHANGE_COLUMN, "direction")


def summarise_volatility(assets: DataFrame) -> DataFrame:
    """Return the count, mean and max of the top 20 assets' non-null absolute changes, if any."""
    abs_change = F.abs(_CHANGE_COLUMN)
    return (
        _get_top_assets(assets, VOLATILITY_ASSETS)
        .agg(
            count(abs_change).alias("asset_count"),
            rounded_mean(abs_change, 10, 2, half_even=True).alias("avg_volatility"),
            F.max(abs_change).alias("max_volatility"),
        )
        .filter(col("asset_count") > 0)
    )


def get_large_cap_movers(assets: DataFrame) -> DataFrame:
    """Return the top 50 assets' five biggest gainers and losers; zero change counts as a loss."""
    candidates = _get_top_assets(assets, MOVER_ASSETS).filter(
        col(_CHANGE_COLUMN).isNotNull()
    )
    return (
        _rank_by_abs_change(
            candidates, when(col(_CHANGE_COLUMN) > 0, "gainers").otherwise("losers")
        )
        .filter(col("position") <= MOVERS_PER_SIDE)
        .select(
            "section", "position", "symbol", "name", _CHANGE_COLUMN, CAP, "volume_24h"
        )
    )


def compute_movers_sentiment(assets: DataFrame) -> DataFrame:
    """Compute sentiment from the up and down counts of the top 50 assets.

    Zero change counts as down. The result is empty if every change is null.
    """
    up = col("assets_up")
    down = col("assets_down")
    return (
        _get_top_assets(assets, MOVER_ASSETS)
        .agg(
            count_if(col(_CHANGE_COLUMN) > 0).alias("assets_up"),
            count_if(col(_CHANGE_COLUMN) <= 0).alias("assets_down"),
        )
        .filter(up + down > 0)
        .select(
            "*",
            percentage(up, up + down, 4, 1, half_even=True).alias("up_share"),
            percentage(down, up + down, 4, 1, half_even=True).alias("down_share"),
            bands.SENTIMENT.label(100 * up / (up + down)).alias("sentiment"),
        )
    )


def asset_report(inputs: ReportInputs) -> DataFrame:
    """Build a detailed listing of the top-ranked assets, followed by the market totals."""
    entries = _get_top_assets(inputs.leaders, inputs.listed).select(
        "*",
        lit("assets").alias("section"),
        line(
            "#%s %s (%s): price %s, market cap %s, 24h volume %s, 24h change %s %s",
            "rank",
            "name",
            "symbol",
            format_dollars(PRICE, 4),
            format_dollars(CAP),
            format_dollars("volume_24h"),
            format_signed_percent(_CHANGE_COLUMN),
            "direction",
        ),
    )
    data_cols = (
        "rank",
        "symbol",
        "name",
        PRICE,
        CAP,
        "volume_24h",
        _CHANGE_COLUMN,
        "direction",
    )
    return _union_sections(
        [entries, _build_totals_section(inputs.stats)], *data_cols, *_TOTALS_COLUMNS
    )


def summary_report(inputs: ReportInputs) -> DataFrame:
    """Build the market totals, followed by a brief listing of the top five assets."""
    entries = _get_top_assets(inputs.leaders, SUMMARY_ASSETS).select(
        "*",
        lit("assets").alias("section"),
        line(
            "#%s %s: %s, %s %s",
            "rank",
            "symbol",
            format_dollars(PRICE, 4),
            format_signed_percent(_CHANGE_COLUMN),
            "direction",
        ),
    )
    data_cols = ("rank", "symbol", PRICE, _CHANGE_COLUMN, "direction")
    return _union_sections(
        [_build_totals_section(inputs.stats), entries], *_TOTALS_COLUMNS, *data_cols
    )


def performance_report(inputs: ReportInputs) -> DataFrame:
    """List the gainers and losers among the top 20 assets, and count the stable ones."""
    buckets = bucket_by_performance(inputs.leaders)
    entries = buckets.filter(col("section") != "stable").select(
        "*",
        line("%s (%s): %s", "symbol", "name", format_signed_percent(_CHANGE_COLUMN)),
    )
    stable_section = _counted(buckets, "stable", "%s assets")
    return _union_sections(
        [entries, stable_section], "symbol", "name", _CHANGE_COLUMN, "asset_count"
    )


def analysis_report(inputs: ReportInputs) -> DataFrame:
    """List seven-day trends for the first ten symbols in sort order, then the market totals."""
    entries = inputs.trends.select(
        "*",
        lit("trends").alias("section"),
        line(
            "%s (%s): mean %s, %s",
            "symbol",
            "name",
            format_signed_percent("avg_change"),
            "trend",
        ),
    )
    data_cols = ("symbol", "name", "avg_change", "trend")
    return _union_sections(
        [entries, _build_totals_section(inputs.stats)], *data_cols, *_TOTALS_COLUMNS
    )


def volatility_report(inputs: ReportInputs) -> DataFrame:
    """List high- and medium-volatility assets in the top 20, count the rest and add a summary."""
    buckets = bucket_by_volatility(inputs.leaders)
    entries = buckets.filter(col("section") != "low").select(
        "*",
        line(
            "%s (%s): %s %s",
            "symbol",
            "name",
            format_signed_percent(_CHANGE_COLUMN),
            "direction",
        ),
    )
    summary = summarise_volatility(inputs.leaders).select(
        "*",
        *_single_row_section("summary"),
        line(
            "%s assets, mean move %s, largest move %s",
            "asset_count",
            percent("avg_volatility"),
            percent("max_volatility"),
        ),
    )
    return _union_sections(
        [entries, _counted(buckets, "low", "%s assets"), summary],
        "symbol",
        "name",
        _CHANGE_COLUMN,
        "direction",
        "asset_count",
        "avg_volatility",
        "max_volatility",
    )


def movers_report(inputs: ReportInputs) -> DataFrame:
    """List the biggest movers among the top 50 assets, followed by the sentiment of all 50."""
    entries = get_large_cap_movers(inputs.leaders).select(
        "*",
        line(
            "%s. %s (%s): %s, market cap %s, 24h volume %s",
            "position",
            "symbol",
            "name",
            format_signed_percent(_CHANGE_COLUMN),
            format_dollars(CAP),
            format_dollars("volume_24h"),
        ),
    )
    sentiment = compute_movers_sentiment(inputs.leaders).select(
        "*",
        *_single_row_section("sentiment"),
        line(
            "%s up (%s), %s down (%s): %s",
            "assets_up",
            percent("up_share"),
            "assets_down",
            percent("down_share"),
            "sentiment",
        ),
    )
    return _union_sections(
        [entries, sentiment],
        "symbol",
        "name",
        _CHANGE_COLUMN,
        CAP,
        "volume_24h",
        "assets_up",
        "assets_down",
        "up_share",
        "down_share",
        "sentiment",
    )


@dataclass(frozen=True)
class Report:
    """Report definition: name, title, section headings in display order, and row builder."""

    name: str
    title: str
    headings: dict[str, str]
    rows: Callable[[ReportInputs], DataFrame]

    def section_number(self) -> Column:
        """Return the 1-based display order of each row's section."""
        return array_position(lit(list(self.headings)), col("section"))


ASSET = Report(
    "asset",
    "Asset report",
    {"assets": "Leading assets", "totals": "Market totals"},
    asset_report,
)
SUMMARY = Report(
    "summary",
    "Market summary",
    {"totals": "Market totals", "assets": f"Top {SUMMARY_ASSETS} assets"},
    summary_report,
)
PERFORMANCE = Report(
    "performance",
    "24-hour performance",
    {"gainers": "Up more than 5%", "losers": "Down more than 5%", "stable": "Stable"},
    performance_report,
)
ANALYSIS = Report(
    "analysis",
    "Seven-day market analysis",
    {"trends": "Trends", "totals": "Market totals"},
    analysis_report,
)
VOLATILITY = Report(
    "volatility",
    "24-hour volatility",
    {
        "high": "High (over 10%)",
        "medium": "Medium (over 3%)",
        "low": "Low (up to 3%)",
        "summary": "Summary",
    },
    volatility_report,
)
MOVERS = Report(
    "movers",
    "24-hour movers",
    {
        "gainers": "Biggest gainers",
        "losers": "Biggest losers",
        "sentiment": "Sentiment",
    },
    movers_report,
)

ALL_REPORTS = (ASSET, SUMMARY, PERFORMANCE, ANALYSIS, VOLATILITY, MOVERS)
