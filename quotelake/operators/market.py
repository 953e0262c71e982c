"""Market-wide aggregates: totals, sentiment, daily performance, time series and indices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    inline,
    lead,
    lit,
    min_by,
    product,
    sequence,
    struct,
    when,
)

from quotelake.functions import clock
from quotelake.functions.bands import PERFORMANCE, SENTIMENT, SIGNIFICANCE
from quotelake.functions.decimals import (
    CHANGE_SCALE,
    MONEY_SCALE,
    PRICE_SCALE,
    mean,
    sum_money,
    percent_change,
    percentage,
    rounded_mean,
    to_scaled_units,
)
from quotelake.functions.moments import correlation
from quotelake.operators.assets import (
    TICK_ORDER,
    closing_ticks,
    filter_updated_today,
    with_previous_day,
)
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import OrderedGroups, row_number, running_sum
from quotelake.operators.selection import get_latest_records, union_by_name, get_top_n
from quotelake.sources.schemas import CAP, CHANGE, PRICE, SENTIMENT_COLUMNS, VOLUME
from quotelake.sources.scratch import materialize

DAILY_REPORT_TYPE = "daily_analysis"
SERIES_DAYS = 30
SERIES_MIN_ASSETS = 11

# Daily metric pairs to correlate, as name -> (x column, y column, description).
CORRELATION_PAIRS = {
    "price_volume": ("avg_price", "avg_volume", "Mean price against mean volume"),
    "marketcap_change": (
        "total_market_cap",
        "avg_change",
        "Total market cap against mean change",
    ),
}


def market_summary(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the count, total cap, total volume and mean change of today's assets."""
    return filter_updated_today(assets, as_of).agg(
        count("*").alias("total_assets"),
        sum_money(CAP).alias("total_market_cap"),
        sum_money(VOLUME).alias("total_volume"),
        mean(CHANGE, CHANGE_SCALE).alias("avg_change"),
        clock.timestamp(as_of).alias("report_time"),
    )


def volume_stats(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the count, mean, max, min and total of today's non-null volumes."""
    return filter_updated_today(assets, as_of).agg(
        count(VOLUME).alias("total_assets"),
        mean(VOLUME, MONEY_SCALE).alias("avg_volume"),
        F.max(VOLUME).alias("max_volume"),
        F.min(VOLUME).alias("min_volume"),
        sum_money(VOLUME).alias("total_volume"),
        clock.timestamp(as_of).alias("report_time"),
    )


def compute_market_stats(assets: DataFrame) -> DataFrame:
    """Return one row of statistics over all assets with a price, regardless of update time."""
    return assets.filter(col(PRICE).isNotNull()).agg(
        count("*").alias("total_cryptocurrencies"),
        rounded_mean(PRICE, 20, 4).alias("avg_price"),
        sum_money(CAP).alias("total_market_cap"),
        sum_money(VOLUME).alias("total_volume_24h"),
        rounded_mean(CHANGE, 10, 2).alias("avg_change_24h"),
    )


def sentiment(quotes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of rising assets and volatility statistics per group.

    Rows with a null ``id`` are not counted; they are placeholders that preserve empty groups.
    """
    change = col(CHANGE)
    total = col("total_analyzed")
    stats = quotes.groupBy(*group_by).agg(
        count("id").alias("total_analyzed"),
        count_if(change > 0).alias("assets_up"),
        count_if(change < 0).alias("assets_down"),
        rounded_mean(F.abs(change), 10, 4).alias("avg_volatility"),
        F.max(F.abs(change)).alias("max_volatility"),
    )
    return (
        stats.withColumn("assets_stable", total - col("assets_up") - col("assets_down"))
        .withColumn(
            "positive_ratio",
            percentage(col("assets_up"), greatest(total, lit(1)), 5, 2),
        )
        .withColumn("sentiment_score", SENTIMENT.label(col("positive_ratio")))
        .select(*group_by, *SENTIMENT_COLUMNS)
    )


def compute_sentiment_today(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the sentiment of the assets updated today."""
    return sentiment(filter_updated_today(assets, as_of)).select(
        clock.timestamp(as_of).alias("analysis_date"), *SENTIMENT_COLUMNS
    )


def sentiment_runs(ticks: DataFrame, days: DataFrame) -> DataFrame:
    """Compute point-in-time sentiment for every six-hourly run of each ``trade_date`` in ``days``.

    An asset's last tick before a run is carried forward to that day's later runs until a newer
    tick supersedes it.
    """
    run_interval = clock.ANALYSIS_INTERVAL
    runs_per_day = clock.DAY // run_interval
    first_run = ceil(
        clock.micros_of_day("observed_at") / (run_interval // clock.MICROSECOND)
    )
    eligible_ticks = ticks.withColumns(
        {"trade_date": clock.day_of("observed_at"), "run": first_run.cast("int")}
    ).filter(col("run") < runs_per_day)
    next_update_run = lead("run", default=runs_per_day).over(
        Window.partitionBy("id", "trade_date").orderBy("run")
    )
    latest_ticks = get_latest_records(
        eligible_ticks, ["id", "trade_date", "run"], TICK_ORDER
    ).select(
        "trade_date", "id", CHANGE, sequence("run", next_update_run - 1).alias("runs")
    )
    all_runs = days.withColumn("runs", sequence(lit(0), lit(runs_per_day - 1)))
    ticks_by_run = union_by_name(latest_ticks, all_runs).withColumn(
        "run", explode("runs")
    )
    run_time = col("trade_date").cast("timestamp_ntz") + clock.interval(
        run_interval
    ) * col("run")
    return sentiment(ticks_by_run, ["trade_date", "run"]).select(
        run_time.alias("analysis_date"), *SENTIMENT_COLUMNS
    )


def current_market_sentiment(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest stored sentiment record since the start of yesterday, if any."""
    return (
        runs.filter(clock.since_midnight(as_of, days_back=1).holds("analysis_date"))
        .orderBy(desc("analysis_date"), desc("id"))
        .limit(1)
        .select(
            "analysis_date",
            "sentiment_score",
            "positive_ratio",
            "total_analyzed",
            "avg_volatility",
        )
    )


def performance(quotes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute gainer and loser counts, top movers and means per group.

    Quotes with a null change are ignored. Despite its name, ``market_cap_change`` is the
    unweighted mean price change.
    """
    change = col(CHANGE)
    has_change = change.isNotNull()
    bucket = when(has_change, PERFORMANCE.label(change))
    return quotes.groupBy(*group_by).agg(
        *(
            count_if(bucket == label).alias(f"total_{label}")
            for label in ("gainers", "losers", "stable")
        ),
        min_by("symbol", when(has_change, struct(-change, "id"))).alias(
            "biggest_gainer_symbol"
        ),
        F.max(change).alias("biggest_gainer_change"),
        min_by("symbol", when(has_change, struct(change, "id"))).alias(
            "biggest_loser_symbol"
        ),
        F.min(change).alias("biggest_loser_change"),
        rounded_mean(change, 10, 4).alias("market_cap_change"),
        rounded_mean(when(has_change, col(VOLUME)), 30, 2).alias("avg_volume"),
    )


def compute_performance_for_date(assets: DataFrame, day: date) -> DataFrame:
    """Return one row with the performance of the assets last updated at any time on ``day``."""
    report_date = (
        clock.timestamp(clock.start_of_day(day)).cast("date").alias("report_date")
    )
    updated_assets = assets.filter(clock.whole_day(day).holds("created_at"))
    return performance(updated_assets).select(report_date, "*")


def compute_performance_by_day(ticks: DataFrame, days: DataFrame) -> DataFrame:
    """Compute the performance of end-of-day quotes for each ``trade_date`` in ``days``."""
    return performance(
        union_by_name(closing_ticks(ticks), days), ["trade_date"]
    ).withColumnRenamed("trade_date", "report_date")


def build_daily_report_record(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Build a single report record with today's summary metrics."""
    return filter_updated_today(assets, as_of).agg(
        lit(DAILY_REPORT_TYPE).alias("report_type"),
        clock.timestamp(as_of).alias("report_date"),
        count("*").alias("total_cryptos"),
        rounded_mean(PRICE, 20, 8).alias("avg_price"),
        sum_money(CAP).alias("total_market_cap"),
        lit(f"Daily market analysis as of {as_of}.").alias("report_content"),
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report of each type, treating a null date as the latest."""
    order_by = [desc_nulls_first("report_date"), desc("id")]
    return get_top_n(reports, 1, order_by, ["report_type"]).select(
        "report_type", "report_date", "total_cryptos", "avg_price", "total_market_cap"
    )


def build_market_series(quotes: DataFrame, time_col: str, as_of: datetime) -> DataFrame:
    """Compute daily means and totals for the last 30 days, on dates with more than ten quotes."""
    return (
        quotes.filter(clock.since_midnight(as_of, SERIES_DAYS).holds(time_col))
        .groupBy(clock.day_of(time_col).alias("trade_date"))
        .agg(
            count("*").alias("asset_count"),
            mean(PRICE, PRICE_SCALE).alias("avg_price"),
            sum_money(CAP).alias("total_market_cap"),
            mean(VOLUME, MONEY_SCALE).alias("avg_volume"),
            mean(CHANGE, CHANGE_SCALE).alias("avg_change"),
        )
        .filter(col("asset_count") >= SERIES_MIN_ASSETS)
    )


def build_series_by_basis(
    assets: DataFrame, ticks: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Build one market series from the latest quotes and another from the end-of-day ticks.

    On the ``assets`` basis, a past date includes only the assets last updated on that date.
    """
    recent_ticks = ticks.filter(
        clock.since_midnight(as_of, SERIES_DAYS).holds("observed_at")
    )
    return {
        "assets": build_market_series(assets, "created_at", as_of),
        "ticks": build_market_series(closing_ticks(recent_ticks), "observed_at", as_of),
    }


def series_correlations(series: DataFrame) -> DataFrame:
    """Return one row per pair of daily metrics with its Pearson correlation and strength label."""
    pairs = [
        struct(
            lit(name).alias("correlation_type"),
            lit(description).alias("description"),
            correlation(col(x), col(y)).alias("r"),
        )
        for name, (x, y, description) in CORRELATION_PAIRS.items()
    ]
    return (
        series.agg(array(*pairs).alias("pairs"))
        .select(inline("pairs"))
        .select(
            "correlation_type",
            "description",
            col("r").cast("decimal(5,4)").alias("correlation_value"),
            SIGNIFICANCE.label(F.abs("r")).alias("significance"),
        )
    )


def market_index(ticks: DataFrame) -> DataFrame:
    """Compute a chain-linked daily index (base 100), weighted by the previous day's market caps."""
    price = col(PRICE)
    previous_price = col(f"day_before.{PRICE}")
    weight = col(f"day_before.{CAP}").cast("double")
    daily_returns = (
        with_previous_day(closing_ticks(ticks), "id", PRICE, CAP)
        .filter((price > 0) & (previous_price > 0) & (weight > 0))
        .groupBy("trade_date")
        .agg(
            count("*").alias("constituents"),
            (
                F.sum(weight * percent_change(previous_price, price)) / F.sum(weight)
            ).alias("change"),
            (
                F.sum(weight * to_scaled_units(price) / to_scaled_units(previous_price))
                / F.sum(weight)
            ).alias("growth"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    index_level = 100 * product("growth").over(Window.orderBy("trade_date"))
    return daily_returns.select(
        "trade_date",
        "constituents",
        col("change").alias("weighted_change"),
        index_level.alias("index_level"),
    )


def market_concentration(ticks: DataFrame) -> DataFrame:
    """Compute daily top-1 and top-10 market cap shares and the number of assets covering 90%."""
    cap = col(CAP)
    total_cap = col("total_market_cap")
    rank = col("place")
    caps = materialize(
        closing_ticks(ticks).filter(cap > 0).select("trade_date", "id", CAP)
    )
    daily_totals = caps.groupBy("trade_date").agg(
        sum_money(cap).alias("total_market_cap")
    )
    ranked = OrderedGroups(
        caps.withColumn("smallness", -cap), ["trade_date"], ["smallness", "id"]
    ).scan(place=row_number(), held=running_sum(cap))

    def top_n_share(n: int) -> Column:
        return (
            100 * F.sum(when(rank <= n, cap)).cast("double") / total_cap.cast("double")
        )

    return (
        join_lookup(ranked, daily_totals, ["trade_date"])
        .groupBy("trade_date", "total_market_cap")
        .agg(
            count("*").alias("asset_count"),
            min_by("id", rank).alias("leader_id"),
            top_n_share(1).alias("leader_share"),
            top_n_share(10).alias("top10_share"),
            F.min(when(col("held") * 10 >= total_cap * 9, rank)).alias("assets_for_90"),
        )
        .select(
            "trade_date",
            "asset_count",
            "total_market_cap",
            "leader_id",
            "leader_share",
            "top10_share",
            "assets_for_90",
        )
    )
