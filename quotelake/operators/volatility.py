"""Volatility categories from the reported 24-hour change, and standard deviations of prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from quotelake.functions import clock
from quotelake.functions.bands import VOLATILITY
from quotelake.functions.decimals import CHANGE_SCALE, mean, rounded_mean
from quotelake.functions.moments import power_sums, power_terms, with_price_stats
from quotelake.operators.assets import (
    closing_ticks,
    filter_updated_today,
    with_previous_day,
)
from quotelake.operators.ordered import OrderedGroups, next_value, running_sum
from quotelake.operators.prices import ASSET, placed_prices
from quotelake.operators.rankings import DEFAULT_TOP_N, to_analysis_schema
from quotelake.operators.selection import get_top_n
from quotelake.sources.schemas import CHANGE, CHANGE_TYPE, PRICE, VOLATILITY_COLUMNS

MIN_PRICES_FOR_STDDEV = 6


def _to_volatility_records(quotes: DataFrame, abs_change: Column) -> DataFrame:
    return to_analysis_schema(quotes).withColumns(
        {"volatility_category": VOLATILITY.label(abs_change), "abs_change": abs_change}
    )


def volatility_records(quotes: DataFrame) -> DataFrame:
    """Classify quotes by absolute change; a null change is ``low`` with a null ``abs_change``."""
    return _to_volatility_records(quotes, F.abs(CHANGE))


def classify_volatility(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Classify the assets updated today by absolute change, treating null as 0."""
    abs_change = coalesce(F.abs(CHANGE), lit(0).cast(CHANGE_TYPE))
    return _to_volatility_records(
        filter_updated_today(assets, as_of), abs_change
    ).select(
        "asset_id", clock.timestamp(as_of).alias("analysis_date"), *VOLATILITY_COLUMNS
    )


def current_volatility(analysis: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate today's stored rows into a count and mean and max absolute change per category."""
    return (
        analysis.filter(clock.since_midnight(as_of).holds("analysis_date"))
        .groupBy("volatility_category")
        .agg(
            count("*").alias("row_count"),
            mean("abs_change", CHANGE_SCALE).alias("avg_change"),
            F.max("abs_change").alias("max_change"),
        )
    )


def compute_volatility_transitions(ticks: DataFrame) -> DataFrame:
    """Compute the count and share of day-to-day transitions between volatility categories."""
    daily_categories = closing_ticks(ticks).withColumn(
        "category", VOLATILITY.label(F.abs(CHANGE))
    )
    counts = (
        with_previous_day(daily_categories, "id", "category")
        .filter(col("day_before").isNotNull())
        .groupBy(
            col("day_before.category").alias("from_category"),
            col("category").alias("to_category"),
        )
        .agg(count("*").alias("transitions"), count_distinct("id").alias("assets"))
    )
    from_category_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return counts.withColumn("share", col("transitions") / from_category_total)


def price_volatility_top(
    history: DataFrame, assets: DataFrame, as_of: datetime, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` assets by price standard deviation over the last 24 hours.

    History is aggregated to one row per asset before the join to avoid skew from hot keys.
    """
    aggregates = (
        history.filter(clock.last_24_hours(as_of).holds("timestamp"))
        .groupBy(col(ASSET).alias("id"))
        .agg(*power_sums(col(PRICE)), rounded_mean(PRICE, 20, 4).alias("avg_price"))
        .filter(col("prices") >= MIN_PRICES_FOR_STDDEV)
    )
    asset_stats = with_price_stats(aggregates).join(
        assets.select("id", "symbol", "name"), "id"
    )
    return get_top_n(asset_stats, n, [desc("price_deviation"), "id"]).select(
        "position",
        "id",
        "symbol",
        "name",
        col("prices").alias("price_records"),
        F.round("price_deviation", 4).alias("price_volatility"),
        "avg_price",
    )


def rolling_price_volatility(history: DataFrame) -> DataFrame:
    """Compute the rolling 24-hour price mean and standard deviation per asset and timestamp.

    Each price is added to the running power sums at its timestamp and subtracted a day later; the
    sums are emitted at the last add event of each timestamp. This takes one pass regardless of the
    number of prices per day, whereas a sliding window frame would rescan the day for every row.
    """
    is_add = col("enters")
    event_time = col("timestamp")
    events = (
        placed_prices(history)
        .select(
            ASSET, "id", PRICE, event_time, explode(lit([True, False])).alias("enters")
        )
        .withColumn(
            "timestamp",
            when(is_add, event_time).otherwise(event_time + clock.interval(clock.DAY)),
        )
    )
    running_sums = {
        name: running_sum(term)
        for name, term in power_terms(col(PRICE), taken_out=~is_add).items()
    }
    add_events = placed_prices(history).withColumn("enters", lit(True))
    window_sums = (
        OrderedGroups(
            events, [ASSET], ["timestamp", "enters", "id"], sample_from=add_events
        )
        .scan(**running_sums, next_time=next_value(event_time))
        .filter(is_add & (col("next_time") > event_time))
    )
    has_enough_prices = col("prices") >= MIN_PRICES_FOR_STDDEV
    return with_price_stats(window_sums).select(
        ASSET,
        "timestamp",
        col("prices").alias("price_records"),
        col("price_mean").alias("avg_price"),
        when(has_enough_prices, col("price_deviation")).alias("price_volatility"),
    )
