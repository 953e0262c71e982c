"""Data quality checks, reconciliation and deduplication for the stored data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    format_string,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from quotelake.functions import clock
from quotelake.functions.decimals import percent_change
from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.operators.assets import distinct_ticks, filter_updated_today
from quotelake.operators.joins import join_as_of, join_lookup
from quotelake.operators.ordered import OrderedGroups, merge_range_partitioned
from quotelake.operators.prices import ASSET, HISTORY_ORDER, placed_prices
from quotelake.operators.selection import union_by_name
from quotelake.sources.schemas import CAP, CHANGE, PRICE, PRICE_HISTORY, VOLUME

OUTLIER_FACTOR = 2


def _cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(*dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def store_health(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the asset count, history row count and last update time."""
    return _cross_join_single_rows(
        assets.agg(
            count("*").alias("asset_count"), F.max("created_at").alias("last_update")
        ),
        history.agg(count("*").alias("history_count")),
    )


def compute_store_stats(
    assets: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with total row counts, 24-hour growth and the oldest price timestamp."""
    return _cross_join_single_rows(
        assets.agg(
            clock.timestamp(as_of).alias("executed_at"),
            count("*").alias("total_cryptocurrencies"),
        ),
        history.agg(
            count("*").alias("total_price_records"),
            count_if(clock.last_24_hours(as_of).holds("timestamp")).alias(
                "records_last_24h"
            ),
            F.min("timestamp").alias("oldest_kept"),
        ),
    )


def data_integrity(
    assets: DataFrame,
    volatility: DataFrame,
    sentiment: DataFrame,
    performance: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Run the five daily checks: each table has rows for today, and today's assets have prices."""
    updated_today = filter_updated_today(assets, as_of)
    day = clock.whole_day(as_of)
    row_count = count("*")
    expect_rows = when(row_count > 0, "OK").otherwise("WARNING")
    expect_empty = when(row_count == 0, "OK").otherwise("ERROR")

    def build_check(
        name: str, df: DataFrame, description: str, status: Column = expect_rows
    ) -> DataFrame:
        return df.agg(
            lit(name).alias("check_name"),
            status.alias("status"),
            row_count.alias("row_count"),
            format_string(f"Found %s {description} today.", row_count).alias("details"),
        )

    analysed_today = day.holds("analysis_date")
    reported_today = day.holds("report_date")
    return union_by_name(
        build_check("cryptocurrencies_today", updated_today, "assets updated"),
        build_check(
            "null_prices",
            updated_today.filter(isnull(PRICE)),
            "assets without a price",
            expect_empty,
        ),
        build_check(
            "volatility_analysis_today",
            volatility.filter(analysed_today),
            "volatility rows",
        ),
        build_check(
            "market_sentiment_today", sentiment.filter(analysed_today), "sentiment rows"
        ),
        build_check(
            "daily_performance_today",
            performance.filter(reported_today),
            "performance rows",
        ),
    )


def stale_assets(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return assets not updated for 24 hours, which top lists still show under their old rank.

    ``rank_reassigned`` indicates whether the feed has since assigned that rank to a current asset.
    """
    is_current = coalesce(
        col("created_at") > clock.timestamp(as_of - clock.DAY), lit(False)
    )
    current_ranks = (
        assets.filter(is_current).select("rank", lit(True).alias("taken")).distinct()
    )
    return join_lookup(
        assets.filter(~is_current), current_ranks, ["rank"], "left"
    ).select(
        "id",
        "symbol",
        "rank",
        CAP,
        col("created_at").alias("last_update"),
        datediff(clock.timestamp(as_of), "created_at").alias("days_stale"),
        col("taken").isNotNull().alias("rank_reassigned"),
    )


def history_orphans(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Return history rows that reference an asset missing from ``assets``.

    Only the distinct asset IDs are compared, so the history itself is normally not shuffled.
    """
    asset_ids = assets.select(col("id").alias(ASSET))
    orphan_ids = (
        history.select(ASSET).dropna().distinct().join(asset_ids, ASSET, "left_anti")
    )
    return join_lookup(history, orphan_ids, [ASSET], "left_semi").select(
        *PRICE_HISTORY.columns
    )


def store_reconciliation(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each asset's latest quote with its latest history row."""
    values = struct(PRICE, CAP, VOLUME).alias("values")
    history_summary = (
        history.filter(col(ASSET).isNotNull())
        .groupBy(col(ASSET).alias("asset_id"))
        .agg(
            count("*").alias("rows"),
            F.max(struct(*HISTORY_ORDER, values)).alias("last"),
        )
    )
    latest_quotes = assets.select(col("id").alias("asset_id"), "created_at", values)
    status = (
        when(isnull("values"), "missing_asset")
        .when(isnull("last"), "missing_history")
        .when(~col("created_at").eqNullSafe(col("last.timestamp")), "time_differs")
        .when(col("values") != col("last.values"), "values_differ")
        .otherwise("consistent")
    )
    return latest_quotes.join(history_summary, "asset_id", "full").select(
        "asset_id",
        coalesce("rows", lit(0)).alias("history_rows"),
        col("last.timestamp").alias("last_timestamp"),
        col(f"last.values.{PRICE}").alias("last_price"),
        status.alias("status"),
    )


def change_reconciliation(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Return each tick's reported change and the change computed from the price a day earlier."""
    quotes = ticks.select("seq", "id", "observed_at", PRICE, CHANGE)
    joined = join_as_of(
        distinct_ticks(quotes),
        placed_prices(history).withColumnsRenamed({"id": "history_id", ASSET: "id"}),
        ["id"],
        probe_order=(col("observed_at") - clock.interval(clock.DAY), col("seq")),
        fact_order=(col("timestamp"), col("history_id")),
        values=["timestamp", PRICE],
        sample_from=quotes,
    )
    base_price = col(f"match.{PRICE}")
    return joined.select(
        "seq",
        "id",
        "observed_at",
        col(CHANGE).alias("reported_change"),
        col("match.timestamp").alias("base_timestamp"),
        base_price.alias("base_price"),
        percent_change(base_price, col(PRICE)).alias("computed_change"),
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the lowest ID. Rows with a null asset or timestamp are all kept.

    The result is range-partitioned by date and asset, ready for a date-partitioned write.
    """
    has_null_key = isnull(ASSET) | isnull("timestamp")
    extra_cols = [
        n
        for n in history.columns
        if n not in (*PRICE_HISTORY.columns, "copies_removed")
    ]
    keys = ["_date", ASSET, "timestamp"]

    def merge_duplicates(df: DataFrame) -> DataFrame:
        helper_cols = [
            name for name in df.columns if name not in (*history.columns, *keys)
        ]
        return df.groupBy(*keys, PRICE, CAP, VOLUME, *helper_cols).agg(
            F.min("id").alias("id"),
            (count("*") - 1).alias("copies_removed"),
            *(min_by(name, "id").alias(name) for name in extra_cols),
        )

    keyed_history = history.withColumns(
        {"_date": clock.day_of("timestamp"), "_own_id": when(has_null_key, col("id"))}
    )
    deduplicated = merge_range_partitioned(
        keyed_history, keys, merge_duplicates, ties=["id"]
    )
    return deduplicated.select(*PRICE_HISTORY.columns, "copies_removed", *extra_cols)


def price_outliers(history: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return prices more than ``factor`` times above or below their centered five-row median.

    Each window consists of a row and its four lags; the middle row is the one tested.
    """
    lag_cols = ["back1", "back2", "back3", "back4"]
    window_prices = array(PRICE, *(f"{lag_col}.{PRICE}" for lag_col in lag_cols))
    price = col(PRICE)
    median = col("local_median")
    multiplier = lit(Decimal(str(factor)))
    return (
        OrderedGroups(placed_prices(history), [ASSET], HISTORY_ORDER)
        .lags(struct(*HISTORY_ORDER, PRICE), lag_cols)
        .filter(col("back4").isNotNull())
        .select(
            "back2.id",
            ASSET,
            "back2.timestamp",
            f"back2.{PRICE}",
            with_pushdown_barrier(sort_array(window_prices)[2]).alias("local_median"),
        )
        .filter(
            (median > 0)
            & ((price > median * multiplier) | (price * multiplier < median))
        )
    )
