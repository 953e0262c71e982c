"""Current, point-in-time and end-of-day snapshots of each asset's latest quote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lag, lit, struct, when

from quotelake.functions.bands import DIRECTION
from quotelake.functions.clock import day_of, since_midnight, up_to
from quotelake.functions.decimals import display_change
from quotelake.operators.selection import get_latest_records, union_by_name
from quotelake.sources.schemas import ASSETS, CHANGE, QUOTE_COLUMNS

TICK_ORDER = ("observed_at", "seq")


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks on all columns, since rows with the same ``seq`` are exact duplicates."""
    return ticks.distinct()


def filter_updated_today(assets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the assets last updated between midnight and ``as_of``."""
    return assets.filter(since_midnight(as_of).holds("created_at"))


def to_asset_updates(
    quotes: DataFrame, origin_id_col: str, origin_position: Column
) -> DataFrame:
    """Convert typed quotes to asset rows. The origin ID and position break timestamp ties."""
    return quotes.select(
        *QUOTE_COLUMNS,
        col("observed_at").alias("created_at"),
        col(origin_id_col).alias("origin_id"),
        origin_position.alias("origin_position"),
    )


def merge_updates(assets: DataFrame, updates: DataFrame, origin: str) -> DataFrame:
    """Upsert ``updates`` into ``assets``. A late-arriving quote never overwrites a newer one.

    Stored rows record their origin, so the result does not depend on how updates are batched.
    Origin IDs and positions are comparable only within the same ``origin``: on a timestamp tie,
    the update takes precedence over a row with a different or null origin.
    """
    combined = union_by_name(assets, updates.withColumn("origin", lit(origin)))
    candidates = combined.withColumn("same_kind", col("origin").eqNullSafe(origin))
    order_by = ["created_at", "same_kind", "origin_id", "origin_position"]
    return get_latest_records(candidates, ["id"], order_by).select(
        *ASSETS.stored_columns
    )


def with_merge_action(
    merged: DataFrame, existing: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add an ``action`` column marking each merged asset ``inserted``, ``updated`` or ``kept``."""
    latest_update = updates.groupBy("id").agg(F.max("created_at").alias("offered_at"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("offered_at") >= col("created_at"), "updated")
        .otherwise("kept")
    )
    return (
        merged.join(existing.select("id", lit(True).alias("stored")), "id", "left")
        .join(latest_update, "id", "left")
        .select(*ASSETS.columns, action.alias("action"))
    )


def assets_as_of(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of each asset's latest quote at ``as_of``."""
    return get_latest_records(
        ticks.filter(up_to(as_of).holds("observed_at")), ["id"], TICK_ORDER
    ).select(*QUOTE_COLUMNS, col("observed_at").alias("created_at"))


def closing_ticks(ticks: DataFrame) -> DataFrame:
    """Return the last tick per asset and ``trade_date``."""
    dated_ticks = ticks.withColumn("trade_date", day_of("observed_at"))
    return get_latest_records(dated_ticks, ["id", "trade_date"], TICK_ORDER)


def daily_assets(ticks: DataFrame) -> DataFrame:
    """Return each asset's end-of-day quote and distinct tick count per date."""
    tick_counts = ticks.groupBy("id", day_of("observed_at").alias("trade_date")).agg(
        count_distinct("seq").alias("tick_count")
    )
    return (
        closing_ticks(ticks)
        .join(tick_counts, ["id", "trade_date"])
        .withColumnRenamed("observed_at", "created_at")
        .select("trade_date", *ASSETS.columns, "tick_count")
    )


def with_previous_day(daily_df: DataFrame, asset_col: str, *columns: str) -> DataFrame:
    """Add a ``day_before`` struct of ``columns`` from the previous calendar date, null if missing.

    The input has one row per asset and ``trade_date``, so the number of dates bounds the size of
    each window partition.
    """
    previous_row = lag(struct("trade_date", *columns)).over(
        Window.partitionBy(asset_col).orderBy("trade_date")
    )
    is_consecutive = datediff("trade_date", "day_before.trade_date") == 1
    return daily_df.withColumn("day_before", previous_row).withColumn(
        "day_before", when(is_consecutive, col("day_before"))
    )


def classify_change_directions(assets: DataFrame) -> DataFrame:
    """Label each asset's direction from its raw change (collector) and rounded change (reports)."""
    return assets.select(
        "id",
        "symbol",
        CHANGE,
        DIRECTION.label(col(CHANGE)).alias("direction"),
        DIRECTION.label(display_change(CHANGE)).alias("reported_direction"),
    )
