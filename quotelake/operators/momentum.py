"""Backtest the seven-day top-performer momentum signal."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    product,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from quotelake.functions.decimals import percent_change, to_scaled_units
from quotelake.operators.assets import closing_ticks
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import with_row_number
from quotelake.operators.trends import MIN_SNAPSHOTS, WEEK_DAYS
from quotelake.sources.schemas import CHANGE, PRICE
from quotelake.sources.scratch import materialize

NUM_PORTFOLIOS = 10

# Scaling by this keeps the weekly mean change an exact decimal for any number of observations.
_COMMON_MULTIPLE = math.lcm(*range(1, WEEK_DAYS + 2))


def compute_momentum_signals(ticks: DataFrame) -> DataFrame:
    """Return the ``signal``, close and ``next_close`` for each asset and date.

    The signal is a fixed multiple of the mean end-of-day change over the current date and the
    preceding week. It is null if the asset is not eligible for ranking.
    """
    asset_window = Window.partitionBy("id").orderBy(unix_date("trade_date"))
    lookback_window = asset_window.rangeBetween(-WEEK_DAYS, 0)
    close = col(PRICE)
    next_close = col("next_close")
    change_count = col("changes")
    signal = col("total") * try_divide(lit(_COMMON_MULTIPLE), change_count).cast("int")
    window_columns = {
        "total": F.sum(CHANGE).over(lookback_window),
        "changes": count(CHANGE).over(lookback_window),
        "next_close": F.max(close).over(asset_window.rangeBetween(1, 1)),
    }
    return (
        closing_ticks(ticks)
        .withColumns(window_columns)
        .select(
            "id",
            "trade_date",
            when((change_count >= MIN_SNAPSHOTS) & (close > 0), signal).alias("signal"),
            close,
            when(next_close > 0, next_close).alias("next_close"),
        )
    )


def backtest_momentum(ticks: DataFrame) -> DataFrame:
    """Backtest signal-ranked decile portfolios, rebalanced daily and compounded from 100.

    Assets without a next-day close are excluded from the mean return. If no asset in a decile has
    one, the decile's return is zero.
    """
    signals = materialize(compute_momentum_signals(ticks))
    (last_day,) = signals.agg(F.max("trade_date")).first()
    eligible = signals.filter(
        col("signal").isNotNull() & (col("trade_date") < lit(last_day))
    )
    ranked = with_row_number(eligible, "place", [-col("signal"), "id"], ["trade_date"])
    decile = expr(f"int({NUM_PORTFOLIOS} * (place - 1) DIV count) + 1").alias("decile")
    close = col(PRICE)
    next_close = col("next_close")
    cumulative_window = Window.partitionBy("decile").orderBy("trade_date")
    return (
        join_lookup(ranked, eligible.groupBy("trade_date").count(), ["trade_date"])
        .groupBy("trade_date", decile)
        .agg(
            count("*").alias("members"),
            count(next_close).alias("priced_members"),
            zeroifnull(avg(percent_change(close, next_close))).alias("mean_return"),
            # Deriving growth from the mean return would lose precision after a near-total loss.
            coalesce(
                avg(to_scaled_units(next_close) / to_scaled_units(close)), lit(1.0)
            ).alias("growth"),
        )
        .withColumn("equity", 100 * product("growth").over(cumulative_window))
        .drop("growth")
    )
