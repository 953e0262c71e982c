"""Daily log return statistics. Each asset's series is bounded at one row per calendar day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    when,
)

from quotelake.functions.bands import SIGNIFICANCE
from quotelake.functions.decimals import to_scaled_units
from quotelake.functions.moments import correlation, has_multiple_values
from quotelake.operators.assets import with_previous_day
from quotelake.operators.joins import join_lookup
from quotelake.operators.prices import ASSET, daily_closes
from quotelake.operators.rankings import get_top_ranked_assets
from quotelake.sources.schemas import PRICE
from quotelake.sources.scratch import materialize

MATRIX_ASSETS = 50
MIN_OVERLAP_DAYS = 3
MIN_RETURN_DAYS = 10
DAILY_DECAY = 0.94

_NEGLIGIBLE_WEIGHT = 1e-200


def with_log_return(closes: DataFrame) -> DataFrame:
    """Add ``day_before`` and ``log_return``; both are null if the previous day has no close."""
    price_ratio = to_scaled_units(col(PRICE)) / to_scaled_units(
        col(f"day_before.{PRICE}")
    )
    return with_previous_day(closes, ASSET, PRICE).withColumn(
        "log_return", ln(price_ratio)
    )


def daily_returns(history: DataFrame) -> DataFrame:
    """Compute each asset's daily ``log_return``, dropping dates with no previous-day close."""
    return (
        with_log_return(daily_closes(history))
        .filter(col("day_before").isNotNull())
        .select(ASSET, "trade_date", "log_return")
    )


def with_period_index(df: DataFrame) -> DataFrame:
    """Add ``period``, a zero-based row index per asset ordered by ``trade_date``."""
    window = Window.partitionBy(ASSET).orderBy("trade_date")
    return df.withColumn("period", row_number().over(window) - 1)


def with_decayed_sum(
    df: DataFrame, output_col: str, value: Column, decay: float
) -> DataFrame:
    """Add an exponentially decayed sum per asset: ``s[t] = decay * s[t - 1] + value[t]``.

    The recurrence is unrolled into a running sum of terms scaled by ``decay ** -offset``. To avoid
    overflow, the offset resets for each block of periods. Blocks are long enough that anything
    older than the previous block has negligible weight.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_length = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    offset = col("period") % block_length
    block_window = Window.partitionBy(ASSET).orderBy("_block")
    block_sum = F.sum("_term").over(
        Window.partitionBy(ASSET, "_block").orderBy("period")
    )
    prev_block_sum = F.sum("_term").over(block_window.rangeBetween(-1, -1))
    carryover = coalesce(prev_block_sum, lit(0.0)) * decay**block_length
    return (
        df.withColumn("_block", floor(col("period") / block_length))
        .withColumn("_term", value * F.pow(decay, -offset))
        .withColumn(output_col, F.pow(decay, offset) * (block_sum + carryover))
        .drop("_block", "_term")
    )


def with_ema(df: DataFrame, output_col: str, value: Column, decay: float) -> DataFrame:
    """Add an exponential moving average with alpha ``1 - decay``, seeded with the first value."""
    weight = when(col("period") == 0, 1.0).otherwise(1 - decay)
    return with_decayed_sum(df, output_col, weight * value, decay)


def smoothed_volatility(returns: DataFrame, decay: float = DAILY_DECAY) -> DataFrame:
    """Add ``volatility``, the square root of the exponential moving average of squared returns."""
    variances = with_ema(
        with_period_index(returns), "variance", F.pow("log_return", 2), decay
    )
    return variances.select(*returns.columns, sqrt("variance").alias("volatility"))


def return_correlations(
    history: DataFrame, assets: DataFrame, n: int = MATRIX_ASSETS
) -> DataFrame:
    """Compute the upper triangle of the return correlation matrix for the top ``n`` assets.

    History is reduced to at most ``n`` returns per date before the self-join.
    """
    top_assets = get_top_ranked_assets(assets, n).select(col("id").alias(ASSET))
    returns = daily_returns(join_lookup(history, top_assets, [ASSET], "left_semi"))
    returns_a = returns.toDF("id_a", "trade_date", "return_a")
    returns_b = returns.toDF("id_b", "trade_date", "return_b")
    return (
        returns_a.join(returns_b, "trade_date")
        .filter(col("id_a") < col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(
            count("*").alias("shared_days"),
            correlation(col("return_a"), col("return_b")).alias("correlation"),
        )
        .filter(col("shared_days") >= MIN_OVERLAP_DAYS)
        .withColumn("significance", SIGNIFICANCE.label(F.abs("correlation")))
    )


def market_beta(history: DataFrame) -> DataFrame:
    """Fit an OLS regression of each asset's returns on the equal-weighted market return."""
    asset_return = col("log_return")
    market_return = col("market_return")
    returns = materialize(daily_returns(history))
    # Decimal sums are order-independent, so days with the same returns get identical means.
    return_sum = F.sum(asset_return.cast("decimal(28,24)")).cast("double")
    daily_means = returns.groupBy("trade_date").agg(
        (return_sum / count("*")).alias("market_return")
    )
    return (
        join_lookup(returns, daily_means, ["trade_date"])
        .groupBy(ASSET)
        .agg(
            count("*").alias("return_days"),
            when(
                has_multiple_values(market_return),
                regr_slope(asset_return, market_return),
            ).alias("beta"),
            when(
                has_multiple_values(market_return),
                regr_intercept(asset_return, market_return),
            ).alias("alpha"),
            F.pow(correlation(market_return, asset_return), 2).alias("r_squared"),
        )
        .filter(col("return_days") >= MIN_RETURN_DAYS)
    )
