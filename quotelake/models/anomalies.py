"""Per-asset anomaly detection on the price history.

An asset's baseline is the median and IQR-based spread of five signals: price level, return per
square-root hour, volume, volume change, and the supply implied by market cap and price. Medians
and quartiles are robust to the anomalies themselves. The fewer quotes an asset has, the more its
spreads are shrunk towards the market-wide ones. Every row with an asset and a timestamp is scored.
The robust z-scores of its signals determine its score, and their pattern determines its kind:

- ``zero_price``: a price of zero or less;
- ``bad_print``: the price deviates from the level implied by the market cap;
- ``cap_slip``: the market cap deviates from the level implied by the price;
- ``lost_peg``: a dollar-pegged asset has depegged;
- ``pump`` and ``dump``: a jump up or down on unusually high or surging volume;
- ``frozen``: an asset that normally moves has a stale price over several quotes;
- ``unusual``: none of the above, but several signals are outliers at once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quotelake.functions.moments import has_multiple_values
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import OrderedGroups
from quotelake.operators.prices import ASSET, HISTORY_ORDER, placed_prices
from quotelake.sources.schemas import CAP, PRICE, VOLUME
from quotelake.sources.scratch import materialize

JUMP_Z_THRESHOLD = 6.0
VOLUME_Z_THRESHOLD = 2.0
# Each signal is capped at JUMP_Z_THRESHOLD in the joint score, so none can reach this alone.
JOINT_Z_THRESHOLD = 7.0
MAX_PEG_SPREAD = 0.005
DEPEG_THRESHOLD = 0.03
MAX_BASELINE_REPEAT_RATIO = 0.5
# Prior weight of a signal's market-wide spread, as an equivalent number of the asset's own quotes.
PRIOR_QUOTES = 8

# Minimum spread per signal, so rounding noise in a low-volatility asset is not flagged.
MIN_SPREAD = {"step": 0.002, "volume": 0.1, "surge": 0.1, "supply": 0.05}

_MIN_STEP_HOURS = 1 / 12
_NORMAL_IQR = 1.349
_QUANTILE_ACCURACY = 200
_LAG_COLUMNS = ("back1", "back2", "back3")
_QUOTE_COLUMNS = (ASSET, "timestamp", PRICE, CAP, VOLUME)


def signals(history: DataFrame) -> DataFrame:
    """Compute the signals for each distinct quote and flag repeats of the preceding prices.

    Quotes loaded more than once are deduplicated, keeping the lowest id.
    """
    prices_df = placed_prices(history)
    price = col(PRICE)
    quotes_df = prices_df.groupBy(*_QUOTE_COLUMNS).agg(F.min("id").alias("id"))
    lagged_df = OrderedGroups(
        quotes_df, [ASSET], HISTORY_ORDER, sample_from=prices_df
    ).lags(struct(*_QUOTE_COLUMNS[1:]), _LAG_COLUMNS)

    def hours_since(lag: str) -> Column:
        return (col("timestamp") - col(f"{lag}.timestamp")).cast("bigint") / 3600

    def log_diff(name: str) -> Column:
        return ln(name) - ln(f"back1.{name}")

    # A real move affects both price and market cap; a bad print and its reversal affect only one.
    log_return = when(
        F.abs(log_diff(CAP)) < F.abs(log_diff(PRICE)), log_diff(CAP)
    ).otherwise(log_diff(PRICE))
    sqrt_hours = sqrt(greatest(hours_since("back1"), lit(_MIN_STEP_HOURS)))
    is_unchanged = reduce(
        and_, (price == col(f"{lag}.{PRICE}") for lag in _LAG_COLUMNS)
    )
    return lagged_df.select(
        *_QUOTE_COLUMNS,
        ln(price).alias("level"),
        log_diff(PRICE).alias("price_growth"),
        when(hours_since("back1") > 0, log_return / sqrt_hours).alias("step"),
        ln(VOLUME).alias("volume"),
        log_diff(VOLUME).alias("surge"),
        (ln(CAP) - ln(price)).alias("supply"),
        (is_unchanged & (hours_since(_LAG_COLUMNS[-1]) > 0)).alias("repeats"),
    )


def build_asset_profiles(signals_df: DataFrame) -> DataFrame:
    """Compute each asset's signal medians and spreads, repeated-price ratio and peg status."""
    signal_aggs = [
        struct(
            count(name).alias("quotes"),
            percentile_approx(name, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        ).alias(name)
        for name in ("level", *MIN_SPREAD)
    ]
    repeat_share = count_if("repeats") / (count("repeats") + PRIOR_QUOTES)
    activity_aggs = [
        repeat_share.alias("repeat_share"),
        has_multiple_values(col("level")).alias("moves"),
    ]
    asset_stats_df = materialize(
        signals_df.groupBy(ASSET).agg(*activity_aggs, *signal_aggs)
    )

    def quartile(name: str, n: int) -> Column:
        return col(f"{name}.quartiles")[n - 1]

    def asset_spread(name: str) -> Column:
        return (quartile(name, 3) - quartile(name, 1)) / _NORMAL_IQR

    def market_spread(name: str) -> Column:
        weight = greatest(least(f"{name}.quotes", lit(4 * PRIOR_QUOTES)) - 1, lit(0))
        return try_divide(F.sum(weight * asset_spread(name)), F.sum(weight)).alias(name)

    market_spreads = asset_stats_df.agg(*map(market_spread, MIN_SPREAD)).first()

    def shrunk_spread(name: str) -> Column:
        num_quotes = col(f"{name}.quotes")
        weighted_sum = num_quotes * zeroifnull(asset_spread(name)) + PRIOR_QUOTES * (
            market_spreads[name] or 0.0
        )
        return greatest(
            weighted_sum / (num_quotes + PRIOR_QUOTES), lit(MIN_SPREAD[name])
        )

    # One quartile close to the median is enough, as a depeg can span a quarter of a short series.
    q1, median, q3 = (quartile("level", n) for n in (1, 2, 3))
    is_pegged = (F.abs(median) < MAX_PEG_SPREAD) & (
        least(median - q1, q3 - median) < MAX_PEG_SPREAD / 2
    )
    return asset_stats_df.select(
        ASSET,
        "repeat_share",
        coalesce(is_pegged, lit(False)).alias("pegged"),
        "moves",
        *(quartile(name, 2).alias(f"{name}_median") for name in MIN_SPREAD),
        *(shrunk_spread(name).alias(f"{name}_spread") for name in MIN_SPREAD),
    )


def score_quotes(history: DataFrame) -> DataFrame:
    """Return each distinct quote with its z-scores, joint ``score`` and ``kind`` (null if normal)."""

    def deviation(name: str) -> Column:
        return col(name) - col(f"{name}_median")

    def z_score(name: str) -> Column:
        return deviation(name) / col(f"{name}_spread")

    scores = {
        "step_score": col("step") / col("step_spread"),
        "volume_score": greatest(z_score("volume"), col("surge") / col("surge_spread")),
        "supply_score": z_score("supply"),
    }
    capped_scores = (
        least(F.abs(zeroifnull(name)), lit(JUMP_Z_THRESHOLD)) for name in scores
    )
    step_score = col("step_score")
    is_pegged = col("pegged")
    is_high_volume = col("volume_score") > VOLUME_Z_THRESHOLD
    is_supply_outlier = F.abs("supply_score") > JUMP_Z_THRESHOLD
    is_price_stable = F.abs("price_growth") < F.abs(deviation("supply")) / 2
    usually_moves = col("moves") & (col("repeat_share") < MAX_BASELINE_REPEAT_RATIO)
    kind = (
        when(col(PRICE) <= 0, "zero_price")
        .when(is_supply_outlier & is_price_stable, "cap_slip")
        .when(is_supply_outlier, "bad_print")
        .when(is_pegged & (F.abs("level") > DEPEG_THRESHOLD), "lost_peg")
        .when(~is_pegged & is_high_volume & (step_score > JUMP_Z_THRESHOLD), "pump")
        .when(~is_pegged & is_high_volume & (step_score < -JUMP_Z_THRESHOLD), "dump")
        .when(col("repeats") & usually_moves, "frozen")
        .when(col("score") > JOINT_Z_THRESHOLD, "unusual")
    )
    signals_df = materialize(signals(history))
    return (
        join_lookup(signals_df, build_asset_profiles(signals_df), [ASSET], "left")
        .withColumns(scores)
        .withColumn("score", sqrt(sum(F.pow(score, 2) for score in capped_scores)))
        .select(*_QUOTE_COLUMNS, kind.alias("kind"), "score", *scores)
    )


def detect_price_anomalies(history: DataFrame) -> DataFrame:
    """Return the history rows with an anomalous quote, along with their kind and scores."""
    quote_key = struct(*_QUOTE_COLUMNS).alias("quote")
    anomalies_df = score_quotes(history).filter(col("kind").isNotNull())
    lookup_df = anomalies_df.select(
        quote_key, *anomalies_df.columns[len(_QUOTE_COLUMNS) :]
    )
    keyed_df = history.select("id", ASSET, "timestamp", PRICE, quote_key)
    return join_lookup(keyed_df, lookup_df, ["quote"]).drop("quote")
