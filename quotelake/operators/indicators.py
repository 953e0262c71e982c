"""Technical indicators over daily closes. Each asset's window has at most one row per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, stddev_pop, try_divide, when

from quotelake.operators.prices import ASSET, daily_closes
from quotelake.operators.returns import with_decayed_sum, with_ema, with_period_index
from quotelake.sources.schemas import PRICE

BAND_PERIODS = 20
BAND_DEVIATIONS = 2
EMA_PERIODS = (12, 26)
RSI_PERIODS = 14


def technical_indicators(history: DataFrame) -> DataFrame:
    """Compute the SMA, EMAs, Bollinger bands and RSI for each asset and date with a close.

    Periods count closes, not calendar dates. Each indicator is null until enough closes are
    available. RSI is also null until the price first changes.
    """
    period, close = col("period"), col(PRICE)
    asset_window = Window.partitionBy(ASSET).orderBy("trade_date")
    band_window = asset_window.rowsBetween(1 - BAND_PERIODS, 0)
    has_full_window = period >= BAND_PERIODS - 1
    df = with_period_index(daily_closes(history)).withColumns(
        {
            "middle": when(
                has_full_window,
                F.sum(close).over(band_window).cast("double") / BAND_PERIODS,
            ),
            "reach": BAND_DEVIATIONS * stddev_pop(close).over(band_window),
            "move": (close - lag(close).over(asset_window)).cast("double"),
        }
    )
    for span in EMA_PERIODS:
        df = with_ema(df, f"ema_{span}", close.cast("double"), 1 - 2 / (span + 1))
    for name, sign in (("gain", 1), ("loss", -1)):
        contribution = greatest(sign * col("move"), lit(0.0)) / RSI_PERIODS
        initial_mean = when(
            period == RSI_PERIODS, F.sum(contribution).over(asset_window)
        )
        increment = initial_mean.when(period > RSI_PERIODS, contribution).otherwise(0.0)
        df = with_decayed_sum(df, name, increment, 1 - 1 / RSI_PERIODS)
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    return df.select(
        ASSET,
        "trade_date",
        close.alias("close_price"),
        col("middle").alias(f"sma_{BAND_PERIODS}"),
        (col("middle") + col("reach")).alias("upper_band"),
        (col("middle") - col("reach")).alias("lower_band"),
        *(f"ema_{span}" for span in EMA_PERIODS),
        rsi.alias(f"rsi_{RSI_PERIODS}"),
    )
