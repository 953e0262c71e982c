"""Mean, standard deviation and correlation, numerically stable on (near-)constant series.

Price standard deviations are computed from exact integer power sums. These can be added and
subtracted in any order across tasks, micro-batches or a sliding window, and a constant price has a
standard deviation of exactly zero. A squared price can need 40 digits, exceeding the maximum
decimal precision of 38, so the sum of squares is stored in two parts:
``price * price = squares_high * 10**10 + squares_low``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from quotelake.functions.decimals import PRICE_SCALE

POWER_SUM_TYPES = {
    "prices": "bigint",
    "price_sum": "decimal(31,0)",
    "squares_high": "decimal(38,0)",
    "squares_low": "decimal(38,0)",
}

_UNITS_PER_DOLLAR = 10**PRICE_SCALE
_SPLIT_BASE = 10**10
_INTEGER_TYPE = "decimal(21,0)"


def _split_high_low(value: Column) -> tuple[Column, Column]:
    """Split an integer into parts of about ten digits: ``value == high * _SPLIT_BASE + low``."""
    high = (value.cast("double") / _SPLIT_BASE).cast("bigint").cast("decimal(11,0)")
    return high, value - high * _SPLIT_BASE


def power_terms(price: Column, taken_out: Column | None = None) -> dict[str, Column]:
    """Return a price's contribution to each power sum, negated where ``taken_out`` is true."""

    def apply_sign(term: Column) -> Column:
        return term if taken_out is None else when(taken_out, -term).otherwise(term)

    scaled_price = (price * _UNITS_PER_DOLLAR).cast(_INTEGER_TYPE)
    high, low = _split_high_low(scaled_price)
    return {
        "prices": apply_sign(price.isNotNull().cast("bigint")),
        "price_sum": apply_sign(scaled_price),
        "squares_high": apply_sign(scaled_price) * high,
        "squares_low": apply_sign(scaled_price) * low,
    }


def power_sums(price: Column) -> list[Column]:
    """Return aggregate expressions for the power sums of the non-null prices."""
    return [F.sum(term).alias(name) for name, term in power_terms(price).items()]


def with_price_stats(sums_df: DataFrame) -> DataFrame:
    """Add ``price_mean`` and ``price_deviation`` (sample stddev) as doubles, from power sums.

    The sum of squares is centred on the integer part of the mean using integer arithmetic, which
    avoids catastrophic cancellation in floating point.
    """
    count = col("prices")
    total = col("price_sum")
    remainder = col("_rest")
    high, low = _split_high_low(col("_centre"))
    centred_df = (
        sums_df.withColumn("_centre", try_divide(total, count).cast(_INTEGER_TYPE))
        .withColumn("_rest", total - col("_centre") * count)
        .withColumns(
            {
                "_high": col("squares_high") - high * (total + remainder),
                "_low": col("squares_low") - low * (total + remainder),
            }
        )
    )
    sum_squares = coalesce(
        try_add(try_multiply("_high", lit(_SPLIT_BASE)), "_low").cast("double"),
        col("_high").cast("double") * _SPLIT_BASE + col("_low").cast("double"),
    )
    variance = try_divide(
        sum_squares - try_divide(F.pow(remainder, 2), count), count - 1
    )
    return centred_df.select(
        *sums_df.columns,
        (try_divide(total.cast("double"), count) / _UNITS_PER_DOLLAR).alias(
            "price_mean"
        ),
        (sqrt(variance) / _UNITS_PER_DOLLAR).alias("price_deviation"),
    )


def has_multiple_values(value: Column) -> Column:
    """Aggregate: return whether there is more than one distinct non-null value."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return Pearson's r over non-null pairs, or null if either side is constant."""
    paired = x.isNotNull() & y.isNotNull()
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    clamped = when(F.abs(r) > 1, signum(r)).otherwise(r)
    return when(
        has_multiple_values(when(paired, x)) & has_multiple_values(when(paired, y)),
        clamped,
    )
