"""Decimal arithmetic for monetary values that is deterministic regardless of partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_mod, when

PRICE_SCALE = 8
MONEY_SCALE = 2
CHANGE_SCALE = 4


def rounded_ratio(
    total: Column, count: Column, precision: int, scale: int, half_even: bool = False
) -> Column:
    """Return ``total / count`` rounded once, or null if ``count`` is 0.

    Ties round away from zero, or to even if ``half_even`` is set. Spark's decimal division already
    rounds, and double rounding can leave the last digit off by one. To avoid that, divide exactly
    and use the remainder to determine the last digit.
    """
    unit = lit(Decimal(1).scaleb(-scale))
    modulus = count * unit
    remainder = try_mod(total, modulus)
    truncated = try_divide(total - remainder, count)
    excess = F.abs(remainder) * 2 - modulus
    round_away = excess >= 0
    if half_even:
        last_digit_is_odd = F.abs(try_mod(total, modulus * 2)) >= modulus
        round_away = (excess > 0) | (round_away & last_digit_is_odd)
    adjustment = when(~round_away, 0).when(total < 0, -unit).otherwise(unit)
    return (truncated + adjustment).cast(f"decimal({precision},{scale})")


def rounded_mean(
    value: Column | str, precision: int, scale: int, half_even: bool = False
) -> Column:
    """Aggregate: return the exact mean of the non-null decimals, rounded once."""
    return rounded_ratio(F.sum(value), F.count(value), precision, scale, half_even)


def percentage(
    count: Column, total: Column, precision: int, scale: int, half_even: bool = False
) -> Column:
    """Return ``count`` as a rounded percentage of ``total``."""
    return rounded_ratio(
        count.cast("decimal(20,0)") * 100, total, precision, scale, half_even
    )


def to_scaled_units(value: Column, scale: int = PRICE_SCALE) -> Column:
    """Scale a decimal by ``10**scale`` to an integer-valued double.

    Dividing two such values rounds only once, so equal fractions compare equal.
    """
    return (value * 10**scale).cast("decimal(38,0)").cast("double")


def mean(value: Column | str, scale: int) -> Column:
    """Aggregate: return the unrounded mean of decimals of the given scale, from their exact sum."""
    return try_divide(to_scaled_units(F.sum(value), scale), F.count(value)) / 10**scale


def sum_money(value: Column | str) -> Column:
    """Aggregate: return the exact sum of dollar amounts."""
    return F.sum(value).cast("decimal(30,2)")


def percent_change(start: Column, end: Column) -> Column:
    """Return the unrounded percent change between two prices; null if ``start`` is null or zero."""
    return try_divide(to_scaled_units(end - start) * 100, to_scaled_units(start))


def display_price(column: str) -> Column:
    """Round a price to four decimal places for reports."""
    return col(column).cast("decimal(20,4)")


def display_change(column: str) -> Column:
    """Round a percent change to two decimal places for reports."""
    return col(column).cast("decimal(10,2)")
