"""Strict parsing of numeric strings from the feed. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ltrim, when

_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_PLAIN = rf"\A *+{_DIGITS} *+\z"
_SCIENTIFIC = rf"\A *+{_DIGITS}[eE][+-]?[0-9]++ *+\z"
_NON_ZERO = r"\A[^eE1-9]*+[1-9]"

# Smaller magnitudes round to zero at every column's scale.
_UNDERFLOW_THRESHOLD = 1e-40


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse plain or scientific notation, rounding from the exact digits; null on overflow.

    Values that underflow are replaced with zero before the cast, which would otherwise expand an
    exponent such as ``1e-999999999`` digit by digit.
    """
    underflows = F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD
    valid_text = when(text.rlike(_PLAIN), text).when(
        text.rlike(_SCIENTIFIC), when(underflows, "0").otherwise(text)
    )
    return valid_text.try_cast(data_type)


def sign_of(text: Column) -> Column:
    """Return the sign of a valid numeric string before any rounding; 0 for null or empty."""
    sign = when(ltrim(text).startswith("-"), -1).otherwise(1)
    return when(text.rlike(_NON_ZERO), sign).otherwise(0)
