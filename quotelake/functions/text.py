"""Formatting helpers for report lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    lit,
    regexp_replace,
    when,
)

MISSING = "n/a"


def format_dollars(column: str, decimal_places: int = 2) -> Column:
    """Format a dollar amount with thousands separators."""
    return concat(lit("$"), format_number(column, decimal_places))


def percent(column: str) -> Column:
    """Format a decimal percentage, preserving the scale of its type."""
    return concat(col(column).cast("string"), lit("%"))


def format_signed_percent(column: str) -> Column:
    """Format a percentage with a leading plus sign when positive."""
    return concat(when(col(column) > 0, "+").otherwise(""), percent(column))


def line(template: str, *values: Column | str) -> Column:
    """Fill the template's ``%s`` placeholders to produce a single line, rendering nulls as n/a."""
    columns = [col(value) if isinstance(value, str) else value for value in values]
    strings = [coalesce(column.cast("string"), lit(MISSING)) for column in columns]
    return regexp_replace(
        format_string(template, *strings), r"\R|\p{Cntrl}", " "
    ).alias("line")


def is_one_of(column: str, values: str | Sequence[str]) -> Column:
    """Return whether a column equals the given string or any of the given strings."""
    return col(column).isin([values] if isinstance(values, str) else list(values))
