"""Validation of raw feed quotes. Invalid quotes are rejected without blocking valid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    split,
    when,
)

from quotelake.functions.bands import DIRECTION
from quotelake.functions.clock import day_of
from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.parsing import parse_decimal, parse_integer, sign_of
from quotelake.sources.feed import FEED_KEYS, LOOKUP_OUTCOMES
from quotelake.sources.schemas import CHANGE, PRICE, QUOTE_COLUMNS

# Constraints that stored quotes must satisfy in addition to their column types.
REQUIRED_FIELDS = ("id", "symbol", "name", PRICE)
MAX_FIELD_LENGTHS = {"id": 50, "symbol": 20, "name": 100, "explorer": 255}

LINEAGE_COLUMNS = ("poll_id", "position", "observed_at")

_NUMERIC_FIELDS = {
    name: dtype for name, dtype in QUOTE_COLUMNS.items() if dtype != "string"
}


def _typed_column(name: str) -> Column:
    return col(f"typed_{name}" if name in _NUMERIC_FIELDS else name)


def _parse(name: str) -> Column:
    dtype = _NUMERIC_FIELDS[name]
    return (
        parse_integer(col(name)) if dtype == "int" else parse_decimal(col(name), dtype)
    )


def _is_invalid(name: str) -> Column:
    if name in _NUMERIC_FIELDS:
        is_malformed = _typed_column(name).isNull() & (col(name) != "")
    else:
        is_malformed = length(name) > MAX_FIELD_LENGTHS[name]
    return (
        _typed_column(name).isNull() | is_malformed
        if name in REQUIRED_FIELDS
        else is_malformed
    )


def validate(quotes: DataFrame) -> DataFrame:
    """Add parsed numeric columns and ``bad_fields`` (sorted invalid feed keys, empty if none)."""
    sorted_fields = sorted(FEED_KEYS, key=FEED_KEYS.get)
    invalid_keys = [when(_is_invalid(name), FEED_KEYS[name]) for name in sorted_fields]
    parsed = quotes.withColumns(
        {f"typed_{name}": _parse(name) for name in _NUMERIC_FIELDS}
    )
    return parsed.withColumn(
        "bad_fields", with_pushdown_barrier(concat_ws(",", *invalid_keys))
    )


def _is_accepted() -> Column:
    return col("bad_fields") == ""


def select_accepted_quotes(
    validated: DataFrame, lineage_cols: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Return the valid, typed quotes, with ``direction`` derived from the unrounded change."""
    return validated.filter(_is_accepted()).select(
        *lineage_cols,
        *(_typed_column(name).alias(name) for name in QUOTE_COLUMNS),
        DIRECTION.label(sign_of(col(CHANGE))).alias("direction"),
    )


def select_rejected_quotes(validated: DataFrame) -> DataFrame:
    """Return the rejected quotes with their raw values and the fields that failed validation."""
    is_quote = col("position").isNotNull()
    return validated.filter(is_quote & ~_is_accepted()).select(
        *LINEAGE_COLUMNS, *QUOTE_COLUMNS, "bad_fields"
    )


def summarise_polls(validated: DataFrame) -> DataFrame:
    """Return each poll's status and its total, accepted and rejected quote counts."""
    return (
        validated.groupBy("poll_id", "observed_at", "status")
        .agg(count("position").alias("total"), count_if(_is_accepted()).alias("loaded"))
        .withColumn("errors", col("total") - col("loaded"))
    )


def rejection_reasons(validated: DataFrame) -> DataFrame:
    """Return rejected quote and asset counts and the rejection rate per date and invalid feed key.

    Every quote is also counted under an empty key, which gives the daily total in the same pass.
    """
    field = col("field")
    fields = array_union(split("bad_fields", ","), lit([""]))
    daily_total = F.max("rejected_quotes").over(Window.partitionBy("trade_date"))
    return (
        validated.withColumn("field", explode(fields))
        .groupBy(day_of("observed_at").alias("trade_date"), field)
        .agg(
            count("*").alias("rejected_quotes"),
            count_distinct(when(field != "", col("id"))).alias("assets"),
        )
        .withColumn("percent_of_quotes", 100 * col("rejected_quotes") / daily_total)
        .filter(field != "")
    )


def lookup_summary(outcomes: DataFrame) -> DataFrame:
    """Return lookup counts by outcome and the last successful lookup time per requested asset."""
    outcome = col("outcome")
    return outcomes.groupBy("requested_id").agg(
        count("*").alias("lookups"),
        *(count_if(outcome == name).alias(name) for name in LOOKUP_OUTCOMES),
        F.max(when(outcome == "answered", col("observed_at"))).alias(
            "last_answered_at"
        ),
    )
