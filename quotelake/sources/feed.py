"""Parse the quote feed's JSON responses into rows of unvalidated strings."""

from __future__ import annotations

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    when,
    zip_with,
)

from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.text import is_one_of

# Maps each quote column to its JSON key in the feed.
FEED_KEYS = {
    "id": "id",
    "rank": "rank",
    "symbol": "symbol",
    "name": "name",
    "supply": "supply",
    "max_supply": "maxSupply",
    "market_cap_usd": "marketCapUsd",
    "volume_usd_24hr": "volumeUsd24Hr",
    "price_usd": "priceUsd",
    "change_percent_24hr": "changePercent24Hr",
    "vwap_24hr": "vwap24Hr",
    "explorer": "explorer",
}

POLL_STATUSES = ("failed", "malformed", "empty", "ok")
LOOKUP_OUTCOMES = ("unknown", "failed", "unreadable", "wrong_asset", "answered")

_QUOTE_SCHEMA = (
    "struct<" + ", ".join(f"{key}: string" for key in FEED_KEYS.values()) + ">"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_END_SENTINEL = '{"end_of_body":true}'
_UNQUOTED_FLOAT_PATTERN = r":\s*+-?[0-9]++[.eE]"
_UNQUOTED_NUMBER_PATTERN = (
    rf'("(?:{"|".join(FEED_KEYS.values())})"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)
_BRACE_PREFIXED_STRING_PATTERN = r'"(?:\{|\\u007[bB])'


def _is_http_success() -> Column:
    return coalesce(col("http_status") < HTTPStatus.BAD_REQUEST.value, lit(False))


def _precision_safe_body() -> Column:
    """Return a successful response's body with float literals quoted to preserve precision."""
    body = col("body")
    quoted_body = regexp_replace(body, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    return when(
        _is_http_success(),
        when(body.rlike(_UNQUOTED_FLOAT_PATTERN), quoted_body).otherwise(body),
    )


def _parse_with_sentinel(document_type: str) -> Column:
    """Parse the body and an appended sentinel as two JSON documents.

    Spark stops parsing after one JSON value; reaching the sentinel rules out trailing content.
    """
    wrapped_body = concat(lit('{"documents":['), "body", lit(f",{_END_SENTINEL}]}}"))
    return from_json(
        wrapped_body,
        f"documents array<{document_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _get_sentinel_document(parsed: Column) -> Column:
    """Return the document in the sentinel position, or null unless exactly two parsed cleanly."""
    is_well_formed = parsed["unreadable"].isNull() & (size(parsed["documents"]) == 2)
    return when(is_well_formed, get(parsed["documents"], 1))


def _with_parsed_data(responses_df: DataFrame, data_type: str) -> DataFrame:
    """Add ``data``, which is null unless the body is valid JSON with data of ``data_type``."""
    parsed = col("_parsed")
    data = when(
        _get_sentinel_document(parsed)["end_of_body"],
        get(parsed["documents"], 0)["data"],
    )
    return (
        responses_df.withColumn("body", _precision_safe_body())
        .withColumn(
            "_parsed",
            _parse_with_sentinel(f"struct<data: {data_type}, end_of_body: boolean>"),
        )
        .withColumn("data", data)
    )


def _parse_mixed_array() -> Column:
    """Parse the data array element by element, returning null for non-object elements."""

    def parse_elements(body: Column) -> Column:
        return from_json(body, "data array<string>", _STRICT_JSON_OPTIONS)["data"]

    # Parsed as strings, an object and a stringified object look identical. Mask the leading brace
    # of string values in a second copy to distinguish them.
    masked_body = regexp_replace("body", _BRACE_PREFIXED_STRING_PATTERN, '"_')
    return zip_with(
        parse_elements(col("body")),
        parse_elements(masked_body),
        lambda raw, masked: when(
            masked.startswith("{"), from_json(raw, _QUOTE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )


def _quote_fields() -> list[Column]:
    return [col(f"quote.{key}").alias(column) for column, key in FEED_KEYS.items()]


def parse_polls(responses_df: DataFrame) -> DataFrame:
    """Parse each list response into a ``status`` and a ``quotes`` array. Supports streaming.

    Bodies that match the expected schema are parsed once. Only the rest are reparsed, to
    distinguish malformed JSON from valid JSON with an unexpected schema.
    """
    data = col("data")
    status = (
        when(~_is_http_success(), "failed")
        .when(~col("_valid"), "malformed")
        .when(size("quotes") > 0, "ok")
        .otherwise("empty")
    )
    return (
        _with_parsed_data(responses_df, f"array<{_QUOTE_SCHEMA}>")
        .withColumn("_loose", when(data.isNull(), _parse_with_sentinel("string")))
        .withColumn(
            "_valid",
            data.isNotNull()
            | _get_sentinel_document(col("_loose")).eqNullSafe(_END_SENTINEL),
        )
        .withColumn("quotes", coalesce(data, when(col("_valid"), _parse_mixed_array())))
        .select("poll_id", "observed_at", status.alias("status"), "quotes")
    )


def explode_polls(responses_df: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Deduplicate polls and explode them into one row per quote, with the poll's ``status``.

    A poll without quotes yields a single row with a null ``position``, so it can still be counted.
    Polls whose ``poll_id`` is in ``known`` are filtered out before their bodies are parsed.
    """
    polls_df = responses_df.dropDuplicates(["poll_id"])
    if known is not None:
        polls_df = polls_df.join(known, "poll_id", "left_anti")
    return (
        parse_polls(polls_df)
        .select("*", posexplode_outer("quotes").alias("index", "quote"))
        .select(
            "poll_id",
            (col("index") + 1).alias("position"),
            "observed_at",
            "status",
            *_quote_fields(),
        )
    )


def extract_list_quotes(responses_df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return one row per quote with its 1-based feed position, up to ``limit`` in each poll."""
    position = col("position")
    position_filter = position.isNotNull() if limit is None else position <= limit
    return explode_polls(responses_df).filter(position_filter).drop("status")


def parse_lookups(lookups_df: DataFrame) -> DataFrame:
    """Deduplicate single-asset lookups and parse each response's ``quote``, null if it has none."""
    return _with_parsed_data(
        lookups_df.dropDuplicates(["lookup_id"]), _QUOTE_SCHEMA
    ).select(
        "lookup_id",
        "observed_at",
        "requested_id",
        "http_status",
        with_pushdown_barrier(col("data")).alias("quote"),
    )


def extract_lookup_quotes(
    lookups_df: DataFrame, asset_ids: str | Sequence[str] | None = None
) -> DataFrame:
    """Extract the quote fields from each single-asset lookup that returned a quote.

    If ``asset_ids`` is given, only the lookups for those assets are parsed.
    """
    if asset_ids is not None:
        lookups_df = lookups_df.filter(is_one_of("requested_id", asset_ids))
    return (
        parse_lookups(lookups_df.filter(_is_http_success()))
        .filter(col("quote").isNotNull())
        .select("lookup_id", "observed_at", "requested_id", *_quote_fields())
    )


def classify_lookups(lookups_df: DataFrame) -> DataFrame:
    """Label each single-asset lookup with the first matching outcome in ``LOOKUP_OUTCOMES``."""
    outcome = (
        when(col("http_status") == HTTPStatus.NOT_FOUND.value, "unknown")
        .when(~_is_http_success(), "failed")
        .when(isnull("quote"), "unreadable")
        .when(~col("quote.id").eqNullSafe(col("requested_id")), "wrong_asset")
        .otherwise("answered")
    )
    return parse_lookups(lookups_df).select(
        "requested_id", "observed_at", outcome.alias("outcome")
    )
