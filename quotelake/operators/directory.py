"""The latest valid quote for each asset, merged from single-asset lookups and the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from quotelake.functions.text import is_one_of
from quotelake.operators import quotes
from quotelake.operators.assets import to_asset_updates, merge_updates
from quotelake.operators.ordered import with_row_number
from quotelake.operators.selection import union_by_name
from quotelake.sources.feed import extract_lookup_quotes
from quotelake.sources.schemas import CAP, QUOTE_COLUMNS
from quotelake.sources.scratch import materialize


def asset_directory(
    assets: DataFrame,
    lookups: DataFrame,
    ids: str | Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return one row per asset; ``list_position`` numbers those with a market cap by feed rank.

    A lookup response is keyed by the ID it contains, regardless of the ID requested, and takes
    precedence over a stored row with the same timestamp. ``ids`` and ``limit`` (the maximum
    ``list_position``) filter rows without changing their values.
    """
    lookup_quotes = quotes.select_accepted_quotes(
        quotes.validate(extract_lookup_quotes(lookups)), ("lookup_id", "observed_at")
    )
    latest = materialize(
        merge_updates(
            assets, to_asset_updates(lookup_quotes, "lookup_id", lit(0)), "lookup"
        )
    )
    has_cap = col(CAP).isNotNull()
    ranked = with_row_number(
        latest.filter(has_cap), "list_position", [isnull("rank"), "rank", "id"]
    )
    entries = union_by_name(ranked, latest.filter(~has_cap))
    if ids is not None:
        entries = entries.filter(is_one_of("id", ids))
    if limit is not None:
        entries = entries.filter(col("list_position") <= limit)
    return entries.select(
        "id",
        "list_position",
        *(name for name in QUOTE_COLUMNS if name != "id"),
        col("created_at").alias("quoted_at"),
        when(col("origin") == "lookup", "lookup").otherwise("store").alias("source"),
    )
