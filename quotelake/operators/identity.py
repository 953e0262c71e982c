"""Track asset symbol and name changes, and group assets that share ticker symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from quotelake.operators.assets import TICK_ORDER, distinct_ticks
from quotelake.operators.components import connected_components
from quotelake.operators.joins import join_skewed
from quotelake.operators.ordered import OrderedGroups, previous_row, row_number
from quotelake.operators.selection import union_by_name
from quotelake.sources.scratch import materialize


def build_identity_history(ticks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's symbol and name.

    Each row covers consecutive ticks with the same symbol and name. The first pass keeps only the
    ticks where either changes. The second closes each version at the next change, or at a sentinel
    row placed just after the asset's last tick.
    """
    identity_ticks = ticks.select("id", *TICK_ORDER, "symbol", "name")
    deduplicated = distinct_ticks(identity_ticks)
    changes = (
        OrderedGroups(deduplicated, ["id"], TICK_ORDER, sample_from=identity_ticks)
        .scan(place=row_number(), earlier=previous_row("symbol", "name"))
        .filter(~struct("symbol", "name").eqNullSafe(col("earlier")))
        .select("id", "place", "observed_at", "symbol", "name")
    )
    sentinels = deduplicated.groupBy("id").agg((count("*") + 1).alias("place"))
    return (
        OrderedGroups(materialize(union_by_name(changes, sentinels)), ["id"], ["place"])
        .scan(
            boundary=row_number(),
            opened=previous_row("place", "observed_at", "symbol", "name"),
        )
        .filter(col("opened").isNotNull())
        .select(
            "id",
            (col("boundary") - 1).cast("int").alias("version"),
            "opened.symbol",
            "opened.name",
            col("opened.observed_at").alias("valid_from"),
            col("observed_at").alias("valid_to"),
            (col("place") - col("opened.place")).alias("tick_count"),
        )
    )


def find_symbol_families(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Group assets that are transitively connected by shared ticker symbols.

    Each asset is linked only to the smallest asset ID that used the same symbol, so a common
    symbol adds one edge per asset instead of one per pair.
    """
    asset_symbols = materialize(
        ticks.select("id", "symbol").union(assets.select("id", "symbol")).distinct()
    )
    symbol_owners = asset_symbols.groupBy("symbol").agg(F.min("id").alias("owner"))
    edges = materialize(
        join_skewed(asset_symbols, symbol_owners, ["symbol"]).select("id", "owner")
    )
    roots = connected_components(edges.toDF("a", "b")).toDF("id", "root")
    members = materialize(
        edges.groupBy("id")
        .agg(count_if(col("id") == col("owner")).alias("symbols_owned"))
        .join(roots, "id", "left")
        .select("id", coalesce("root", "id").alias("family_id"), "symbols_owned")
    )
    family_stats = members.groupBy("family_id").agg(
        count("*").alias("family_assets"),
        F.sum("symbols_owned").alias("family_symbols"),
    )
    return join_skewed(members, family_stats, ["family_id"]).select(
        "id", "family_id", "family_assets", "family_symbols"
    )
