"""Top-N lists, movers and market cap rankings. The asset ID is always the final tie-breaker."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    bitwise_not,
    col,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    when,
)

from quotelake.functions.bands import MOVEMENT
from quotelake.functions.clock import (
    DAY,
    MICROSECOND,
    day_of,
    epoch_micros,
    interval,
    timestamp,
)
from quotelake.functions.decimals import display_change, display_price, percent_change
from quotelake.operators.assets import filter_updated_today
from quotelake.operators.joins import join_as_of, join_lookup
from quotelake.operators.ordered import OrderedGroups, with_row_number, previous_row
from quotelake.operators.selection import union_by_name, get_top_n
from quotelake.sources.schemas import CAP, CHANGE, PRICE, TOTAL_TYPE, VOLUME
from quotelake.sources.scratch import materialize

DEFAULT_TOP_N = 10
MOVERS_PER_SIDE = 5
LEADER_SECTIONS = ("market_cap", "gainers", "losers")
CHANGE_SIDES = ("best", "worst")


def to_analysis_schema(quotes: DataFrame) -> DataFrame:
    """Cast and rename quote columns to match the schema of the analysis tables."""
    cast_exprs = {name: col(name).cast(TOTAL_TYPE) for name in (CAP, VOLUME)}
    return quotes.withColumns(cast_exprs).withColumnsRenamed(
        {"id": "asset_id", VOLUME: "volume_24hr"}
    )


def get_top_ranked_assets(assets: DataFrame, limit: int) -> DataFrame:
    """Return the top assets by feed rank among those with a market cap, including stale assets."""
    return get_top_n(
        assets.filter(col(CAP).isNotNull()), limit, [asc_nulls_last("rank"), "id"]
    )


def top_by_rank(assets: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top-ranked assets with values rounded for display."""
    return get_top_ranked_assets(assets, limit).select(
        "position",
        "rank",
        "symbol",
        "name",
        display_price(PRICE).alias(PRICE),
        CAP,
        col(VOLUME).alias("volume_24h"),
        display_change(CHANGE).alias("change_24h_percent"),
        "created_at",
    )


def top_volume(assets: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top assets by 24-hour trading volume."""
    return get_top_n(
        assets.filter(col(VOLUME).isNotNull()), limit, [desc(VOLUME), "id"]
    ).select(
        "position",
        "symbol",
        "name",
        col(VOLUME).alias("volume_24h"),
        display_price(PRICE).alias(PRICE),
    )


def get_extreme_changes(
    assets: DataFrame, sides: Sequence[str] = CHANGE_SIDES, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``best`` and ``worst`` price changes, regardless of sign or staleness."""
    assets_with_change = assets.filter(col(CHANGE).isNotNull())
    sort_orders = {"best": desc(CHANGE), "worst": asc(CHANGE)}
    side_dfs = [
        get_top_n(assets_with_change, limit, [sort_orders[side], "id"]).withColumn(
            "side", lit(side)
        )
        for side in sides
    ]
    return union_by_name(*side_dfs).select(
        "side",
        "position",
        "symbol",
        "name",
        display_change(CHANGE).alias("change_percent"),
        display_price(PRICE).alias(PRICE),
    )


def daily_leaders(
    assets: DataFrame,
    as_of: datetime,
    sections: Sequence[str] = LEADER_SECTIONS,
    limit: int = MOVERS_PER_SIDE,
) -> DataFrame:
    """Return today's top assets by market cap, top gainers and top losers."""
    updated_today = filter_updated_today(assets, as_of)
    candidates = {
        "market_cap": (updated_today, desc_nulls_last(CAP)),
        "gainers": (updated_today.filter(col(CHANGE) > 0), desc(CHANGE)),
        "losers": (updated_today.filter(col(CHANGE) < 0), asc(CHANGE)),
    }
    section_dfs = [
        get_top_n(df, limit, [sort_order, "id"]).withColumn("section", lit(section))
        for section, (df, sort_order) in candidates.items()
        if section in sections
    ]
    return union_by_name(*section_dfs).select(
        "section",
        "position",
        "id",
        "rank",
        "symbol",
        "name",
        PRICE,
        CAP,
        CHANGE,
        VOLUME,
        timestamp(as_of).alias("report_time"),
    )


def rank_movers(
    quotes: DataFrame, partition_by: Sequence[str] = (), limit: int = MOVERS_PER_SIDE
) -> DataFrame:
    """Rank the top gainers and losers in each group, excluding zero and null changes."""
    movers = quotes.filter(col(CHANGE) != 0).withColumn(
        "movement_type", MOVEMENT.label(col(CHANGE))
    )
    order_by = [F.abs(CHANGE).desc(), "id"]
    return to_analysis_schema(
        get_top_n(
            movers, limit, order_by, [*partition_by, "movement_type"], "rank_position"
        )
    )


def mover_records(quotes: DataFrame) -> DataFrame:
    """Convert every quote to a mover record with its feed rank; all non-gainers count as losers."""
    return to_analysis_schema(quotes).withColumns(
        {"movement_type": MOVEMENT.label(col(CHANGE)), "rank_position": col("rank")}
    )


def rank_by_market_cap(
    quotes: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rank all assets in each group by market cap (descending, nulls last)."""
    ranked = with_row_number(
        quotes, "rank_position", [col(CAP).isNull(), -col(CAP), "id"], partition_by
    )
    return to_analysis_schema(
        ranked.withColumn("rank_position", col("rank_position").cast("int"))
    )


def rank_changes(rankings: DataFrame) -> DataFrame:
    """Compute each asset's rank change between its consecutive snapshots."""
    asset_keys = ["symbol", "name"]
    valid_rankings = rankings.dropna(subset=["snapshot_date", "rank_position"])
    snapshots = valid_rankings.groupBy(*asset_keys, "snapshot_date").agg(
        F.max("id").alias("id"), max_by("rank_position", "id").alias("rank_position")
    )
    previous_position = col("earlier.rank_position")
    return (
        OrderedGroups(
            snapshots, asset_keys, ["snapshot_date"], sample_from=valid_rankings
        )
        .scan(earlier=previous_row("snapshot_date", "rank_position"))
        .select(
            "id",
            "snapshot_date",
            *asset_keys,
            "rank_position",
            col("earlier.snapshot_date").alias("previous_date"),
            previous_position.alias("previous_position"),
            (previous_position.cast("bigint") - col("rank_position")).alias(
                "places_gained"
            ),
        )
    )


def compute_mover_forward_returns(movers: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each mover's forward return using its first price between 24 and 48 hours later.

    Only ticks from the two dates after a mover's analysis date are shuffled. Negating both sort
    keys turns the backward as-of join into a forward one.
    """
    asset_keys = ["symbol", "name"]
    has_join_keys = col("name").isNotNull() & col("analysis_date").isNotNull()
    joinable_movers = movers.filter(has_join_keys)
    next_two_days = array(*(date_add(day_of("analysis_date"), days) for days in (1, 2)))
    lookup_keys = joinable_movers.select(
        *asset_keys, explode(next_two_days).alias("day")
    ).distinct()
    prices = ticks.select(
        *asset_keys, "seq", "observed_at", PRICE, day_of("observed_at").alias("day")
    )
    candidates = materialize(
        join_lookup(prices, lookup_keys, [*asset_keys, "day"], "left_semi")
    )
    joined = join_as_of(
        joinable_movers,
        candidates,
        asset_keys,
        probe_order=(-epoch_micros("analysis_date") - DAY // MICROSECOND, col("id")),
        fact_order=(-epoch_micros("observed_at"), bitwise_not("seq")),
        values=["observed_at", PRICE],
    )
    within_horizon = col("match.observed_at") < col("analysis_date") + interval(2 * DAY)
    forward_tick = when(within_horizon, col("match"))
    return union_by_name(joined, movers.filter(~has_join_keys)).select(
        "id",
        "analysis_date",
        "symbol",
        "movement_type",
        forward_tick["observed_at"].alias("later_at"),
        forward_tick[PRICE].alias("later_price"),
        percent_change(col(PRICE), forward_tick[PRICE]).alias("return_percent"),
    )
