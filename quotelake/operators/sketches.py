"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from quotelake.functions.clock import day_of
from quotelake.operators.assets import distinct_ticks
from quotelake.operators.prices import ASSET, placed_prices
from quotelake.sources.schemas import CHANGE
from quotelake.sources.scratch import materialize

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
HEAVY_HITTER_THRESHOLD = 0.001

_DISTINCT_PRECISION_BITS = 14
_PERCENTILE_ACCURACY = 1000
_SKETCHES_PER_MERGE = 500


def estimate_active_assets(history: DataFrame) -> DataFrame:
    """Estimate distinct assets per date and trailing week, with a standard error under 1%.

    History is scanned once; weekly counts come from the union of seven daily HyperLogLog sketches.
    """
    daily_sketches = (
        placed_prices(history)
        .groupBy(day_of("timestamp").alias("trade_date"))
        .agg(
            count("*").alias("price_records"),
            hll_sketch_agg(xxhash64(ASSET), _DISTINCT_PRECISION_BITS).alias("sketch"),
        )
    )
    week_window = Window.orderBy(unix_date("trade_date")).rangeBetween(
        -6, Window.currentRow
    )
    return daily_sketches.select(
        "trade_date",
        "price_records",
        hll_sketch_estimate("sketch").alias("day_assets"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "week_assets"
        ),
    )


def estimate_change_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate five percentiles of the 24-hour change per date, with at most 0.1% rank error."""
    changes = ticks.filter(col(CHANGE).isNotNull()).select(
        "seq", day_of("observed_at").alias("trade_date"), CHANGE
    )
    estimates = percentile_approx(
        CHANGE, list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        distinct_ticks(changes)
        .groupBy("trade_date")
        .agg(
            count("*").alias("tick_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def estimate_most_polled(
    history: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy hitters: all assets with at least ``min_share`` of the history rows.

    False positives are possible, but none has less than half that share. Frequent-items sketches
    are merged per block of partitions, so no single task merges them all, and the block estimates
    are then summed. Tracking ``24 / min_share`` items limits the error of each sum to a quarter
    of the threshold.
    """
    max_items = int(24 / min_share)
    block_counts = materialize(
        history.filter(col(ASSET).isNotNull())
        .groupBy(floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("block"))
        .agg(
            expr(f"approx_top_k({ASSET}, {max_items}, {max_items})").alias("frequent"),
            count("*").alias("records"),
        )
    )
    return (
        block_counts.select(inline("frequent").alias(ASSET, "estimate"))
        .groupBy(ASSET)
        .agg(F.sum("estimate").alias("estimated_records"))
        .withColumn("total_records", block_counts.agg(F.sum("records")).scalar())
        .filter(col("estimated_records") >= 0.75 * min_share * col("total_records"))
    )
