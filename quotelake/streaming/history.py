"""Streaming job over landed price history: 24-hour sliding volatility at each analysis time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions import clock
from quotelake.functions.clock import ANALYSIS_INTERVAL, DAY, MICROSECOND, interval
from quotelake.functions.moments import POWER_SUM_TYPES, power_sums, with_price_stats
from quotelake.operators.prices import ASSET, placed_prices
from quotelake.operators.volatility import MIN_PRICES_FOR_STDDEV
from quotelake.session import run_concurrently
from quotelake.sources.landing import stream_files
from quotelake.sources.schemas import ASSETS, PRICE, PRICE_HISTORY, TIME_TYPE, Table
from quotelake.sources.store import Store, Transaction
from quotelake.streaming import runner
from quotelake.streaming.runner import CONTINUOUS, StreamOptions

SLOT_SUMS = Table(
    "price_slot_sums",
    "Power sums of each asset's prices in the six hours up to each analysis time",
    {"id": "string", "slot_end": TIME_TYPE, **POWER_SUM_TYPES},
    time="slot_end",
    by_day=True,
)

SLIDING_VOLATILITY = Table(
    "sliding_volatility",
    "Mean and deviation of each asset's price in the 24 hours up to each analysis time",
    {
        "id": "string",
        "window_end": TIME_TYPE,
        "symbol": "string",
        "price_records": "bigint",
        "avg_price": "double",
        "price_volatility": "double",
    },
    time="window_end",
    by_day=True,
)


def start_sliding_volatility(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Maintain volatility for assets in the store, over windows with more than five prices.

    Running sums are kept in a date-partitioned table rather than in streaming state. A batch reads
    only the partitions around its prices, however late they arrive. The sums are exact, so they
    do not depend on arrival order.
    """

    def merge_sums(
        txn: Transaction, batch_sums: DataFrame, batch_dates: set[date]
    ) -> None:
        affected_dates = batch_dates | {day + DAY for day in batch_dates}
        stored_sums = txn.read_dates(
            SLOT_SUMS, affected_dates | {day - DAY for day in batch_dates}
        )
        slots = stored_sums.unionByName(batch_sums)
        totals = _aggregate_power_sums(
            slots.filter(clock.is_on_dates("slot_end", batch_dates)), "slot_end"
        )
        windows = sliding_windows(slots, txn.read(ASSETS))
        windows = windows.filter(clock.is_on_dates("window_end", affected_dates))
        run_concurrently(
            store.spark,
            [
                lambda: txn.replace_dates(SLOT_SUMS, batch_dates, totals),
                lambda: txn.replace_dates(SLIDING_VOLATILITY, affected_dates, windows),
            ],
        )

    source_df = stream_files(
        store.spark, input_dir, PRICE_HISTORY, options.files_per_batch
    )
    prices = placed_prices(source_df).select(ASSET, "timestamp", PRICE)
    write_batch = runner.make_incremental_writer(
        store, SLIDING_VOLATILITY.name, slot_sums, "slot_end", merge_sums
    )
    return runner.start(store, SLIDING_VOLATILITY.name, prices, write_batch, options)


def slot_sums(prices: DataFrame) -> DataFrame:
    """Compute power sums per asset and six-hour slot (start exclusive, end inclusive)."""
    slot_end = clock.time_bucket_start("just_before", ANALYSIS_INTERVAL) + interval(
        ANALYSIS_INTERVAL
    )
    return (
        prices.withColumn("just_before", col("timestamp") - interval(MICROSECOND))
        .groupBy(col(ASSET).alias("id"), slot_end.alias("slot_end"))
        .agg(*power_sums(col(PRICE)))
    )


def sliding_windows(slots: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute price statistics for each 24-hour window from the power sums of its four slots."""
    slot_offset = explode(lit(list(range(DAY // ANALYSIS_INTERVAL))))
    window_slots = slots.withColumn("later", slot_offset).withColumn(
        "window_end", col("slot_end") + interval(ANALYSIS_INTERVAL) * col("later")
    )
    sums = _aggregate_power_sums(window_slots, "window_end").filter(
        col("prices") >= MIN_PRICES_FOR_STDDEV
    )
    return (
        with_price_stats(sums)
        .join(assets.select("id", "symbol"), "id")
        .select(
            "id",
            "window_end",
            "symbol",
            col("prices").alias("price_records"),
            col("price_mean").alias("avg_price"),
            col("price_deviation").alias("price_volatility"),
        )
    )


def _aggregate_power_sums(sums: DataFrame, time_col: str) -> DataFrame:
    return sums.groupBy("id", time_col).agg(
        *(F.sum(name).alias(name) for name in POWER_SUM_TYPES)
    )
