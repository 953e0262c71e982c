"""Data quality checks, audits and cleanup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.clock import whole_day
from quotelake.operators import identity, quality
from quotelake.plans import maintenance
from quotelake.queries.inputs import AS_OF, read_table, create_working_store
from quotelake.sources.schemas import (
    ASSETS,
    DAILY_PERFORMANCE,
    MARKET_SENTIMENT,
    PRICE_HISTORY,
    TICKS,
    VOLATILITY_ANALYSIS,
    Table,
)


def _read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def data_integrity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the five daily checks on asset freshness, missing prices and today's analysis rows."""
    tables = (ASSETS, VOLATILITY_ANALYSIS, MARKET_SENTIMENT, DAILY_PERFORMANCE)
    input_dfs = (
        read_table(spark, data_dir, table, whole_day(as_of)) for table in tables
    )
    return quality.data_integrity(*input_dfs, as_of)


def store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset count, history row count and last update time."""
    return quality.store_health(*_read_tables(spark, data_dir, ASSETS, PRICE_HISTORY))


def maintenance_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the store's size and growth over the last 24 hours without applying retention."""
    return quality.compute_store_stats(
        *_read_tables(spark, data_dir, ASSETS, PRICE_HISTORY), as_of
    )


def stale_assets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find assets that are no longer in the feed but still count towards totals and rankings."""
    return quality.stale_assets(read_table(spark, data_dir, ASSETS), as_of)


def history_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price history rows with no matching asset."""
    return quality.history_orphans(
        *_read_tables(spark, data_dir, PRICE_HISTORY, ASSETS)
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each asset's latest quote matches its latest history row."""
    return quality.store_reconciliation(
        *_read_tables(spark, data_dir, ASSETS, PRICE_HISTORY)
    )


def change_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tick's reported 24-hour change with the one derived from the price history."""
    return quality.change_reconciliation(
        *_read_tables(spark, data_dir, TICKS, PRICE_HISTORY)
    )


def history_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the price history to remove duplicates appended by retried loads."""
    return maintenance.deduplicate_history(
        create_working_store(spark, data_dir, PRICE_HISTORY)
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = quality.OUTLIER_FACTOR
) -> DataFrame:
    """Find outlier prices that deviate sharply from the preceding and following prices."""
    return quality.price_outliers(read_table(spark, data_dir, PRICE_HISTORY), factor)


def asset_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's symbol and name history with validity periods."""
    return identity.build_identity_history(read_table(spark, data_dir, TICKS))


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of assets connected by shared or reassigned symbols."""
    return identity.find_symbol_families(*_read_tables(spark, data_dir, TICKS, ASSETS))
