"""Queries that read, validate and load the quote feed and the tick archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from quotelake.operators import assets, directory, quotes
from quotelake.plans import ingest, scheduled
from quotelake.queries.inputs import AS_OF, read_table, create_working_store
from quotelake.sources import feed
from quotelake.sources.landing import export_path
from quotelake.sources.schemas import (
    ASSETS,
    FEED_LOOKUPS,
    FEED_RESPONSES,
    PRICE_HISTORY,
    TICKS,
)


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw quote in the landed list responses, in feed order."""
    return feed.extract_list_quotes(read_table(spark, data_dir, FEED_RESPONSES))


def feed_lookup(
    spark: SparkSession, data_dir: str, ids: str | Sequence[str] | None = None
) -> DataFrame:
    """Return the raw quote from each single-asset lookup response."""
    return feed.extract_lookup_quotes(read_table(spark, data_dir, FEED_LOOKUPS), ids)


def asset_directory(
    spark: SparkSession,
    data_dir: str,
    ids: str | Sequence[str] | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Return each asset's latest valid quote from lookups and the store, by id or by rank."""
    assets_df, lookups_df = (
        read_table(spark, data_dir, table) for table in (ASSETS, FEED_LOOKUPS)
    )
    return directory.asset_directory(assets_df, lookups_df, ids, top_n)


def normalize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid quotes with typed columns."""
    return quotes.select_accepted_quotes(
        quotes.validate(feed_scan(spark, data_dir))
    ).drop("direction")


def quarantine_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected quotes separately; return the rejects and their invalid fields."""
    store = create_working_store(spark, data_dir)
    ingest.validate_responses(store, read_table(spark, data_dir, FEED_RESPONSES))
    return store.read(ingest.REJECTED_QUOTES).select(
        *quotes.LINEAGE_COLUMNS, "id", "bad_fields"
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's status and its accepted and rejected quote counts."""
    polls_df = feed.explode_polls(read_table(spark, data_dir, FEED_RESPONSES))
    return quotes.summarise_polls(quotes.validate(polls_df))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected quotes by day and invalid field, to detect schema drift in the feed."""
    return quotes.rejection_reasons(quotes.validate(feed_scan(spark, data_dir)))


def lookup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each asset's lookups that succeeded, failed or returned a different asset."""
    return quotes.lookup_summary(
        feed.classify_lookups(read_table(spark, data_dir, FEED_LOOKUPS))
    )


def change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each asset's direction by its stored change and by the change shown in reports."""
    return assets.classify_change_directions(read_table(spark, data_dir, ASSETS))


def batch_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the scheduled load and its reports; return the assets with their history row counts."""
    store = create_working_store(spark, data_dir, ASSETS, PRICE_HISTORY)
    scheduled.run_batch_ingest(store, export_path(data_dir, FEED_RESPONSES), as_of)
    return ingest.count_history_rows_by_asset(store.snapshot())


def asset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tick archive into the assets; return them marked inserted, updated or kept."""
    store = create_working_store(spark, data_dir, ASSETS)
    return ingest.merge_ticks(store, read_table(spark, data_dir, TICKS))


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each archived tick to the price history once; return all rows with their origin."""
    store = create_working_store(spark, data_dir, PRICE_HISTORY)
    ingest.append_ticks(store, read_table(spark, data_dir, TICKS))
    return store.read(PRICE_HISTORY).select(
        coalesce("origin", lit("stored")).alias("origin"),
        coalesce("origin_id", "id").alias("origin_id"),
        *PRICE_HISTORY.columns,
    )
