"""Jobs for store setup, the analysis run and its individual steps, and retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quotelake.functions.clock import DAY, start_of_day
from quotelake.operators.selection import union_by_name
from quotelake.plans import (
    analysis,
    lifecycle,
    maintenance,
    scheduled,
    setup,
    sql_objects,
)
from quotelake.queries.inputs import AS_OF, create_working_store
from quotelake.sources.landing import export_path
from quotelake.sources.schemas import (
    ANALYSIS_TABLES,
    ASSETS,
    CORE_TABLES,
    DAILY_PERFORMANCE,
    FEED_RESPONSES,
    MARKET_SENTIMENT,
    MOVER_COLUMNS,
    PRICE_HISTORY,
    RANKING_COLUMNS,
    RANKING_HISTORY,
    REPORTS,
    SENTIMENT_COLUMNS,
    TICKS,
    TOP_MOVERS,
    VOLATILITY_ANALYSIS,
    VOLATILITY_COLUMNS,
)
from quotelake.sources.scratch import materialize

SESSION_AS_OF_TIMES = (
    AS_OF - DAY,
    start_of_day(AS_OF),
    AS_OF,
    start_of_day(AS_OF) + 2 * DAY,
)


def typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the nine core tables, load the input data and describe the schemas as read back."""
    store = create_working_store(spark, data_dir)
    setup.set_up(store, data_dir, CORE_TABLES)
    return setup.describe_tables(store)


def daily_analysis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the analysis; return deleted, written and remaining row counts for its six tables."""
    return analysis.run_analysis(
        create_working_store(spark, data_dir, ASSETS, *ANALYSIS_TABLES), as_of
    )


def day_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute only the day's volatility, mover and sentiment rows; return the row counts."""
    steps = [
        analysis.refresh_volatility,
        analysis.refresh_movers,
        analysis.refresh_sentiment,
    ]
    store = create_working_store(spark, data_dir, ASSETS, *ANALYSIS_TABLES)
    return analysis.run_analysis(store, as_of, steps)


def load_and_analyze(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the landed feed, analyse the result and summarise today's volatility rows."""
    store = create_working_store(
        spark, data_dir, ASSETS, PRICE_HISTORY, *ANALYSIS_TABLES
    )
    return scheduled.run_load_and_analysis(
        store, export_path(data_dir, FEED_RESPONSES), as_of
    )


def volatility_classes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify today's assets as high, medium or low volatility and refresh the day's rows."""
    store = create_working_store(spark, data_dir, ASSETS, VOLATILITY_ANALYSIS)
    written_df = analysis.run_step(store, analysis.refresh_volatility, as_of)
    return written_df.select("asset_id", "analysis_date", *VOLATILITY_COLUMNS)


def ranked_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank today's top five gainers and losers and refresh the day's rows."""
    store = create_working_store(spark, data_dir, ASSETS, TOP_MOVERS)
    written_df = analysis.run_step(store, analysis.refresh_movers, as_of)
    return written_df.select("asset_id", "analysis_date", *MOVER_COLUMNS)


def sentiment_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute today's market sentiment and refresh the day's row."""
    store = create_working_store(spark, data_dir, ASSETS, MARKET_SENTIMENT)
    written_df = analysis.run_step(store, analysis.refresh_sentiment, as_of)
    return written_df.select("analysis_date", *SENTIMENT_COLUMNS)


def ranking_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank today's assets by market cap and append the snapshot to the ranking history."""
    store = create_working_store(spark, data_dir, ASSETS, RANKING_HISTORY)
    written_df = analysis.run_step(store, analysis.append_ranking, as_of)
    return written_df.select("snapshot_date", "asset_id", *RANKING_COLUMNS)


def performance_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, day: date | None = None
) -> DataFrame:
    """Upsert the performance row for ``day`` (default: today) and return the whole table."""
    store = create_working_store(spark, data_dir, ASSETS, DAILY_PERFORMANCE)
    analysis.run_step(store, partial(analysis.refresh_performance, day=day), as_of)
    return store.read(DAILY_PERFORMANCE)


def report_append(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append a report of today's key metrics; return it with the total report count."""
    store = create_working_store(spark, data_dir, ASSETS, REPORTS)
    written_df = analysis.run_step(store, analysis.append_daily_report, as_of)
    return written_df.withColumn(
        "reports_after", store.read(REPORTS).agg(count("*")).scalar()
    )


def market_trends_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Populate the trends table with each asset's seven-day direction and price trend."""
    store = create_working_store(spark, data_dir, RANKING_HISTORY)
    return analysis.run_step(store, analysis.refresh_market_trends, as_of)


def sql_surface(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register the four views and three table functions, and query their row counts in SQL."""
    store = create_working_store(spark, data_dir, *sql_objects.SOURCE_TABLES)
    return sql_objects.count_rows(spark, *sql_objects.publish_all(store, as_of))


def live_views(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = SESSION_AS_OF_TIMES,
) -> DataFrame:
    """Register the views once, then query them with the session set to each as-of time."""
    tables = (VOLATILITY_ANALYSIS, MARKET_SENTIMENT, RANKING_HISTORY)
    sql_objects.publish_views(create_working_store(spark, data_dir, *tables))
    return union_by_name(
        *(sql_objects.read_views_as_of(spark, as_of) for as_of in as_of_times)
    )


def store_lifecycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run ingestion, cleanup, retention and a replay; return a per-asset reconciliation."""
    store = create_working_store(spark, data_dir, ASSETS, PRICE_HISTORY)
    input_paths = [export_path(data_dir, table) for table in (FEED_RESPONSES, TICKS)]
    snapshots = lifecycle.run_round(store, *input_paths, as_of)
    lifecycle.ingest_sources(store, *input_paths)
    reconciliation_df = materialize(
        lifecycle.reconcile_assets(snapshots, store.snapshot())
    )
    store.reclaim()
    return reconciliation_df


def maintenance_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Delete expired analysis rows and reports, refresh statistics and return the deletion log."""
    store = create_working_store(spark, data_dir, ASSETS, *ANALYSIS_TABLES)
    return maintenance.run_maintenance(store, as_of)


def history_maintenance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply 30-day price history retention, refresh statistics and report the store's size."""
    store = create_working_store(spark, data_dir, ASSETS, PRICE_HISTORY)
    return maintenance.run_history_maintenance(store, as_of)


def tiered_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply retention only to the four analysis tables that expire; return the deletion log."""
    cutoffs = maintenance.get_analysis_cutoffs(as_of)
    return maintenance.delete_expired_rows(
        create_working_store(spark, data_dir, *cutoffs), cutoffs
    )


def report_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply retention only to the saved reports; return the deletion log."""
    cutoffs = maintenance.get_report_cutoff(as_of)
    return maintenance.delete_expired_rows(
        create_working_store(spark, data_dir, *cutoffs), cutoffs
    )


def history_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply retention only to the price history; return the deletion log."""
    cutoffs = maintenance.get_history_cutoff(as_of)
    return maintenance.delete_expired_rows(
        create_working_store(spark, data_dir, *cutoffs), cutoffs
    )
