"""Queries that write the six text reports and compute the metrics for their sections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import reports
from quotelake.plans import reporting, scheduled
from quotelake.queries.inputs import AS_OF, read_table, create_working_store
from quotelake.sources.schemas import ANALYSIS_TABLES, ASSETS
from quotelake.sources.scratch import new_scratch_path


def _publish(
    spark: SparkSession,
    data_dir: str,
    report: reports.Report,
    as_of: datetime,
    **options: int,
) -> DataFrame:
    inputs = reports.ReportInputs(read_table(spark, data_dir, ASSETS), as_of, **options)
    return reporting.publish_report(report, inputs, new_scratch_path(spark, "reports"))


def report_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the analysis, write all six reports and return the entries of each."""
    store = create_working_store(spark, data_dir, ASSETS, *ANALYSIS_TABLES)
    return scheduled.run_report_suite(store, scheduled.default_output_dir(store), as_of)


def asset_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, top_n: int = 10
) -> DataFrame:
    """Write the detailed report on the top N assets and the market totals."""
    return _publish(spark, data_dir, reports.ASSET, as_of, listed=top_n)


def summary_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the summary report: market totals and the top five assets."""
    return _publish(spark, data_dir, reports.SUMMARY, as_of)


def performance_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the report that buckets the top 20 assets into gainers, losers and stable."""
    return _publish(spark, data_dir, reports.PERFORMANCE, as_of)


def analysis_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the report on the first 10 symbols' seven-day trends and the market totals."""
    return _publish(spark, data_dir, reports.ANALYSIS, as_of)


def volatility_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the report that buckets the top 20 assets by absolute price change."""
    return _publish(spark, data_dir, reports.VOLATILITY, as_of)


def movers_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the report on the biggest movers and sentiment among the top 50 assets."""
    return _publish(spark, data_dir, reports.MOVERS, as_of)


def performance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each of the top 20 assets as a gainer, a loser or stable."""
    return reports.bucket_by_performance(read_table(spark, data_dir, ASSETS))


def volatility_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each of the top 20 assets to a volatility bucket."""
    return reports.bucket_by_volatility(read_table(spark, data_dir, ASSETS))


def volatility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and max of the top 20 assets' absolute price changes."""
    return reports.summarise_volatility(read_table(spark, data_dir, ASSETS))


def large_cap_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five biggest gainers and losers among the top 50 assets."""
    return reports.get_large_cap_movers(read_table(spark, data_dir, ASSETS))


def movers_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of gainers and non-gainers among the top 50 assets."""
    return reports.compute_movers_sentiment(read_table(spark, data_dir, ASSETS))
