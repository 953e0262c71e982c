"""Entry points for scheduled jobs. Each job is safe to rerun with the same arguments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quotelake.functions.clock import since_midnight, up_to
from quotelake.operators.volatility import current_volatility
from quotelake.plans.analysis import run_analysis
from quotelake.plans.ingest import LoadCounts, load_landing_dir
from quotelake.plans.reporting import publish_all_reports, publish_load_reports
from quotelake.plans.sql_objects import publish_views
from quotelake.session import run_concurrently
from quotelake.sources.schemas import ASSETS, VOLATILITY_ANALYSIS
from quotelake.sources.store import Store


def default_output_dir(store: Store) -> str:
    """Return the default output directory for text reports."""
    return f"{store.root}/published"


def run_batch_ingest(
    store: Store, input_dir: str, as_of: datetime, output_dir: str | None = None
) -> LoadCounts:
    """Load landed responses and publish reports. Raise ``NoQuotesError`` if the input has no quotes."""
    counts = load_landing_dir(store, input_dir, expect_quotes=True)
    publish_load_reports(store, output_dir or default_output_dir(store), as_of)
    return counts


def run_report_suite(store: Store, output_dir: str, as_of: datetime) -> DataFrame:
    """Run the analysis, publish the views and all six reports, and return the report entries."""
    run_analysis(store, as_of)
    entries, _ = run_concurrently(
        store.spark,
        [
            lambda: publish_all_reports(store.read(ASSETS), output_dir, as_of),
            lambda: publish_views(store, as_of),
        ],
    )
    return entries


def run_load_and_analysis(store: Store, input_dir: str, as_of: datetime) -> DataFrame:
    """Load responses up to ``as_of``, run the analysis, and return that day's volatility."""
    load_landing_dir(store, input_dir, up_to(as_of))
    run_analysis(store, as_of)
    return current_volatility(
        store.read(VOLATILITY_ANALYSIS, since_midnight(as_of)), as_of
    )
