"""Tests for date partition pruning and plan scalability in jobs and SQL objects."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from quotelake.operators import market, trends, volatility
from quotelake.plans import analysis, sql_objects
from quotelake.queries.inputs import AS_OF, read_table
from quotelake.queries.market import market_correlations
from quotelake.queries.quality import data_integrity
from quotelake.sources import schemas
from quotelake.sources.schemas import (
    ASSETS,
    RANKING_HISTORY,
    TICKS,
    VOLATILITY_ANALYSIS,
)
from tests.helpers import (
    assert_matches_sql,
    asset,
    populate_store,
    get_executed_plan,
    collect_sorted_rows,
    tick,
)

OLD_DATE = "2024-12-01"


@pytest.fixture
def dated(store, tmp_path):
    """Return a store with deliberately corrupted OLD_DATE partitions, so scanning them fails."""
    rows_by_table = {
        ASSETS: [asset("a", 1), asset("b", 20)],
        TICKS: [tick(1, "a", OLD_DATE), tick(2, "a", AS_OF)],
        VOLATILITY_ANALYSIS: [{"id": 70, "symbol": "A", "analysis_date": OLD_DATE}],
        RANKING_HISTORY: [{"id": 90, "symbol": "A", "snapshot_date": OLD_DATE}],
    }
    populate_store(store, dict.fromkeys(schemas.ANALYSIS_TABLES, []) | rows_by_table)
    for file in Path(tmp_path).rglob(f"_day={OLD_DATE}/*.parquet"):
        file.write_bytes(b"not Parquet")
    return store


def test_analysis_step_assigns_ids_without_scanning_other_partitions(dated):
    steps = [
        (analysis.refresh_volatility, (71, 72)),
        (analysis.append_ranking, (91, 92)),
    ]
    for step, ids in steps * 2:
        assert collect_sorted_rows(analysis.run_step(dated, step, AS_OF), "id") == [
            (n,) for n in ids
        ]


def test_run_log_counts_table_rows_without_reading_columns(dated):
    plan = get_executed_plan(analysis.run_analysis(dated, AS_OF))
    scans = re.findall(r"\((\d+) paths\).*ReadSchema: (\S+)", plan)
    assert {schema for path_count, schema in scans if int(path_count) > 1} == {
        "struct<>"
    }


def test_date_range_queries_prune_partitions(spark, dated):
    assert len(market_correlations(spark, dated.root).collect()) == 4
    assert len(data_integrity(spark, dated.root).collect()) == 5


def test_views_use_current_time_unless_as_of_is_set(spark, dated):
    def get_category_counts() -> list[tuple]:
        return collect_sorted_rows(
            spark.table("current_volatility"), "volatility_category", "row_count"
        )

    sql_objects.publish_views(dated)
    analysis.run_step(dated, analysis.refresh_volatility, AS_OF)
    assert get_category_counts() == []
    now = datetime.now(UTC).replace(tzinfo=None)
    populate_store(dated, {ASSETS: [asset("c", 5, now)]})
    analysis.run_step(dated, analysis.refresh_volatility, now)
    assert (
        get_category_counts() == [("medium", 1)]
        or datetime.now(UTC).date() != now.date()
    )
    spark.sql(f"SET VAR as_of = TIMESTAMP_NTZ '{AS_OF}'")
    assert get_category_counts() == [("high", 1), ("low", 1)]


def test_sql_objects_published_on_empty_store_scale_and_match_operators(
    spark, store, awkward, awkward_dir
):
    sql_objects.publish_all(store, AS_OF)
    populate_store(store, {table: awkward[table] for table in sql_objects.VIEW_TABLES})
    weekly_report_df = spark.sql("SELECT * FROM generate_weekly_trends_report()")
    assert re.search(
        r"row_number\(\) windowspecdefinition\(_bucket",
        get_executed_plan(weekly_report_df),
    )
    assert_matches_sql(weekly_report_df, "weekly_trends", awkward_dir)
    reports_df, volatility_df, sentiment_df, rankings_df = map(
        store.read, sql_objects.VIEW_TABLES
    )
    views = {
        "latest_reports": market.latest_reports(reports_df),
        "current_volatility": volatility.current_volatility(volatility_df, AS_OF),
        "current_market_sentiment": market.current_market_sentiment(
            sentiment_df, AS_OF
        ),
        "top_performers_7d": trends.get_top_performers(rankings_df, AS_OF),
    }
    for name, expected_df in views.items():
        assert spark.table(name).dtypes == expected_df.dtypes
        assert collect_sorted_rows(spark.table(name)) == collect_sorted_rows(
            expected_df
        )


def test_weekly_labels_scan_ranking_history_once(spark, sample_dir, oversized):
    labels_df = trends.compute_weekly_labels(
        read_table(spark, sample_dir, RANKING_HISTORY), AS_OF
    )
    assert get_executed_plan(labels_df).count("FileScan") == 1
