"""Tests that physical query plans scale to large datasets."""

from __future__ import annotations

import re

import pytest

from quotelake.queries.directory import discover_queries
from tests.helpers import get_executed_plan

QUERIES = discover_queries()

# Maximum number of shuffles allowed in the plan of each read-only query.
EXPECTED_SHUFFLE_COUNTS = {
    "approx_active_assets": 2,
    "assets_as_of": 1,
    "change_reconciliation": 2,
    "daily_leaders": 0,
    "daily_price_grid": 2,
    "feed_lookup": 1,
    "history_orphans": 0,
    "ingest_summary": 1,
    "market_index": 4,
    "max_drawdown": 1,
    "normalize_ticks": 1,
    "price_outliers": 1,
    "price_volatility_top": 1,
    "rank_changes": 2,
    "return_correlations": 5,
    "rolling_price_volatility": 1,
    "smoothed_volatility": 2,
    "store_health": 3,
    "store_reconciliation": 2,
    "symbol_history": 0,
    "top_by_rank": 0,
}


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_avoids_cross_joins_and_python_udfs(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan_text)


def test_top_n_query_prunes_columns_and_avoids_global_sort(plan):
    plan_text = plan("top_volume")
    assert "TakeOrderedAndProject" in plan_text
    assert "PushedFilters: [IsNotNull(volume_usd_24hr)]" in plan_text
    assert "explorer" not in plan_text and "supply" not in plan_text


def test_latest_rows_are_selected_before_shuffle(plan):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan("assets_as_of"))


@pytest.mark.parametrize("name", ["normalize_ticks", "feed_lookup"])
def test_filters_do_not_reparse_json_or_numbers(plan, name):
    filters = [line for line in plan(name).splitlines() if " Filter " in line]
    assert not re.search("from_json|RLIKE", "".join(filters))
