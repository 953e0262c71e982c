"""Tests for analysis runs, backfills and SQL views and functions against a store."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from quotelake.plans import analysis, backfill, sql_objects
from quotelake.queries import market as market_queries
from quotelake.queries.inputs import AS_OF, create_working_store
from quotelake.sources.schemas import (
    ANALYSIS_TABLES,
    ASSETS,
    DAILY_PERFORMANCE,
    MARKET_SENTIMENT,
    MARKET_TRENDS,
    RANKING_HISTORY,
    REPORTS,
    TICKS,
    TOP_MOVERS,
    VOLATILITY_ANALYSIS,
)
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    asset,
    populate_store,
    create_df,
    collect_as_dict,
    collect_sorted_rows,
    stop_at_write_of,
    tick,
)

BOUNDARY_CHANGES = [
    "10.004",
    "10",
    "5.004",
    "5",
    "3",
    "0.004",
    "0",
    None,
    "-5",
    "-10.005",
]


def content(store) -> dict:
    return {
        table.name: collect_sorted_rows(store.read(table)) for table in ANALYSIS_TABLES
    }


def test_analysis_classifies_changes_at_band_boundaries(store):
    populate_store(store, {ASSETS: list(map(asset, "abcdefghij", BOUNDARY_CHANGES))})
    analysis.run_analysis(store, AS_OF)
    categories = collect_as_dict(
        store.read(VOLATILITY_ANALYSIS), "asset_id", "volatility_category"
    )
    assert "".join(category[0] for category in categories.values()) == "hmmmllllmh"
    expected_sentiment = (
        10,
        6,
        2,
        2,
        60,
        "neutral",
        Decimal("5.3352"),
        Decimal("10.005"),
    )
    assert store.read(MARKET_SENTIMENT).first()[2:-1] == expected_sentiment
    expected_performance = (
        3,
        1,
        5,
        "A",
        Decimal("10.004"),
        "J",
        Decimal("-10.005"),
        Decimal("2.0008"),
    )
    assert store.read(DAILY_PERFORMANCE).first()[2:-2] == expected_performance
    movers = collect_sorted_rows(
        store.read(TOP_MOVERS), "movement_type", "rank_position", "asset_id"
    )
    assert "".join(row[2] for row in movers) == "abcde" + "ji"


def test_analysis_is_atomic_and_idempotent(spark, awkward_dir):
    store = create_working_store(spark, awkward_dir, ASSETS, *ANALYSIS_TABLES)
    initial_tables = store.snapshot().tables
    with pytest.raises(SimulatedCrash), stop_at_write_of(REPORTS):
        analysis.run_analysis(store, AS_OF)
    assert store.snapshot().tables == initial_tables
    analysis.run_analysis(store, AS_OF)
    first_result = content(store)
    analysis.run_analysis(store, AS_OF)
    assert content(store) == first_result
    assert all(
        len({row[0] for row in rows}) == len(rows) for rows in first_result.values()
    )


def test_same_day_rerun_overwrites_daily_rows_and_appends_rankings_and_reports(store):
    yesterday = AS_OF - timedelta(days=1)
    noon = AS_OF.replace(hour=12)
    for as_of, change in [(yesterday, 1), (noon, 7), (AS_OF, 0)]:
        populate_store(store, {ASSETS: [asset("a", change, at=as_of)]})
        analysis.run_analysis(store, as_of)
    assert collect_sorted_rows(store.read(TOP_MOVERS), "analysis_date") == [
        (yesterday,)
    ]
    for table in (VOLATILITY_ANALYSIS, MARKET_SENTIMENT):
        assert collect_sorted_rows(store.read(table), "analysis_date") == [
            (yesterday,),
            (AS_OF,),
        ]
    for table in (RANKING_HISTORY, REPORTS):
        assert collect_as_dict(store.read(table), "id", "created_at") == {
            1: yesterday,
            2: noon,
            3: AS_OF,
        }
    performance = collect_sorted_rows(
        store.read(DAILY_PERFORMANCE), "id", "created_at", "market_cap_change"
    )
    assert performance == [(1, yesterday, 1), (2, noon, 0)]


def test_performance_can_be_computed_for_another_date(store):
    populate_store(
        store, {ASSETS: [asset("then", -9, at="2025-03-01 23:59:59"), asset("now", 9)]}
    )
    step = partial(analysis.refresh_performance, day=date(2025, 3, 1))
    row = analysis.run_step(store, step, AS_OF).first()
    assert (row.report_date, row.biggest_gainer_symbol) == (date(2025, 3, 1), "THEN")


def test_market_trends_classify_direction_and_price_trend(store):
    series_by_symbol = {
        "UP": (2, [100, 104, 108]),
        "DOWN": (-2, [100, 96, 92]),
        "FLAT": (None, [100, 101, 105]),
        "WILD": (3, [100, 200, 100]),
        "NEW": (9, [1, 2]),
    }
    rows = [
        {"symbol": symbol, "change_percent_24hr": change, "price_usd": price}
        | {"snapshot_date": datetime(2025, 3, 27 + day_offset)}
        for symbol, (change, prices) in series_by_symbol.items()
        for day_offset, price in enumerate(prices)
    ]
    populate_store(
        store, {RANKING_HISTORY: [row | {"id": n} for n, row in enumerate(rows)]}
    )
    for _ in range(2):
        analysis.run_step(store, analysis.refresh_market_trends, AS_OF)
    assert collect_sorted_rows(
        store.read(MARKET_TRENDS), "id", "symbol", "trend_direction", "price_trend"
    ) == [
        (1, "DOWN", "bearish", "down"),
        (2, "FLAT", "neutral", "stable"),
        (3, "UP", "bullish", "up"),
        (4, "WILD", "volatile", "stable"),
    ]


@pytest.mark.parametrize(
    "target", backfill.REBUILDS, ids=lambda target: target.table.name
)
def test_rebuild_overwrites_only_requested_date(spark, store, awkward, target):
    day = date(2025, 3, 30)
    source_df = create_df(spark, target.source, awkward[target.source])
    date_filter = f"to_date({target.table.time}) = DATE '{day}'"
    full_df = backfill.rebuild(store, target, source_df)
    cleared_df = backfill.rebuild(store, target, source_df.limit(0), day, day)
    assert collect_sorted_rows(
        cleared_df.filter(f"NOT {date_filter}")
    ) == collect_sorted_rows(full_df.filter(f"NOT {date_filter}"))
    if target is backfill.SENTIMENT_REBUILD:
        assert (
            collect_sorted_rows(cleared_df.filter(date_filter), "total_analyzed")
            == [(0,)] * 4
        )
    else:
        assert cleared_df.filter(date_filter).isEmpty()
    assert collect_sorted_rows(
        backfill.rebuild(store, target, source_df, day, day)
    ) == collect_sorted_rows(full_df)


def test_performance_backfill_is_idempotent(spark, awkward, awkward_dir):
    store = create_working_store(spark, awkward_dir, DAILY_PERFORMANCE)
    ticks_df = create_df(spark, TICKS, awkward[TICKS])
    first_result = collect_sorted_rows(
        backfill.rebuild_performance(store, ticks_df, AS_OF)
    )
    assert (
        collect_sorted_rows(
            backfill.rebuild_performance(store, ticks_df, AS_OF + timedelta(days=1))
        )
        == first_result
    )


@pytest.mark.parametrize(
    "append", [backfill.append_volatility_records, backfill.append_mover_records]
)
def test_append_deduplicates_records(spark, store, append):
    ticks = [tick(seq, "a", datetime(2025, 3, seq)) for seq in (1, 2, 2, 3)]
    append(store, create_df(spark, TICKS, ticks[:3]))
    assert collect_sorted_rows(
        append(store, create_df(spark, TICKS, ticks[1:])), "seq"
    ) == [(1,), (2,), (3,)]


def test_sql_objects_match_reference_queries_and_reflect_store_updates(
    spark, awkward_dir
):
    store = create_working_store(spark, awkward_dir, *sql_objects.SOURCE_TABLES)
    for as_of in (AS_OF - timedelta(days=3), AS_OF):
        views, functions = sql_objects.publish_all(store, as_of)

    def select_all(source: str):
        return spark.sql(f"SELECT * FROM {source}")

    for view in views:
        assert_matches_sql(select_all(view), view, awkward_dir)
    assert_matches_sql(
        select_all("generate_weekly_trends_report()"), "weekly_trends", awkward_dir
    )
    assert_matches_sql(
        select_all("check_data_integrity()"), "data_integrity", awkward_dir
    )
    asset_correlations_df = market_queries.market_correlations(
        spark, awkward_dir
    ).filter("basis = 'assets'")
    assert collect_sorted_rows(
        select_all("analyze_market_correlations()")
    ) == collect_sorted_rows(asset_correlations_df.drop("basis"))

    populate_store(
        store, {ASSETS: [asset("only", 50)], RANKING_HISTORY: [], REPORTS: []}
    )
    analysis.run_analysis(store, AS_OF)
    assert collect_sorted_rows(select_all("current_volatility")) == [
        ("high", 1, 50, 50)
    ]
    assert {row.status for row in select_all("check_data_integrity()").collect()} == {
        "OK"
    }
    counts = collect_as_dict(
        sql_objects.count_rows(spark, views, functions), "object_name", "row_count"
    )
    assert (counts["latest_reports"], counts["generate_weekly_trends_report"]) == (1, 0)
