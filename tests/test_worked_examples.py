"""Test queries against hand-calculated results and plain Python reference implementations."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise

import pytest

from quotelake.queries.directory import discover_queries
from quotelake.queries.plain_sql import statement
from quotelake.sources.schemas import (
    ASSETS,
    CHANGE,
    FEED_LOOKUPS,
    FEED_RESPONSES,
    PRICE_HISTORY,
    RANKING_HISTORY,
    TICKS,
)
from tests.helpers import (
    assert_same_rows,
    asset,
    connect,
    lookup,
    price,
    quote,
    response,
    collect_sorted_rows,
    tick,
    write_data_dir,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, tables: dict, *columns: str, **options) -> list[tuple]:
        result_df = discover_queries()[name](
            spark, write_data_dir(tmp_path, tables), **options
        )
        return collect_sorted_rows(result_df, *columns)

    return run_query


def make_ranking_snapshots(*rows: tuple) -> dict:
    """Build ranking history from ``(symbol, name, day of March, rank, price, change)`` tuples."""
    fields = ("symbol", "name", "snapshot_date", "rank_position", "price_usd", CHANGE)
    dated_rows = ((*row[:2], datetime(2025, 3, row[2]), *row[3:]) for row in rows)
    return {
        RANKING_HISTORY: [
            dict(zip(fields, row), id=i) for i, row in enumerate(dated_rows)
        ]
    }


WEEK = make_ranking_snapshots(
    ("A", "old name", 24, 9, 80, 0),
    *(("A", "a", 25 + i, rank, 100, 1 + i) for i, rank in enumerate((5, 2, 4))),
    *(
        ("B", "b", 25 + i, 1, price_usd, None)
        for i, price_usd in enumerate((300, 200, 100))
    ),
    ("B", "b", 23, 3, 1, 50),
)


def test_weekly_trends_group_by_symbol_across_name_changes(run):
    assert run("weekly_trends", WEEK) == [
        (1, "B", "b", 200, "bearish", "high_volatility", "low_volume", 3),
        (2, "A", "a", 100, "bullish", "low_volatility", "low_volume", 3),
    ]


def test_top_performers_sort_null_mean_first(run):
    assert run("top_performers_7d", WEEK) == [
        (1, "B", "b", None, 3),
        (2, "A", "a", 2.0, 3),
    ]


def test_rank_changes_are_computed_per_symbol_and_name(run):
    assert run("rank_changes", WEEK, "id", "places_gained") == list(
        enumerate([None, None, 3, -2, 2, 0, 0, None])
    )


def test_market_index_and_concentration_are_weighted_by_market_cap(run):
    quotes = {"a": [(10, 900), (11, 500), (11, 1)], "b": [(10, 100), (5, 500), (10, 3)]}
    ticks = [
        tick(
            ord(name) * 10 + day,
            name,
            f"2025-03-0{day}",
            price_usd=price_usd,
            market_cap_usd=cap,
        )
        for name, series in quotes.items()
        for day, (price_usd, cap) in enumerate(series, 1)
    ]
    expected_index = [
        (date(2025, 3, 2), 2, 4.0, 104.0),
        (date(2025, 3, 3), 2, 50.0, 156.0),
    ]
    assert_same_rows(run("market_index", {TICKS: ticks}), expected_index)
    columns = ("leader_id", "leader_share", "assets_for_90")
    shares = run("market_concentration", {TICKS: ticks}, *columns)
    assert shares == [("a", 50, 2), ("a", 90, 1), ("b", 75, 2)]


def test_market_beta_scales_with_log_returns(run):
    rows = [
        price(10 * day + power, name, datetime(2025, 3, day), (1 + day % 2) ** power)
        for day in range(1, 12)
        for name, power in (("calm", 1), ("wild", 3))
    ]
    expected = [("calm", 10, 0.5, 0.0, 1.0), ("wild", 10, 1.5, 0.0, 1.0)]
    assert_same_rows(run("market_beta", {PRICE_HISTORY: rows}), expected)


def test_store_reconciliation_classifies_each_mismatch_type(run):
    noon = "2025-03-31 12:00"
    market_cap = {"market_cap_usd": 100}
    history = [
        price(1, "consistent", noon, 1, **market_cap),
        price(2, "missing_asset", noon, 1, **market_cap),
        price(3, "time_differs", "2025-03-31 11:00", 1, **market_cap),
        price(4, "values_differ", noon, 1),
    ]
    asset_ids = ("consistent", "missing_history", "time_differs", "values_differ")
    tables = {
        ASSETS: [asset(asset_id) for asset_id in asset_ids],
        PRICE_HISTORY: history,
    }
    actual = run("store_reconciliation", tables, "asset_id", "status")
    assert len(actual) == 5 and all(asset_id == status for asset_id, status in actual)


def test_reverting_to_previous_symbol_creates_new_version(run):
    ticks = [
        tick(day, "a", datetime(2025, 3, day), symbol=s)
        for day, s in enumerate("XXYX", 1)
    ]
    columns = ("version", "symbol", "tick_count", "valid_to")
    assert run("asset_identity_history", {TICKS: ticks * 2}, *columns) == [
        (1, "X", 2, datetime(2025, 3, 3)),
        (2, "Y", 1, datetime(2025, 3, 4)),
        (3, "X", 1, None),
    ]


def test_rejection_reasons_count_quote_once_per_invalid_field(run):
    quotes = [
        quote("a"),
        quote("a"),
        quote("b", rank="x"),
        quote("c", rank="y", priceUsd=None),
    ]
    day = date(2025, 3, 31)
    actual = run("rejection_reasons", {FEED_RESPONSES: [response(1, quotes)]})
    assert actual == [(day, "priceUsd", 1, 1, 25.0), (day, "rank", 2, 2, 50.0)]


def test_stale_assets_flag_reassigned_ranks(run):
    assets = [
        asset("current", rank=1),
        asset("replaced", at="2025-03-30 18:00", rank=1),
        asset("gone", at="2025-03-01", rank=2),
    ]
    actual = run(
        "stale_assets", {ASSETS: assets}, "id", "days_stale", "rank_reassigned"
    )
    assert actual == [("gone", 30, False), ("replaced", 1, True)]
    assert run("top_by_rank", {ASSETS: assets}, "name", listed=2) == [
        ("current",),
        ("replaced",),
    ]


def test_lookups_are_summarized_and_merged_into_asset_directory(run):
    tables = {
        ASSETS: [
            asset("a", rank=5),
            asset("b", at="2025-03-31 13:00", rank=2),
            asset("c"),
        ],
        FEED_LOOKUPS: [
            lookup(1, "a", quote("a", priceUsd="2", rank="1", marketCapUsd="7")),
            lookup(2, "a", quote("a", priceUsd="no number")),
            lookup(3, "a", quote("d", priceUsd="4")),
            lookup(4, "a", "<html>"),
            lookup(5, "a", None, status=404),
            lookup(6, "b", quote("b", priceUsd="3")),
            lookup(7, "b", quote("c", priceUsd="5"), status=500),
        ],
    }
    assert run("lookup_summary", tables)[0][:7] == ("a", 5, 1, 0, 1, 1, 2)
    assert run("feed_lookup", tables, "lookup_id", ids="b") == [(6,)]
    columns = ("id", "list_position", "price_usd", "source")
    expected = [("a", 1, 2, "lookup"), ("b", 2, 1, "store"), ("c", 3, 1, "store")]
    expected.append(("d", None, 4, "lookup"))
    assert run("asset_directory", tables, *columns) == expected
    assert (
        run("asset_directory", tables, *columns, ids=["c", "unknown"]) == expected[2:3]
    )
    assert run("asset_directory", tables, *columns, listed=2) == expected[:2]


def expected_indicators(closes: list[float]) -> list[tuple]:
    def ema(values: list[float], alpha: float) -> list[float]:
        return list(
            accumulate(values, lambda mean, value: mean + (value - mean) * alpha)
        )

    def wilder_average(sign: int) -> list[float]:
        moves = [
            max(sign * (current - previous), 0)
            for previous, current in pairwise(closes)
        ]
        return [0] * 14 + ema([sum(moves[:14]) / 14, *moves[14:]], 1 / 14)

    def bollinger_bands(i: int) -> tuple:
        if i < 19:
            return None, None, None
        window = closes[i - 19 : i + 1]
        mean = statistics.mean(window)
        stddev = statistics.pstdev(window)
        return mean, mean + 2 * stddev, mean - 2 * stddev

    series = zip(
        ema(closes, 2 / 13), ema(closes, 2 / 27), wilder_average(1), wilder_average(-1)
    )
    return [
        (
            *bollinger_bands(i),
            fast,
            slow,
            100 * gain / (gain + loss) if gain + loss else None,
        )
        for i, (fast, slow, gain, loss) in enumerate(series)
    ]


def test_technical_indicators_match_reference_implementation(run, tmp_path):
    days = [datetime(2010, 1, 1) + timedelta(days=i + i // 10) for i in range(3000)]
    rows = [price(i, "long", day, 100 + i * 37 % 23) for i, day in enumerate(days)]
    rows += [price(-1 - i, "flat", day, 5) for i, day in enumerate(days[:25])]
    actual = run("technical_indicators", {PRICE_HISTORY: rows})
    closes_by_asset = defaultdict(list)
    for row in sorted(connect(str(tmp_path)).sql(statement("daily_closes")).fetchall()):
        closes_by_asset[row[0]].append(row)
    expected = [
        (*row, *indicators)
        for series in closes_by_asset.values()
        for row, indicators in zip(
            series, expected_indicators([float(row[2]) for row in series])
        )
    ]
    assert_same_rows(actual, expected)
