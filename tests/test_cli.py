"""End-to-end CLI tests covering a store's daily workflow."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from quotelake import cli
from quotelake.plans.backfill import DAILY_CANDLES
from quotelake.queries.directory import discover_queries
from quotelake.sources.schemas import (
    ASSETS,
    DAILY_PERFORMANCE,
    FEED_RESPONSES,
    PRICE_HISTORY,
    TICKS,
)
from tests.helpers import (
    asset,
    populate_store,
    write_landing_file,
    quote,
    response,
    collect_sorted_rows,
    tick,
)

AS_OF_ARGS = ["--as-of", "2025-03-31T20:00+02:00"]


@pytest.fixture
def run(store, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert cli.main([*map(str, args), "--store", store.root, *AS_OF_ARGS]) == status
        return capsys.readouterr().out

    yield run_command
    store.spark.catalog.setCurrentDatabase("default")


def test_load_report_query_and_maintenance_commands(spark, store, run, tmp_path):
    duplicate_quotes = [
        quote("a", marketCapUsd="5", changePercent24Hr="12", symbol="AAA")
    ] * 2
    landing_dir = write_landing_file(
        tmp_path / "feed", FEED_RESPONSES, [response(1, duplicate_quotes)]
    )
    assert "market_trends" in run("setup")
    run("load", "--input", landing_dir)
    write_landing_file(tmp_path / "feed", FEED_RESPONSES, [response(2, [quote("b")])])
    run("stream", "collector", "--input", landing_dir, "--catch-up")
    run(
        "load-ticks",
        "--input",
        write_landing_file(tmp_path / "ticks", TICKS, [tick(1, "old", "2025-01-01")]),
    )
    run("deduplicate")
    assert (store.read(ASSETS).count(), store.read(PRICE_HISTORY).count()) == (3, 3)

    assert "WARNING" in run("check")
    run("report", "--output", tmp_path / "out")
    assert "WARNING" not in run("check")
    assert len(list(tmp_path.glob("out/2025-03-31_180000/*.txt"))) == 6
    join_sql = "SELECT symbol FROM volatility_analysis NATURAL JOIN current_volatility"
    assert "AAA" in run("sql", join_sql)
    run("sql", "SELECT * FROM range(500)", "--output", tmp_path / "answer")
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 500

    output_path = str(tmp_path / "result")
    query_args = [
        "query",
        "symbol_history",
        "--symbol",
        "AAA",
        "--data",
        store.root,
        "--output",
        output_path,
    ]
    assert cli.main([*query_args, *AS_OF_ARGS]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "cryptocurrency_id"
    ) == [("a",)]

    run("backfill", "daily_candles")
    run("backfill", "daily_performance", "--first", "2025-03-30")
    run("prune-history")
    for table, expected_count in (
        (PRICE_HISTORY, 2),
        (DAILY_CANDLES, 3),
        (DAILY_PERFORMANCE, 2),
    ):
        assert store.read(table).count() == expected_count
    assert "_day=2025-01-01" in run("superseded")


def test_failures_return_nonzero_exit_code(store, run, tmp_path):
    run(
        "load",
        "--input",
        write_landing_file(tmp_path / "feed", FEED_RESPONSES, [response(1, [])]),
        status=1,
    )
    populate_store(store, {ASSETS: [asset("unpriced", price_usd=None)]})
    assert "ERROR   null_prices" in run("check", status=1)


def test_every_query_parameter_has_cli_option():
    args = cli.build_parser().parse_args(["query", "top_volume", "--data", "anywhere"])
    for query in discover_queries().values():
        assert set(list(inspect.signature(query).parameters)[2:]) <= vars(args).keys()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in query_docs
