"""Tests that ingestion gives the same results regardless of batching, order, replays or crashes."""

from __future__ import annotations

import os
from pathlib import Path
from unittest import mock

import pytest

from quotelake.plans import ingest, reporting, scheduled
from quotelake.queries.inputs import AS_OF, create_working_store
from quotelake.sources.schemas import (
    ANALYSIS_TABLES,
    ASSETS,
    FEED_RESPONSES,
    PRICE_HISTORY,
    TICKS,
)
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    asset,
    populate_store,
    create_df,
    write_landing_file,
    collect_as_dict,
    quote,
    response,
    collect_sorted_rows,
    stop_at_write_of,
    tick,
)


def load(store, *rows) -> ingest.LoadCounts:
    return ingest.load_responses(
        store, create_df(store.spark, FEED_RESPONSES, list(rows))
    )


def test_overlapping_out_of_order_batches_match_single_load(
    spark, awkward, awkward_dir
):
    store = create_working_store(spark, awkward_dir, ASSETS, PRICE_HISTORY)
    polls = sorted(awkward[FEED_RESPONSES], key=lambda poll: -poll["poll_id"])
    for batch in (polls[:25], polls[40:], polls[20:45]):
        load(store, *batch)
    version = store.snapshot().version
    assert load(store, *polls) == (0, 0, 0)
    assert store.snapshot().version == version
    snapshot = store.snapshot()
    assert_matches_sql(
        ingest.count_history_rows_by_asset(snapshot), "batch_ingest", awkward_dir
    )
    assert_matches_sql(
        ingest.read_loaded_quotes(snapshot), "stream_ingest", awkward_dir
    )
    assert_matches_sql(store.read(ingest.POLLS), "ingest_summary", awkward_dir)
    history_df = store.read(PRICE_HISTORY)
    assert history_df.select("id").distinct().count() == history_df.count()


def test_upsert_overwrites_all_fields_unless_quote_is_late_or_invalid(store):
    populate_store(
        store,
        {
            ASSETS: [
                asset(asset_id, volume_usd_24hr=5)
                for asset_id in ("newer", "late", "bad")
            ]
        },
    )
    counts = load(
        store,
        response(1, [quote("newer"), quote("bad", priceUsd=None), quote("new")], AS_OF),
        response(2, [quote("late")], "2025-03-31 11:00"),
    )
    assert counts == ingest.LoadCounts(polls=2, loaded=3, failed=1)
    volumes = collect_as_dict(store.read(ASSETS), "id", "volume_usd_24hr")
    assert volumes == {"newer": None, "new": None, "late": 5, "bad": 5}
    assert collect_sorted_rows(
        store.read(ingest.REJECTED_QUOTES), "id", "bad_fields"
    ) == [("bad", "priceUsd")]
    expected_history = [(1, "newer"), (2, "new"), (3, "late")]
    assert (
        collect_sorted_rows(store.read(PRICE_HISTORY), "id", "cryptocurrency_id")
        == expected_history
    )
    expected_ticks = [
        (ingest.FEED_SEQS[history_id], asset_id)
        for history_id, asset_id in expected_history
    ]
    assert collect_sorted_rows(store.read(TICKS), "seq", "id") == expected_ticks


def test_retry_after_crash_keeps_assets_and_history_consistent(store):
    poll = response(1, [quote("a"), quote("b")])
    with pytest.raises(SimulatedCrash), stop_at_write_of(ASSETS):
        load(store, poll)
    assert store.read(PRICE_HISTORY).isEmpty()
    load(store, poll)
    counts = collect_as_dict(
        ingest.count_history_rows_by_asset(store.snapshot()), "id", "history_rows"
    )
    assert counts == {"a": 1, "b": 1}


def test_batch_ingest_requires_quotes_and_writes_reports_idempotently(store, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "in", FEED_RESPONSES, [response(1, []), response(2, "{}")]
    )
    with pytest.raises(ingest.NoQuotesError):
        scheduled.run_batch_ingest(store, landing_dir, AS_OF)
    write_landing_file(
        Path(landing_dir),
        FEED_RESPONSES,
        [response(3, [quote(marketCapUsd="9", volumeUsd24Hr="4")])],
    )
    for _ in range(2):
        scheduled.run_batch_ingest(store, landing_dir, AS_OF, str(tmp_path / "out"))
    assert collect_sorted_rows(
        store.read(reporting.MARKET_SUMMARY), "total_market_cap"
    ) == [(9,)]
    assert collect_sorted_rows(store.read(reporting.VOLUME_STATS), "total_volume") == [
        (4,)
    ]
    assert collect_sorted_rows(
        store.read(reporting.DAILY_LEADERS), "section", "id"
    ) == [("market_cap", "a")]
    assert "Asset (A)" in (tmp_path / "out/2025-03-31_180000/asset.txt").read_text()


def test_rerun_recovers_from_crash_between_load_and_analysis(store, tmp_path):
    polls = [
        response(1, [quote("a", changePercent24Hr="-12")]),
        response(2, [quote("too late")], "2025-03-31 18:00:01"),
    ]
    landing_dir = write_landing_file(tmp_path / "in", FEED_RESPONSES, polls)
    with pytest.raises(SimulatedCrash), stop_at_write_of(ANALYSIS_TABLES[0]):
        scheduled.run_load_and_analysis(store, landing_dir, AS_OF)
    assert collect_sorted_rows(
        scheduled.run_load_and_analysis(store, landing_dir, AS_OF)
    ) == [("high", 1, 12, 12)]
    assert {
        store.read(table).count() for table in (ASSETS, PRICE_HISTORY, *ANALYSIS_TABLES)
    } == {1}


def test_validate_responses_is_idempotent(spark, store):
    responses_df = create_df(
        spark,
        FEED_RESPONSES,
        [response(1, [quote("good"), quote("bad", rank="first")])],
    )
    for _ in range(2):
        ingest.validate_responses(store, responses_df)
    assert collect_sorted_rows(store.read(ingest.ACCEPTED_QUOTES), "id") == [("good",)]
    assert collect_sorted_rows(store.read(ingest.REJECTED_QUOTES), "id", "rank") == [
        ("bad", "first")
    ]


def test_highest_seq_breaks_timestamp_ties_across_merges(spark, store):
    for seq in (2, 1, 2):
        ingest.merge_ticks(
            store, create_df(spark, TICKS, [tick(seq, "a", AS_OF, price_usd=seq)])
        )
        assert collect_sorted_rows(store.read(ASSETS), "price_usd") == [(2,)]


@pytest.mark.parametrize("arrivals", [(1, 2, 3), (-(2**63), 1, 2**63 - 1)])
def test_append_ticks_deduplicates_replays_and_assigns_new_ids(spark, store, arrivals):
    load(store, response(1, [quote("a")]))
    ticks = [tick(seq, "a", "2025-03-31 12:00") for seq in arrivals]
    for batch in (ticks[:2] * 2, ticks, ticks):
        ingest.append_ticks(store, create_df(spark, TICKS, batch))
    load(store, response(2, [quote("a")]))
    history_df = store.read(PRICE_HISTORY).selectExpr(
        "id", "struct(origin, origin_id) AS source"
    )
    sources_in_id_order = list(collect_as_dict(history_df, "id", "source").values())
    assert sources_in_id_order == [
        ("poll", 1),
        *(("tick", seq) for seq in arrivals),
        ("poll", 2),
    ]


def test_tick_replay_does_not_commit_or_allocate_ids(spark, store):
    ticks_df = create_df(spark, TICKS, [tick(seq, "a", AS_OF) for seq in (1, 1000)])
    ingest.append_ticks(store, ticks_df)
    version = store.snapshot().version
    ingest.append_ticks(store, ticks_df)
    assert store.snapshot().version == version
    load(store, response(1, [quote("a")]))
    assert collect_sorted_rows(store.read(PRICE_HISTORY), "id") == [(1,), (2,), (3,)]


def test_last_write_wins_when_tick_and_poll_share_timestamp(spark, store):
    load(store, response(1000, [quote("a", priceUsd="1")], AS_OF))
    for seq in (5, 9000):
        ticks_df = create_df(spark, TICKS, [tick(seq, "a", AS_OF, price_usd=seq)])
        merged_df = ingest.merge_ticks(store, ticks_df)
        assert collect_sorted_rows(merged_df, "action", "price_usd") == [
            ("updated", seq)
        ]
    load(store, response(1001, [quote("a", priceUsd="3")], AS_OF))
    assert collect_sorted_rows(store.read(ASSETS), "price_usd") == [(3,)]
    is_current_by_poll = collect_as_dict(
        ingest.read_loaded_quotes(store.snapshot()), "poll_id", "is_current"
    )
    assert is_current_by_poll == {1000: False, 1001: True}


def test_incremental_load_processes_only_responses_from_new_files(
    store, tmp_path, oversized
):
    landing_dir = write_landing_file(
        tmp_path / "in", FEED_RESPONSES, [response(1, [quote("old")])]
    )
    os.utime(tmp_path / "in/0.parquet", (1e9, 1e9))
    ingest.load_landing_dir(store, landing_dir)
    write_landing_file(Path(landing_dir), FEED_RESPONSES, [response(2, [quote("new")])])
    with mock.patch.object(
        ingest, "load_responses", wraps=ingest.load_responses
    ) as load_spy:
        assert [ingest.load_landing_dir(store, landing_dir) for _ in range(2)] == [
            (1, 1, 0),
            (0, 0, 0),
        ]
    (call,) = load_spy.call_args_list
    assert collect_sorted_rows(call.args[1], "poll_id") == [(2,)]
