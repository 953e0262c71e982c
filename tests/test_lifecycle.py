"""Store lifecycle tests: ingestion, deduplication, replay, retention, daily candles and vacuum."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from quotelake.functions.clock import DAY
from quotelake.operators.ordered import MIN_SLICE_ROWS_SETTING
from quotelake.plans import ingest, lifecycle, maintenance, setup
from quotelake.plans.backfill import DAILY_CANDLES
from quotelake.queries.history import assets_as_of
from quotelake.queries.inputs import create_working_store
from quotelake.sources.schemas import ASSETS, FEED_RESPONSES, PRICE_HISTORY, TICKS
from tests.helpers import (
    SimulatedCrash,
    asset,
    read_files_recursively,
    populate_store,
    create_df,
    price,
    quote,
    response,
    collect_sorted_rows,
    settings,
    measure_shuffle_write,
    get_job_stages,
    stop_at_write_of,
    tick,
    write_data_dir,
)


def test_daily_runs_preserve_candles_and_do_not_reingest_deleted_rows(
    spark, store, tmp_path
):
    times = [datetime(2025, 3, day, hour) for day in (1, 2, 3) for hour in (9, 21)]
    tables = {
        ASSETS: [asset("a", at=None)],
        PRICE_HISTORY: [
            price(1, "a", times[0], 1, market_cap_usd=100),
            price(2, "a", None, 7),
        ],
        TICKS: [tick(seq, "a", ts, price_usd=seq) for seq, ts in enumerate(times, 1)]
        * 2,
        FEED_RESPONSES: [response(1, [quote("a", priceUsd="9")] * 2, times[-1])],
    }
    input_dir = Path(write_data_dir(tmp_path / "in", tables))
    original_files = read_files_recursively(input_dir)
    source_paths = [
        str(input_dir / f"{table.name}.parquet") for table in (FEED_RESPONSES, TICKS)
    ]
    setup.set_up(store, str(input_dir), [ASSETS, PRICE_HISTORY])

    as_of = datetime(2025, 3, 31, 18)
    with pytest.raises(SimulatedCrash), stop_at_write_of(DAILY_CANDLES):
        lifecycle.run_round(store, *source_paths, as_of)
    for days_later, prices in enumerate(
        [(2, 3, 4, 5, 6, 7, 9), (4, 5, 6, 7, 9), (6, 7, 9)]
    ):
        lifecycle.run_round(store, *source_paths, as_of + days_later * DAY)
        assert collect_sorted_rows(store.read(PRICE_HISTORY), "price_usd") == [
            (p,) for p in prices
        ]
        candles = collect_sorted_rows(
            store.read(DAILY_CANDLES), "open_price", "high_price", "price_records"
        )
        assert candles == [(1, 2, 2), (3, 4, 2), (5, 9, 3)]

    assert collect_sorted_rows(store.read(ASSETS), "price_usd", "origin") == [
        (6, "tick")
    ]
    assert (
        store.read(TICKS).count()
        == store.read(TICKS).select("seq").distinct().count()
        == 8
    )
    bytes_before = sum(map(len, read_files_recursively(tmp_path / "store").values()))
    assert store.reclaim()
    assert (
        sum(map(len, read_files_recursively(tmp_path / "store").values()))
        < bytes_before
    )
    assert collect_sorted_rows(assets_as_of(spark, store.root, as_of), "price_usd") == [
        (6,)
    ]
    assert store.read(PRICE_HISTORY).count() == 3
    assert read_files_recursively(input_dir) == original_files


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=minute)


def test_deduplicates_and_partitions_by_date_in_one_shuffle(spark, store):
    prices = [price(n, "a", timestamp_at_minute(n % 3000), 1) for n in range(3100)]
    populate_store(store, {PRICE_HISTORY: prices})
    shuffled_rows, _ = measure_shuffle_write(
        spark, lambda: maintenance.deduplicate_history(store)
    )
    assert 3000 <= shuffled_rows < 1.1 * len(prices)
    deduplicated_rows = collect_sorted_rows(
        store.read(PRICE_HISTORY), "id", "copies_removed"
    )
    assert deduplicated_rows == [(n, int(n < 100)) for n in range(3000)]
    assert len(store.read(PRICE_HISTORY).inputFiles()) == 3


@pytest.mark.parametrize(
    "load, table, shuffles",
    [(ingest.archive_ticks, TICKS, 1), (ingest.append_ticks, PRICE_HISTORY, 3)],
)
def test_tick_ingestion_limits_shuffles_and_replay_shuffles_only_keys(
    spark, store, load, table, shuffles
):
    rng, count = random.Random(0), 3000
    ticks = [
        tick(n, rng.randbytes(100).hex(), timestamp_at_minute(n)) for n in range(count)
    ]
    input_df = create_df(spark, TICKS, ticks + ticks[:10])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows, _ = measure_shuffle_write(spark, lambda: load(store, input_df))
        _, replay_bytes = measure_shuffle_write(spark, lambda: load(store, input_df))
    assert count <= shuffled_rows < (shuffles + 0.1) * count
    assert replay_bytes < 80 * count
    new_ticks = [
        tick(count, "a", timestamp_at_minute(0)),
        tick(count + 1, "a", timestamp_at_minute(9000)),
    ]
    load(store, create_df(spark, TICKS, ticks + new_ticks))
    assert store.read(table).count() == count + len(new_ticks)


def count_input_records(spark, job) -> int:
    return sum(stage.inputRecords() for stage in get_job_stages(spark, job))


@pytest.mark.parametrize("crowd", [0, 1000])
def test_deduplication_samples_once_for_range_bounds_and_skew(
    spark, store, monkeypatch, crowd
):
    monkeypatch.setattr("quotelake.operators.ordered._RANGE_ROWS", 1500)
    unique_rows = [
        price(n, f"a{n % 7}", timestamp_at_minute(n), 1) for n in range(3000)
    ]
    duplicates = [
        price(3000 + n, "a0", timestamp_at_minute(0), 1) for n in range(2 + crowd)
    ]
    null_keys = [(None, timestamp_at_minute(5)), ("a", None)] * 2
    null_key_rows = [price(-n, *key, 1) for n, key in enumerate(null_keys, 1)]
    prices = unique_rows + duplicates + null_key_rows + null_key_rows[:1]
    populate_store(store, {PRICE_HISTORY: prices})
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "200"}):
        stages = get_job_stages(spark, lambda: maintenance.deduplicate_history(store))
    assert sum(stage.inputRecords() for stage in stages) <= 3 * len(prices)
    shuffle_sizes = [
        size
        for stage in stages
        if (size := stage.shuffleWriteRecords()) >= len(unique_rows)
    ]
    assert len(shuffle_sizes) == (2 if crowd else 1) and max(shuffle_sizes) < 3010
    removed_counts = {0: len(duplicates), -1: 1}
    deduplicated_rows = collect_sorted_rows(
        store.read(PRICE_HISTORY), "id", "copies_removed"
    )
    assert deduplicated_rows == [(n, removed_counts.get(n, 0)) for n in range(-4, 3000)]


def test_range_partitioned_ticks_get_sequential_ids(spark, store):
    ticks = [tick(3 * n, "a", timestamp_at_minute(n * 7 % 3000)) for n in range(3000)]
    unordered_ticks = random.Random(0).sample(ticks + ticks[:50], k=3050)
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "200"}):
        ingest.append_ticks(store, create_df(spark, TICKS, unordered_ticks))
    id_pairs = collect_sorted_rows(store.read(PRICE_HISTORY), "id", "origin_id")
    assert id_pairs == [(n + 1, 3 * n) for n in range(3000)]


def test_date_span_scans_only_undated_partitions(spark, tmp_path):
    prices = [price(n, "a", timestamp_at_minute(100 * n), 1) for n in range(40)] + [
        price(40, "a", None, 1)
    ]
    store = create_working_store(
        spark, write_data_dir(tmp_path, {PRICE_HISTORY: prices}), PRICE_HISTORY
    )
    unpartitioned = store.snapshot()
    maintenance.deduplicate_history(store)
    partitioned = store.snapshot()
    span = (date(2025, 3, 1), date(2025, 3, 3))
    assert (
        unpartitioned.date_span(PRICE_HISTORY)
        == partitioned.date_span(PRICE_HISTORY)
        == span
    )
    assert count_input_records(spark, lambda: partitioned.date_span(PRICE_HISTORY)) == 1
    assert partitioned.date_span(TICKS) == (None, None)


def test_reconciliation_matches_snapshot_counts_and_scans_partitions_once(
    spark, tmp_path
):
    prices = [
        price(n, "ab"[n % 2], timestamp_at_minute(10 * n), 1) for n in range(1000)
    ]
    edge_cases = [
        price(1000, None, timestamp_at_minute(0), 1),
        price(1001, "undated", None, 1),
        price(1002, "expired", timestamp_at_minute(-2000), 1),
    ]
    ticks = [
        tick(1, "a", timestamp_at_minute(3)),
        tick(2, "new", timestamp_at_minute(3000)),
    ] * 2
    input_dir = write_data_dir(
        tmp_path, {PRICE_HISTORY: prices + prices[:5] + edge_cases * 2, TICKS: ticks}
    )
    store = create_working_store(spark, input_dir, ASSETS, PRICE_HISTORY)
    source_paths = [
        f"{input_dir}/{table.name}.parquet" for table in (FEED_RESPONSES, TICKS)
    ]
    for as_of in (datetime(2025, 3, 31, 18), datetime(2025, 4, 1, 18)):
        snapshots, final_snapshot = (
            lifecycle.run_round(store, *source_paths, as_of),
            store.snapshot(),
        )
        reconciliation_df = lifecycle.reconcile_assets(snapshots, final_snapshot)
        assert count_input_records(spark, reconciliation_df.collect) < 1.2 * len(prices)
        initial, loaded, deduped, final = (
            Counter(
                row.cryptocurrency_id for row in snapshot.read(PRICE_HISTORY).collect()
            )
            for snapshot in (*snapshots, final_snapshot)
        )
        count_columns = ("rows_appended", "copies_removed", "rows_expired", "rows_kept")
        assert collect_sorted_rows(reconciliation_df, "asset_id", *count_columns) == [
            (
                a,
                loaded[a] - initial[a],
                loaded[a] - deduped[a],
                deduped[a] - final[a],
                final[a],
            )
            for a in ("a", "b", "expired", "new", "undated")
        ]
