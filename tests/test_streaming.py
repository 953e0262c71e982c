"""Test that streams match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from quotelake.plans.ingest import read_loaded_quotes
from quotelake.sources.schemas import ASSETS, FEED_RESPONSES, PRICE_HISTORY, TICKS
from quotelake.sources.store import ConcurrentModificationError, Store, Transaction
from quotelake.streaming import feed, history, ticks
from quotelake.streaming.runner import AVAILABLE_NOW, STATE_SETTINGS, StreamOptions
from tests.helpers import (
    SimulatedCrash,
    asset,
    populate_store,
    create_df,
    write_landing_file,
    price,
    quote,
    response,
    collect_sorted_rows,
    settings,
    tick,
)

STREAMS = {
    "stream_ingest": (feed.start_collector, FEED_RESPONSES, None),
    "stream_feed_health": (feed.start_feed_health, FEED_RESPONSES, feed.FEED_HEALTH),
    "stream_latest_quotes": (ticks.start_quote_board, TICKS, ticks.QUOTE_BOARD),
    "stream_hourly_candles": (ticks.start_hourly_candles, TICKS, ticks.HOURLY_CANDLES),
    "stream_daily_sentiment": (
        ticks.start_daily_sentiment,
        TICKS,
        ticks.DAILY_SENTIMENT,
    ),
    "stream_volatility_alerts": (
        ticks.start_volatility_alerts,
        TICKS,
        ticks.VOLATILITY_ALERTS,
    ),
    "stream_collection_sessions": (
        ticks.start_quoted_spells,
        TICKS,
        ticks.QUOTED_SPELLS,
    ),
    "stream_sliding_volatility": (
        history.start_sliding_volatility,
        PRICE_HISTORY,
        history.SLIDING_VOLATILITY,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def crash_after_publishing():
    """Simulate a crash after the table commit but before the stream's checkpoint is updated."""
    original_publish = Store._publish

    def publish_then_crash(*args):
        original_publish(*args)
        raise SimulatedCrash("after publishing")

    return mock.patch.object(Store, "_publish", publish_then_crash)


def test_late_tick_merges_sessions_in_running_stream(spark, store, tmp_path):
    def ts(offset_hours: int) -> datetime:
        return datetime(2025, 3, 30, 20) + timedelta(hours=offset_hours)

    def collect_sessions() -> list[tuple]:
        query.processAllAvailable()
        return collect_sorted_rows(
            store.read(ticks.QUOTED_SPELLS), "first_at", "last_at", "tick_count"
        )

    landing = write_landing_file(
        tmp_path / "in", TICKS, [tick(1, "a", ts(0)), tick(2, "a", ts(12))]
    )
    query = ticks.start_quoted_spells(
        store, landing, StreamOptions(timedelta(milliseconds=200))
    )
    try:
        assert collect_sessions() == [(ts(0), ts(0), 1), (ts(12), ts(12), 1)]
        write_landing_file(
            tmp_path / "in", TICKS, [tick(3, "a", ts(6)), tick(1, "a", ts(0))]
        )
        assert collect_sessions() == [(ts(0), ts(12), 3)]
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_rejects_checkpoint_older_than_output_tables(store, tmp_path):
    with store.transaction() as txn:
        txn.marks["last_batch.quoted_spells"] = 5
    landing = write_landing_file(tmp_path / "in", TICKS, [tick(1, "a", "2025-03-01")])
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        ticks.start_quoted_spells(store, landing, AVAILABLE_NOW).awaitTermination()


def test_watermark_drops_only_ticks_beyond_allowed_lateness(store, tmp_path):
    options = StreamOptions(interval=None, lateness=timedelta(days=3))
    on_time_ticks = [tick(1, "a", "2025-03-01 10:00"), tick(2, "a", "2025-03-20 10:30")]
    late_ticks = [tick(3, "a", "2025-03-01 10:10"), tick(4, "a", "2025-03-17 10:30")]
    for rows in (on_time_ticks, late_ticks):
        landing = write_landing_file(tmp_path / "in", TICKS, rows)
        ticks.start_hourly_candles(store, landing, options).awaitTermination()
    counts = collect_sorted_rows(
        store.read(ticks.HOURLY_CANDLES), "hour_start", "tick_count"
    )
    assert [(hour.day, count) for hour, count in counts] == [(1, 1), (17, 1), (20, 1)]


def test_collector_tolerates_empty_polls_and_health_check_failures(
    store, tmp_path, caplog
):
    write_landing_file(
        tmp_path / "in",
        FEED_RESPONSES,
        [response(1, []), response(2, None, status=None)],
    )
    small_gain_response = response(3, [quote(changePercent24Hr="1e-9")])
    landing = write_landing_file(tmp_path / "in", FEED_RESPONSES, [small_gain_response])
    single_file_options = StreamOptions(interval=None, files_per_batch=1)
    with caplog.at_level(logging.INFO, "quotelake"):
        with mock.patch.object(feed, "store_health", side_effect=OSError):
            feed.start_collector(store, landing, single_file_options).awaitTermination()
    assert collect_sorted_rows(
        read_loaded_quotes(store.snapshot()), "poll_id", "direction"
    ) == [(3, "UP")]
    assert caplog.text.count("health check failed") == 2
    assert "1 quotes loaded, 0 failed" in caplog.text


def test_collector_retries_load_on_write_conflict(store, tmp_path):
    landing = write_landing_file(
        tmp_path / "in", FEED_RESPONSES, [response(1, [quote()])]
    )
    with mock.patch.object(
        feed, "load_responses", side_effect=[ConcurrentModificationError, None]
    ) as mock_load:
        feed.start_collector(store, landing, AVAILABLE_NOW).awaitTermination()
    assert mock_load.call_count == 2


def test_repeated_health_checks_reflect_appends_and_overwrites(spark, store):
    health_check, counts = feed.HealthCheck(store), []
    for write in (Transaction.append, Transaction.append, Transaction.overwrite):
        with store.transaction() as txn:
            write(
                txn,
                PRICE_HISTORY,
                create_df(spark, PRICE_HISTORY, [price(1, "a", None, 1)]),
            )
        counts.append(health_check.measure()["history_count"])
    assert counts == [1, 2, 1]


@pytest.mark.parametrize(
    "name", ["stream_sliding_volatility", "stream_collection_sessions"]
)
def test_late_row_rewrites_only_affected_partitions(store, tmp_path, name):
    start_stream, source, target = STREAMS[name]
    populate_store(store, {ASSETS: [asset("a")]})

    def run_stream(first_id: int, timestamps: list[datetime]) -> set:
        events = enumerate(timestamps, first_id)
        rows = [
            (tick if source is TICKS else price)(row_id, "a", ts, 1)
            for row_id, ts in events
        ]
        start_stream(
            store, write_landing_file(tmp_path / "in", source, rows), AVAILABLE_NOW
        ).awaitTermination()
        return set(store.snapshot().folders(target))

    before = run_stream(
        0, [datetime(2025, 3, day, 12, m) for day in range(1, 9) for m in range(1, 7)]
    )
    after = run_stream(100, [datetime(2025, 3, 1, 13), datetime(2025, 3, 8, 13)])
    rewritten_days = {folder.day[-2:] for folder in before ^ after}
    assert {"01", "08"} <= rewritten_days <= {"01", "02", "08", "09"}
