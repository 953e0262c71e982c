"""Streaming jobs over landed feed responses: continuous ingestion and feed health metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, when
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import HOUR, time_bucket_start
from quotelake.operators.quality import store_health
from quotelake.plans.ingest import load_responses
from quotelake.sources.feed import POLL_STATUSES, parse_polls
from quotelake.sources.landing import stream_files
from quotelake.sources.layout import Folder, read_folders
from quotelake.sources.schemas import (
    ASSETS,
    FEED_RESPONSES,
    PRICE_HISTORY,
    TIME_TYPE,
    Table,
)
from quotelake.sources.store import ConcurrentModificationError, Store
from quotelake.streaming import runner
from quotelake.streaming.runner import CONTINUOUS, EXPIRY_COLUMN, StreamOptions

log = logging.getLogger(__name__)

_LOAD_ATTEMPTS = 3

FEED_HEALTH = Table(
    "feed_health",
    "Failed, malformed, empty and good polls of each hour",
    {
        "hour_start": TIME_TYPE,
        "polls": "bigint",
        **{f"{status}_polls": "bigint" for status in POLL_STATUSES},
        "quotes": "bigint",
        "last_ok_at": TIME_TYPE,
    },
    time="hour_start",
)


class HealthCheck:
    """Track a store's row counts and freshness incrementally.

    Committed folders are immutable, so only the history added since the last check is counted.
    """

    def __init__(self, store: Store):
        self._store = store
        self._counted: set[Folder] = set()
        self._history_rows = 0

    def measure(self) -> dict:
        """Return the asset count, history row count and last update time."""
        snapshot = self._store.snapshot()
        folders = set(snapshot.folders(PRICE_HISTORY))
        if not self._counted <= folders:
            self._counted, self._history_rows = set(), 0
        new_history = read_folders(
            snapshot.spark, PRICE_HISTORY, sorted(folders - self._counted)
        )
        metrics = store_health(snapshot.read(ASSETS), new_history).first().asDict()
        metrics["history_count"] += self._history_rows
        self._counted, self._history_rows = folders, metrics["history_count"]
        return metrics


def start_collector(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Ingest responses as they land, using the batch loader. Empty polls are only counted.

    The stream is stateless: the store tracks which polls are loaded, however late they arrive.
    """

    health_check = HealthCheck(store)

    def ingest_batch(responses: DataFrame, batch_id: int) -> None:
        try:
            log.info("store health: %s", health_check.measure())
        except Exception:
            log.exception("the store health check failed; loading goes on")
        _load_with_retry(store, responses)

    source_df = stream_files(
        store.spark, input_dir, FEED_RESPONSES, options.files_per_batch
    )
    return runner.start(store, "collector", source_df, ingest_batch, options)


def _load_with_retry(store: Store, responses: DataFrame) -> None:
    for attempts_left in reversed(range(_LOAD_ATTEMPTS)):
        try:
            load_responses(store, responses)
            return
        except ConcurrentModificationError as exc:
            if not attempts_left:
                raise
            log.warning("%s; loading the batch again", exc)


def start_feed_health(
    store: Store, input_dir: str, options: StreamOptions = CONTINUOUS
) -> StreamingQuery:
    """Maintain hourly poll counts by status, quote counts and the last successful poll time."""
    source_df = stream_files(
        store.spark, input_dir, FEED_RESPONSES, options.files_per_batch
    )
    status = col("status")
    polls = parse_polls(source_df).select(
        "poll_id",
        "observed_at",
        status,
        time_bucket_start("observed_at", HOUR).alias("hour_start"),
        when(status == "ok", size("quotes")).otherwise(0).alias("quotes"),
    )
    hourly_metrics = (
        runner.deduplicate_stream(polls, "poll_id", "hour_start", HOUR, options)
        .groupBy("hour_start", EXPIRY_COLUMN)
        .agg(
            count("*").alias("polls"),
            *(
                count_if(status == name).alias(f"{name}_polls")
                for name in POLL_STATUSES
            ),
            F.sum("quotes").alias("quotes"),
            F.max(when(status == "ok", col("observed_at"))).alias("last_ok_at"),
        )
    )
    return runner.start_upserts(
        store, FEED_HEALTH, ["hour_start"], hourly_metrics, options
    )
