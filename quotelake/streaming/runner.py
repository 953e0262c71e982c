"""Shared streaming utilities: options, state expiry, deduplication and query startup."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import day_of, epoch_micros
from quotelake.sources.schemas import Table
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store, Transaction

EXPIRY_COLUMN = "_expiry"

_STREAM_START_LOCK = Lock()

# Keep state on disk in RocksDB rather than on the executor heap, unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A single-batch run unloads its state stores on commit, since no later batch will reuse them.
SINGLE_BATCH_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

# On a mounted file system, the default checkpoint manager spawns several processes per file rename.
MOUNTED_STORE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, watermark and cleanup options for a streaming query.

    ``interval`` is the micro-batch trigger interval; ``None`` processes available data and stops.
    Without ``lateness``, late rows are never dropped and state is kept indefinitely. With it, state
    is evicted that long after its window ends, and rows that arrive later may be dropped.
    With ``reclaim_after``, the stream deletes its own folders once they have been unused that long.
    """

    interval: timedelta | None = timedelta(minutes=5)
    files_per_batch: int | None = None
    lateness: timedelta | None = None
    reclaim_after: timedelta | None = None


CONTINUOUS = StreamOptions()
AVAILABLE_NOW = StreamOptions(interval=None)


def with_expiry(
    df: DataFrame, start_col: str, duration: timedelta, options: StreamOptions
) -> DataFrame:
    """Add ``EXPIRY_COLUMN`` for rows whose window starts at ``start_col`` and lasts ``duration``.

    If ``options.lateness`` is set, a watermark evicts state keyed by ``EXPIRY_COLUMN`` once event
    time passes the window end plus the allowed lateness.
    """
    keyed_df = df.withColumn(
        EXPIRY_COLUMN, col(start_col).cast("timestamp_ntz")
    ).withColumn(EXPIRY_COLUMN, timestamp_micros(epoch_micros(EXPIRY_COLUMN)))
    if options.lateness is None:
        return keyed_df
    return keyed_df.withWatermark(
        EXPIRY_COLUMN, _format_interval(options.lateness + duration)
    )


def deduplicate_stream(
    df: DataFrame,
    key_col: str,
    start_col: str,
    duration: timedelta,
    options: StreamOptions,
) -> DataFrame:
    """Deduplicate on the numeric ``key_col``, keeping the first row, and add ``EXPIRY_COLUMN``.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so all duplicates of
    a hot key would reach one task. Each Arrow batch is deduplicated first to limit that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    pre_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    return with_expiry(pre_deduped_df, start_col, duration, options).dropDuplicates(
        [key_col, EXPIRY_COLUMN]
    )


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointed in the store alongside its tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(_rebind_to_session(store.spark, batch_df), batch_id)
        if options.reclaim_after is not None:
            store.reclaim(options.reclaim_after)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .foreachBatch(process_batch)
    )
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=_format_interval(options.interval))
    settings = dict(STATE_SETTINGS)
    if options.interval is None and options.files_per_batch is None:
        settings |= SINGLE_BATCH_SETTINGS
    if store.root.startswith("file:"):
        settings |= MOUNTED_STORE_SETTINGS
    with _apply_default_settings(store.spark, settings):
        return writer.start()


def start_upserts(
    store: Store,
    table: Table,
    key_cols: Sequence[str],
    df: DataFrame,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Replaying a batch is idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            txn.upsert(table, batch_df, key_cols)

    return start(store, table.name, df, upsert_batch, options)


def make_incremental_writer(
    store: Store,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    time_col: str,
    merge: Callable[[Transaction, DataFrame, set[date]], None],
) -> Callable[[DataFrame, int], None]:
    """Return a batch writer that merges each batch's aggregates into stored totals exactly once.

    ``merge`` also receives the distinct dates in the aggregates' ``time_col``. The batch ID is
    committed atomically with the totals, so a batch replayed after a restart is skipped.
    """
    last_batch_key = f"last_batch.{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = materialize(aggregate(batch_df))
        batch_dates = collect_distinct_dates(aggregated_df, time_col)
        with store.transaction() as txn:
            last_batch_id = txn.marks.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(f"the checkpoint of {name} is older than its tables")
            if batch_dates and batch_id > last_batch_id:
                merge(txn, aggregated_df, batch_dates)
                txn.marks[last_batch_key] = batch_id

    return write_batch


def collect_distinct_dates(df: DataFrame, time_col: str) -> set[date]:
    """Collect the distinct dates in ``time_col`` to the driver."""
    return {day for (day,) in df.select(day_of(time_col)).distinct().collect()}


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the job's session, since the stream's session has AQE disabled."""
    return (
        spark.range(0).select().limit(0).unionByName(batch_df, allowMissingColumns=True)
    )


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds()} seconds"


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set; a stream copies them when it starts."""
    with _STREAM_START_LOCK:
        unset = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in unset.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in unset:
                spark.conf.unset(key)
