"""Run the data lifecycle: ingest, deduplicate, aggregate into daily candles, and apply retention.

Each stage commits independently and is idempotent, so an interrupted run can be restarted from
the beginning.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from quotelake.operators.prices import ASSET
from quotelake.operators.selection import union_by_name
from quotelake.plans import ingest, maintenance
from quotelake.plans.backfill import CANDLES_REBUILD, DAILY_CANDLES, rebuild
from quotelake.session import run_concurrently
from quotelake.sources.landing import read_files
from quotelake.sources.layout import Folder, read_folders
from quotelake.sources.schemas import ASSETS, PRICE, PRICE_HISTORY, TICKS
from quotelake.sources.store import Snapshot, Store


class LifecycleSnapshots(NamedTuple):
    """Store snapshots taken before a run, after ingestion, and after deduplication."""

    initial: Snapshot
    loaded: Snapshot
    cleaned: Snapshot


def ingest_sources(store: Store, feed_dir: str, ticks_dir: str) -> None:
    """Load the feed responses, then load ticks into the assets, price history and tick archive."""
    ingest.load_landing_dir(store, feed_dir)
    ticks = read_files(store.spark, ticks_dir, TICKS)
    loaders = (ingest.merge_ticks, ingest.append_ticks, ingest.archive_ticks)
    run_concurrently(store.spark, [partial(loader, store, ticks) for loader in loaders])


def run_round(
    store: Store,
    feed_dir: str,
    ticks_dir: str,
    as_of: datetime,
    retention_days: int = maintenance.HISTORY_RETENTION_DAYS,
) -> LifecycleSnapshots:
    """Run all stages. Candles are built before retention, so they remain after their prices expire."""
    initial = store.snapshot()
    ingest_sources(store, feed_dir, ticks_dir)
    loaded = store.snapshot()
    maintenance.deduplicate_history(store)
    cleaned = store.snapshot()
    _rebuild_candles(store, cleaned)
    maintenance.delete_expired_rows(
        store, maintenance.get_history_cutoff(as_of, retention_days)
    )
    _rebuild_candles(store, store.snapshot())
    return LifecycleSnapshots(initial, loaded, cleaned)


def _rebuild_candles(store: Store, snapshot: Snapshot) -> None:
    rebuild(
        store,
        CANDLES_REBUILD,
        snapshot.read(PRICE_HISTORY),
        *snapshot.date_span(PRICE_HISTORY),
    )


def _compute_history_deltas(
    snapshots: LifecycleSnapshots, final: Snapshot
) -> DataFrame:
    """Return each history row's contribution to its asset's counts, reading no folder twice.

    Folders are immutable, so a folder shared by two snapshots does not affect their delta. Rows
    retained by deduplication record how many of their duplicates were removed.
    """
    initial, loaded, cleaned, retained = (
        set(s.folders(PRICE_HISTORY)) for s in (*snapshots, final)
    )
    folder_groups = defaultdict(list)
    for folder in sorted((initial ^ loaded) | cleaned | retained):
        append_delta = (folder in loaded) - (folder in initial)
        folder_groups[append_delta, folder in cleaned, folder in retained].append(
            folder
        )

    def read_deltas(
        folders: list[Folder], append_delta=0, in_cleaned=False, in_final=False
    ) -> DataFrame:
        return read_folders(final.spark, PRICE_HISTORY, folders).select(
            ASSET,
            lit(append_delta).alias("rows_appended"),
            (col("copies_removed") if in_cleaned else lit(0)).alias("copies_removed"),
            lit(in_cleaned - in_final).alias("rows_expired"),
            lit(int(in_final)).alias("rows_kept"),
        )

    return union_by_name(
        read_deltas([]),
        *(read_deltas(group, *key) for key, group in folder_groups.items()),
    )


def reconcile_assets(snapshots: LifecycleSnapshots, final: Snapshot) -> DataFrame:
    """Return each asset's latest quote and origin, history row counts by stage, and candle counts."""
    candles = final.read(DAILY_CANDLES).select(ASSET, "price_records")
    deltas = _compute_history_deltas(snapshots, final)
    counts = (
        union_by_name(deltas, candles)
        .filter(col(ASSET).isNotNull())
        .groupBy(col(ASSET).alias("asset_id"))
        .agg(
            *(F.sum(name).alias(name) for name in deltas.columns[1:]),
            count("price_records").alias("bars"),
            F.sum("price_records").alias("bar_records"),
        )
    )
    origin = col("origin")
    origin_label = when(origin == "poll", "feed").otherwise(
        coalesce(origin, lit("stored"))
    )
    quotes = final.read(ASSETS).select(
        col("id").alias("asset_id"), PRICE, "created_at", origin_label.alias("origin")
    )
    return quotes.join(counts, "asset_id", "full").fillna(0, counts.columns[1:])
