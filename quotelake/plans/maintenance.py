"""Table maintenance: retention, compaction, deduplication and statistics.

Retention always keeps rows whose timestamp is null or equal to the cutoff.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from quotelake.functions.clock import DAY, MICROSECOND, before, start_of_day, timestamp
from quotelake.operators import quality
from quotelake.operators.selection import union_by_name
from quotelake.plans.ingest import APPENDED_TABLES
from quotelake.plans.setup import register
from quotelake.session import run_concurrently
from quotelake.sources.schemas import (
    ANALYSIS_TABLES,
    ASSETS,
    MARKET_SENTIMENT,
    PRICE_HISTORY,
    RANKING_HISTORY,
    REPORTS,
    TOP_MOVERS,
    VOLATILITY_ANALYSIS,
    Table,
)
from quotelake.sources.store import Snapshot, Store

log = logging.getLogger(__name__)

# Retention periods in days. Each analysis table uses a multiple of the base analysis period.
HISTORY_RETENTION_DAYS = 30
REPORT_RETENTION_DAYS = 30
ANALYSIS_RETENTION_DAYS = 90
RETENTION_MULTIPLIERS = {
    VOLATILITY_ANALYSIS: 1,
    TOP_MOVERS: 1,
    MARKET_SENTIMENT: 2,
    RANKING_HISTORY: 3,
}


def get_analysis_cutoffs(
    as_of: datetime, base_days: int = ANALYSIS_RETENTION_DAYS
) -> dict[Table, datetime]:
    """Return the retention cutoff for each analysis table."""
    _validate_retention_days(base_days)
    return {
        table: start_of_day(as_of) - n * base_days * DAY
        for table, n in RETENTION_MULTIPLIERS.items()
    }


def get_report_cutoff(as_of: datetime) -> dict[Table, datetime]:
    """Return the retention cutoff for saved reports, which applies to their write time."""
    return {REPORTS: start_of_day(as_of) - REPORT_RETENTION_DAYS * DAY}


def get_history_cutoff(
    as_of: datetime, days: int = HISTORY_RETENTION_DAYS
) -> dict[Table, datetime]:
    """Return the price history retention cutoff, measured from ``as_of`` rather than midnight."""
    _validate_retention_days(days)
    return {PRICE_HISTORY: as_of - days * DAY}


def delete_expired_rows(store: Store, cutoffs: dict[Table, datetime]) -> DataFrame:
    """Delete rows before each table's cutoff in one transaction; return a summary row per table."""
    with store.transaction() as changes:
        pre_delete_dfs = {table: changes.read(table) for table in cutoffs}
        deletions = [
            partial(changes.delete, table, before(cutoff))
            for table, cutoff in cutoffs.items()
        ]
        run_concurrently(store.spark, deletions)
        for table, cutoff in cutoffs.items():
            watermark = max(
                (cutoff - MICROSECOND).date() + DAY, first_intact_date(changes, table)
            )
            changes.marks[_retention_watermark_key(table)] = watermark.toordinal()

    def summarise_deletion(table: Table) -> DataFrame:
        log.info("%s no longer holds rows before %s", table.name, cutoffs[table])
        original = pre_delete_dfs[table].select(lit(False).alias("kept"))
        retained = changes.read(table).select(lit(True).alias("kept"), table.time)
        return union_by_name(original, retained).agg(
            lit(table.name).alias("table_name"),
            timestamp(cutoffs[table]).alias("cutoff"),
            count_if("kept").alias("rows_kept"),
            (count_if(~col("kept")) - count_if("kept")).alias("rows_deleted"),
            F.min(table.time).alias("oldest_kept"),
        )

    return union_by_name(*map(summarise_deletion, cutoffs))


def first_intact_date(snapshot: Snapshot, table: Table) -> date:
    """Return the table's retention watermark: the earliest date unaffected by retention."""
    return date.fromordinal(snapshot.marks.get(_retention_watermark_key(table), 1))


def _retention_watermark_key(table: Table) -> str:
    return f"first_intact_date.{table.name}"


def compact(store: Store, tables: Sequence[Table], as_of: datetime) -> None:
    """Compact the small folders left by frequent loads for each date before the ``as_of`` date."""
    with store.transaction() as changes:
        for table in tables:
            past_folders = [
                f
                for f in changes.folders(table)
                if f.lies_in(before(start_of_day(as_of)))
            ]
            folders_per_day = Counter(folder.day for folder in past_folders)
            if fragmented := [
                folder for folder in past_folders if folders_per_day[folder.day] > 1
            ]:
                changes.rewrite(table, fragmented)


def refresh_statistics(store: Store, tables: Sequence[Table]) -> None:
    """Recompute catalog statistics for the given tables."""
    register(store, tables)
    run_concurrently(
        store.spark, [partial(store.catalog.analyze, table) for table in tables]
    )


def run_maintenance(
    store: Store, as_of: datetime, base_days: int = ANALYSIS_RETENTION_DAYS
) -> DataFrame:
    """Apply retention to analysis tables and saved reports; assets and daily performance are exempt."""
    run_log = delete_expired_rows(
        store, get_analysis_cutoffs(as_of, base_days) | get_report_cutoff(as_of)
    )
    refresh_statistics(store, [ASSETS, *ANALYSIS_TABLES])
    return run_log


def run_history_maintenance(
    store: Store, as_of: datetime, days: int = HISTORY_RETENTION_DAYS
) -> DataFrame:
    """Apply retention to the price history, run compaction, and return one row of store statistics."""
    deleted = (
        delete_expired_rows(store, get_history_cutoff(as_of, days))
        .select("rows_deleted")
        .first()[0]
    )
    compact(store, APPENDED_TABLES, as_of)
    refresh_statistics(store, [ASSETS, PRICE_HISTORY])
    snapshot = store.snapshot()
    return quality.compute_store_stats(
        snapshot.read(ASSETS), snapshot.read(PRICE_HISTORY), as_of
    ).select(
        "executed_at",
        "total_cryptocurrencies",
        "total_price_records",
        "records_last_24h",
        lit(deleted).cast("bigint").alias("deleted_records"),
        "oldest_kept",
    )


def deduplicate_history(store: Store) -> DataFrame:
    """Deduplicate the stored price history and return it with the duplicates removed per row."""
    with store.transaction() as changes:
        deduped = quality.deduplicate_history(changes.read(PRICE_HISTORY))
        changes.overwrite(PRICE_HISTORY, deduped, dated=True)
    return changes.read(PRICE_HISTORY).select(*PRICE_HISTORY.columns, "copies_removed")


def _validate_retention_days(days: int) -> None:
    if days < 0:
        raise ValueError(f"days to keep must not be negative, got {days}")
