"""The analysis job that runs every six hours. Each of its six steps can also run independently.

Steps are idempotent for a given ``as_of``: each overwrites the output of earlier runs for the same
timestamp or day, and assigns ids starting after the highest id among the retained rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from quotelake.functions.clock import TimeRange, instant, timestamp, whole_day
from quotelake.operators import market, rankings, trends, volatility
from quotelake.operators.assets import filter_updated_today
from quotelake.operators.ordered import with_row_number
from quotelake.operators.selection import union_by_name
from quotelake.session import run_concurrently
from quotelake.sources.layout import read_folders
from quotelake.sources.schemas import (
    ANALYSIS_TABLES,
    ASSETS,
    DAILY_PERFORMANCE,
    MARKET_SENTIMENT,
    MARKET_TRENDS,
    RANKING_HISTORY,
    REPORTS,
    TOP_MOVERS,
    VOLATILITY_ANALYSIS,
    Table,
)
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store, Transaction

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Result of a step: the target table, the written rows read back, and the removed row count."""

    table: Table
    written: DataFrame
    removed: int


Step = Callable[[Transaction, datetime], RefreshResult]


def refresh_volatility(changes: Transaction, as_of: datetime) -> RefreshResult:
    """Replace the day's volatility rows with one row per asset updated today."""
    classified = volatility.classify_volatility(changes.read(ASSETS), as_of)
    df = with_row_number(classified, "number", ["asset_id"])
    return _replace_rows(changes, VOLATILITY_ANALYSIS, whole_day(as_of), df, as_of)


def refresh_movers(changes: Transaction, as_of: datetime) -> RefreshResult:
    """Replace the day's mover rows with today's biggest gainers and losers."""
    is_gainer = col("movement_type") == "gainer"
    df = rankings.rank_movers(
        filter_updated_today(changes.read(ASSETS), as_of)
    ).withColumns(
        {
            "analysis_date": timestamp(as_of),
            "number": 2 * col("rank_position") - is_gainer.cast("int"),
        }
    )
    return _replace_rows(changes, TOP_MOVERS, whole_day(as_of), df, as_of)


def refresh_sentiment(changes: Transaction, as_of: datetime) -> RefreshResult:
    """Replace the day's sentiment rows with a single row computed from today's assets."""
    df = market.compute_sentiment_today(changes.read(ASSETS), as_of).withColumn(
        "number", lit(1)
    )
    return _replace_rows(changes, MARKET_SENTIMENT, whole_day(as_of), df, as_of)


def refresh_performance(
    changes: Transaction, as_of: datetime, day: date | None = None
) -> RefreshResult:
    """Upsert the performance metrics for ``day``, which defaults to the date of ``as_of``."""
    day = day or as_of.date()
    predicate = whole_day(day).holds("report_date")
    removed_count = changes.read(DAILY_PERFORMANCE).filter(predicate).count()
    upsert_performance(
        changes, market.compute_performance_for_date(changes.read(ASSETS), day), as_of
    )
    return RefreshResult(
        DAILY_PERFORMANCE,
        changes.read(DAILY_PERFORMANCE).filter(predicate),
        removed_count,
    )


def append_ranking(changes: Transaction, as_of: datetime) -> RefreshResult:
    """Append a market cap ranking snapshot of today's assets, keeping the day's earlier ones."""
    df = rankings.rank_by_market_cap(
        filter_updated_today(changes.read(ASSETS), as_of)
    ).withColumns({"snapshot_date": timestamp(as_of), "number": col("rank_position")})
    return _replace_rows(changes, RANKING_HISTORY, instant(as_of), df, as_of)


def append_daily_report(changes: Transaction, as_of: datetime) -> RefreshResult:
    """Save today's summary metrics as a report record."""
    record = market.build_daily_report_record(changes.read(ASSETS), as_of)
    return save_report(changes, market.DAILY_REPORT_TYPE, record, as_of)


def refresh_market_trends(changes: Transaction, as_of: datetime) -> RefreshResult:
    """Replace the day's trend rows with trends computed from the past week's ranking snapshots."""
    snapshots = changes.read(RANKING_HISTORY, trends.get_weekly_snapshot_period(as_of))
    df = with_row_number(
        materialize(trends.market_trends(snapshots, as_of)),
        "number",
        ["symbol", "name"],
    )
    return _replace_rows(changes, MARKET_TRENDS, whole_day(as_of), df, as_of)


DAILY_STEPS = (
    refresh_volatility,
    refresh_movers,
    refresh_sentiment,
    refresh_performance,
    append_ranking,
    append_daily_report,
)


def run_step(store: Store, step: Step, as_of: datetime) -> DataFrame:
    """Run one step and return the written rows, read back from the table."""
    with store.transaction() as changes:
        return step(changes, as_of).written


def run_analysis(
    store: Store, as_of: datetime, steps: Sequence[Step] = DAILY_STEPS
) -> DataFrame:
    """Run the steps on the same assets snapshot in one transaction and return the run log."""
    with store.transaction() as changes:
        changes.create(*ANALYSIS_TABLES)
        results = run_concurrently(
            store.spark, [partial(step, changes, as_of) for step in steps]
        )
    log.info(
        "analysis as of %s refreshed %s",
        as_of,
        ", ".join(r.table.name for r in results),
    )

    def build_log_entry(result: RefreshResult) -> DataFrame:
        written = result.written.select(lit(True).alias("written"))
        stored = changes.read(result.table).select(lit(False).alias("written"))
        return union_by_name(written, stored).agg(
            lit(result.table.name).alias("table_name"),
            lit(result.removed).cast("bigint").alias("rows_removed"),
            count_if("written").alias("rows_written"),
            count_if(~col("written")).alias("rows_after"),
        )

    return union_by_name(*map(build_log_entry, results))


def save_report(
    changes: Transaction, report_type: str, record: DataFrame, as_of: datetime
) -> RefreshResult:
    """Save one row of metrics and content, replacing any report of the same type and timestamp."""
    key_cols = {"report_type": lit(report_type), "report_date": timestamp(as_of)}
    predicate = (col("report_type") == report_type) & instant(as_of).holds(
        "report_date"
    )
    return _replace_rows(
        changes,
        REPORTS,
        predicate,
        record.withColumns(key_cols | {"number": lit(1)}),
        as_of,
    )


def upsert_performance(
    changes: Transaction, updates: DataFrame, as_of: datetime
) -> None:
    """Upsert metrics by ``report_date``; existing rows keep their ``id`` and ``created_at``."""
    existing = changes.read(DAILY_PERFORMANCE)
    max_id = existing.agg(F.max("id")).first()[0] or 0
    measures = struct(*(name for name in updates.columns if name != "report_date"))
    is_new = isnull("id")
    new_row_number = count_if(is_new).over(Window.orderBy("report_date"))
    merged = (
        existing.select("report_date", "id", "created_at", measures.alias("old"))
        .join(
            updates.select("report_date", measures.alias("new")), "report_date", "full"
        )
        .select(
            coalesce("id", new_row_number + max_id).alias("id"),
            "report_date",
            when(is_new, timestamp(as_of))
            .otherwise(col("created_at"))
            .alias("created_at"),
            coalesce("new", "old").alias("measures"),
        )
    )
    changes.overwrite(DAILY_PERFORMANCE, merged.select("*", "measures.*"))


def _replace_rows(
    changes: Transaction,
    table: Table,
    scope: TimeRange | Column,
    df: DataFrame,
    as_of: datetime,
) -> RefreshResult:
    """Replace the rows matching ``scope``, a time range or predicate, with ``df``.

    New ids are derived from the ``number`` column, which must be positive and unique. Partition
    folders for other dates are pruned, since their max ids are available from metadata.
    """
    is_time_range = isinstance(scope, TimeRange)
    period, predicate = (
        (scope, scope.holds(table.time)) if is_time_range else (TimeRange(), scope)
    )
    folders = changes.folders(table)
    pruned_folders = {
        f for f in folders if f.last_id is not None and not f.may_hold(period)
    }
    existing = read_folders(
        changes.spark, table, [f for f in folders if f not in pruned_folders]
    )
    removed_count, max_id = existing.agg(
        count_if(predicate), F.max(when(~predicate, col("id")))
    ).first()
    max_id = max([max_id or 0, *(folder.last_id for folder in pruned_folders)])
    df = df.withColumns(
        {"id": col("number").cast("bigint") + max_id, "created_at": timestamp(as_of)}
    )
    if is_time_range:
        changes.replace(table, period, df)
    else:
        changes.replace_where(table, predicate, df)
    return RefreshResult(
        table, changes.read(table, period).filter(predicate), removed_count
    )
