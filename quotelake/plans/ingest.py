"""Ingest quotes into the store. Loads are idempotent, so they can be safely retried or resumed."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quotelake.functions.bands import DIRECTION
from quotelake.functions.clock import TimeRange
from quotelake.operators import quotes
from quotelake.operators.assets import (
    to_asset_updates,
    distinct_ticks,
    merge_updates,
    with_merge_action,
)
from quotelake.operators.ordered import (
    merge_range_partitioned,
    with_row_number,
    number_partitioned_rows,
)
from quotelake.operators.selection import union_by_name
from quotelake.session import run_concurrently
from quotelake.sources.feed import explode_polls
from quotelake.sources.landing import read_landed
from quotelake.sources.layout import day_label
from quotelake.sources.schemas import (
    ASSETS,
    CAP,
    CHANGE,
    FEED_RESPONSES,
    PRICE,
    PRICE_HISTORY,
    QUOTE_COLUMNS,
    TICKS,
    TIME_TYPE,
    VOLUME,
    Table,
)
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

POLLS = Table(
    "polls",
    "Outcome of every poll that has been loaded",
    {
        "poll_id": "bigint",
        "observed_at": TIME_TYPE,
        "status": "string",
        "total": "bigint",
        "loaded": "bigint",
        "errors": "bigint",
    },
    time="observed_at",
    by_day=True,
)

_LINEAGE_SCHEMA = {"poll_id": "bigint", "position": "int", "observed_at": TIME_TYPE}

REJECTED_QUOTES = Table(
    "rejected_quotes",
    "Quotes that could not be loaded, as sent, with the fields at fault",
    {
        **_LINEAGE_SCHEMA,
        **dict.fromkeys(QUOTE_COLUMNS, "string"),
        "bad_fields": "string",
    },
    time="observed_at",
    by_day=True,
)

ACCEPTED_QUOTES = Table(
    "accepted_quotes",
    "Quotes that passed screening, typed and ready to load",
    {**_LINEAGE_SCHEMA, **QUOTE_COLUMNS},
    time="observed_at",
    by_day=True,
)

APPENDED_TICKS = Table(
    "appended_ticks",
    "Archived ticks that have entered the price history, even if they have left it since",
    {"seq": "bigint", "observed_at": TIME_TYPE},
    time="observed_at",
    by_day=True,
)

APPENDED_TABLES = (PRICE_HISTORY, TICKS, POLLS, APPENDED_TICKS)

# Sequence numbers reserved for ticks derived from feed quotes, to avoid collisions with archived ticks.
FEED_SEQS = range(-(2**62), -(2**61))

_LAST_HISTORY_ID_KEY = "last_id.price_history"
_QUOTE_KEY = ("poll_id", "position")


class NoQuotesError(ValueError):
    """Raised when a load expects quotes but its input contains none."""


class LoadCounts(NamedTuple):
    """Counts of new polls, loaded quotes and rejected quotes for a single load."""

    polls: int
    loaded: int
    failed: int


def load_landing_dir(
    store: Store,
    input_dir: str,
    period: TimeRange = TimeRange(),
    expect_quotes: bool = False,
) -> LoadCounts:
    """Incrementally load new polls within ``period`` from a landing directory.

    Only key columns are scanned to find when the earliest new poll landed, which avoids reading
    the response bodies of older files.
    """
    landed = read_landed(store.spark, input_dir, FEED_RESPONSES).filter(
        period.holds("observed_at")
    )
    known = store.snapshot().read_dated_like(POLLS, landed, "observed_at")
    (min_landed_at,) = (
        landed.join(known, "poll_id", "left_anti").agg(F.min("landed_at")).first()
    )
    counts = LoadCounts(0, 0, 0)
    if min_landed_at is not None:
        counts = load_responses(store, landed.filter(col("landed_at") >= min_landed_at))
    if expect_quotes and not (
        counts.loaded or counts.failed or _has_previously_loaded_quotes(landed, known)
    ):
        raise NoQuotesError("the feed responses hold no quotes")
    return counts


def load_responses(store: Store, responses: DataFrame) -> LoadCounts:
    """Load polls that have not been ingested yet.

    Accepted quotes are upserted into ``assets`` and appended to ``price_history`` and the ``ticks``
    archive. Invalid quotes go to ``rejected_quotes``. All tables are committed in one transaction.
    """
    with store.transaction() as changes:
        changes.create(ASSETS, PRICE_HISTORY)
        known_polls = changes.read_dated_like(POLLS, responses, "observed_at")
        checked = materialize(
            quotes.validate(explode_polls(responses, known=known_polls))
        )
        polls = quotes.summarise_polls(checked)
        totals = polls.agg(F.count("*"), F.sum("loaded"), F.sum("errors")).first()
        counts = LoadCounts(*(total or 0 for total in totals))
        accepted = quotes.select_accepted_quotes(checked)
        rejected = quotes.select_rejected_quotes(checked)
        updates = to_asset_updates(accepted, "poll_id", col("position"))
        writes = [
            (counts.polls, lambda: changes.append(POLLS, polls)),
            (
                counts.failed,
                lambda: changes.upsert(REJECTED_QUOTES, rejected, _QUOTE_KEY),
            ),
            (
                counts.loaded,
                lambda: _append_ticks_and_history(changes, accepted, counts.loaded),
            ),
            (counts.loaded, lambda: _upsert_assets(changes, updates, "poll")),
        ]
        run_concurrently(
            store.spark, [write for row_count, write in writes if row_count]
        )
    log.info("%d new polls: %d quotes loaded, %d failed", *counts)
    return counts


def validate_responses(store: Store, responses: DataFrame) -> None:
    """Validate quotes and route them to ``accepted_quotes`` or ``rejected_quotes`` without loading."""
    checked = materialize(quotes.validate(explode_polls(responses)))
    with store.transaction() as changes:
        run_concurrently(
            store.spark,
            [
                lambda: changes.upsert(
                    ACCEPTED_QUOTES, quotes.select_accepted_quotes(checked), _QUOTE_KEY
                ),
                lambda: changes.upsert(
                    REJECTED_QUOTES, quotes.select_rejected_quotes(checked), _QUOTE_KEY
                ),
            ],
        )


def merge_ticks(store: Store, ticks: DataFrame) -> DataFrame:
    """Merge archived ticks into ``assets`` and return each asset with its merge action."""
    updates = to_asset_updates(ticks, "seq", lit(0))
    with store.transaction() as changes:
        previous_assets = changes.read(ASSETS)
        _upsert_assets(changes, updates, "tick")
    return with_merge_action(changes.read(ASSETS), previous_assets, updates)


def append_ticks(store: Store, ticks: DataFrame) -> None:
    """Append each archived tick to ``price_history`` only once, even if its row was later deleted."""
    direction = DIRECTION.label(col(CHANGE)).alias("direction")
    prices = ticks.select("seq", "id", "observed_at", PRICE, CAP, VOLUME, direction)
    with store.transaction() as changes:
        new_ticks, new_count = _find_new_ticks(changes, APPENDED_TICKS, prices)
        deduped = merge_range_partitioned(
            new_ticks, ["seq"], distinct_ticks, total=new_count
        )
        deduped, count = number_partitioned_rows(deduped, "history_id", ["seq"])
        if count:
            rows = _assign_history_ids(changes, deduped, count)
            history = _to_history_schema(
                rows.withColumnRenamed("seq", "origin_id"), "tick"
            )
            run_concurrently(
                store.spark,
                [
                    lambda: changes.append(PRICE_HISTORY, history),
                    lambda: changes.append(APPENDED_TICKS, deduped),
                ],
            )


def archive_ticks(store: Store, ticks: DataFrame) -> None:
    """Deduplicate new ticks and append them to the ``ticks`` table used by the tick queries."""
    if not ticks.filter(col("seq").between(FEED_SEQS[0], FEED_SEQS[-1])).isEmpty():
        raise ValueError(
            f"the tick numbers in {FEED_SEQS} are reserved for loaded quotes"
        )
    with store.transaction() as changes:
        new_ticks, new_count = _find_new_ticks(changes, TICKS, ticks)
        deduped = merge_range_partitioned(
            new_ticks, ["observed_at", "seq"], distinct_ticks, total=new_count
        )
        changes.append(TICKS, deduped, dated=True)


def count_history_rows_by_asset(tables: Snapshot) -> DataFrame:
    """Return every asset with its price history row count."""
    counts = (
        tables.read(PRICE_HISTORY).groupBy(col("cryptocurrency_id").alias("id")).count()
    )
    return (
        tables.read(ASSETS)
        .join(counts, "id", "left")
        .select(*ASSETS.columns, coalesce("count", lit(0)).alias("history_rows"))
    )


def read_loaded_quotes(tables: Snapshot) -> DataFrame:
    """Return history rows loaded from the feed; ``is_current`` flags each asset's latest quote."""
    origin_cols = ["origin", "origin_id", "origin_position"]
    current = tables.read(ASSETS).select(
        col("id").alias("cryptocurrency_id"), *origin_cols, "symbol"
    )
    return (
        tables.read(PRICE_HISTORY)
        .filter(col("origin") == "poll")
        .join(current, ["cryptocurrency_id", *origin_cols], "left")
        .select(
            col("origin_id").alias("poll_id"),
            col("origin_position").alias("position"),
            "cryptocurrency_id",
            PRICE,
            CAP,
            VOLUME,
            "timestamp",
            "direction",
            col("symbol").isNotNull().alias("is_current"),
        )
    )


def _has_previously_loaded_quotes(responses: DataFrame, known_polls: DataFrame) -> bool:
    """Return whether any response matches a previously loaded poll that contained quotes."""
    return (
        not known_polls.filter(col("total") > 0)
        .join(responses, "poll_id", "left_semi")
        .isEmpty()
    )


def _find_new_ticks(
    tables: Snapshot, table: Table, ticks: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ticks whose ``seq`` is not yet in the table, along with their count.

    A key-only join identifies dates that are entirely new or already loaded. Full rows are
    anti-joined only for dates that have both new and existing ticks.
    """
    if not tables.folders(table):
        return ticks, ticks.count()
    known_keys = tables.read_dated_like(table, ticks, "observed_at").selectExpr(
        "seq", "true AS seen"
    )
    day = day_label("observed_at")
    keys = ticks.select("seq", day.alias("day")).join(known_keys, "seq", "left")
    daily_counts = keys.groupBy("day").agg(F.count("seen"), F.count("*")).collect()
    new_days = [label for label, known, _ in daily_counts if not known]
    mixed_days = [label for label, known, total in daily_counts if 0 < known < total]
    new_ticks = union_by_name(
        ticks.filter(day.isin(new_days)),
        ticks.filter(day.isin(mixed_days)).join(known_keys, "seq", "left_anti"),
    )
    return new_ticks, sum(total - known for _, known, total in daily_counts)


def _upsert_assets(changes: Transaction, updates: DataFrame, origin: str) -> None:
    changes.overwrite(ASSETS, merge_updates(changes.read(ASSETS), updates, origin))


def _append_ticks_and_history(
    changes: Transaction, accepted: DataFrame, count: int
) -> None:
    """Append accepted quotes as ticks, then derive price history rows from the written ticks."""
    rows = _assign_history_ids(
        changes, with_row_number(accepted, "history_id", _QUOTE_KEY), count
    )
    ticks = changes.append(
        TICKS, rows.withColumn("seq", col("history_id") + FEED_SEQS.start)
    )
    prices = ticks.withColumn("history_id", col("seq") - FEED_SEQS.start)
    renames = {"poll_id": "origin_id", "position": "origin_position"}
    changes.append(
        PRICE_HISTORY,
        _to_history_schema(prices.withColumnsRenamed(renames), "poll"),
        dated=True,
    )


def _assign_history_ids(changes: Transaction, df: DataFrame, count: int) -> DataFrame:
    """Offset ``history_id`` values, numbered 1 to ``count``, into the next available ID range."""
    return df.withColumn("history_id", col("history_id") + _reserve_ids(changes, count))


def _reserve_ids(changes: Transaction, count: int) -> int:
    """Reserve ``count`` history IDs after the returned ID. Only the first load scans for the max ID."""
    last_id = changes.marks.get(_LAST_HISTORY_ID_KEY)
    if last_id is None:
        last_id = max(changes.read(PRICE_HISTORY).agg(F.max("id")).first()[0] or 0, 0)
    changes.marks[_LAST_HISTORY_ID_KEY] = last_id + count
    return last_id


def _to_history_schema(df: DataFrame, origin: str) -> DataFrame:
    renames = {
        "id": "cryptocurrency_id",
        "history_id": "id",
        "observed_at": "timestamp",
    }
    return df.withColumnsRenamed(renames).withColumn("origin", lit(origin))
