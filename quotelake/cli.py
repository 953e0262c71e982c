"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.clock import date_range, whole_day
from quotelake.operators import quality, reports
from quotelake.operators.rankings import DEFAULT_TOP_N
from quotelake.plans import (
    analysis,
    backfill,
    ingest,
    lifecycle,
    maintenance,
    reporting,
    scheduled,
    setup,
    sql_objects,
)
from quotelake.queries.directory import discover_queries
from quotelake.session import build_session
from quotelake.sources import schemas
from quotelake.sources.landing import read_files
from quotelake.sources.store import ConcurrentModificationError, Store
from quotelake.streaming import feed, history, ticks
from quotelake.streaming.runner import StreamOptions

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 100

ANALYSIS_STEPS = {
    "volatility": analysis.refresh_volatility,
    "movers": analysis.refresh_movers,
    "sentiment": analysis.refresh_sentiment,
    "performance": analysis.refresh_performance,
    "ranking": analysis.append_ranking,
    "report": analysis.append_daily_report,
    "trends": analysis.refresh_market_trends,
}

STREAMS = {
    "collector": feed.start_collector,
    "feed-health": feed.start_feed_health,
    "quote-board": ticks.start_quote_board,
    "hourly-candles": ticks.start_hourly_candles,
    "daily-sentiment": ticks.start_daily_sentiment,
    "volatility-alerts": ticks.start_volatility_alerts,
    "quoted-spells": ticks.start_quoted_spells,
    "sliding-volatility": history.start_sliding_volatility,
}

TICK_LOADERS = {
    "assets": ingest.merge_ticks,
    "price_history": ingest.append_ticks,
    "ticks": ingest.archive_ticks,
    "volatility_records": backfill.append_volatility_records,
    "mover_records": backfill.append_mover_records,
}

REPORTS = {report.name: report for report in reports.ALL_REPORTS}
REBUILDS = {rebuild.table.name: rebuild for rebuild in backfill.REBUILDS}


class IntegrityCheckError(RuntimeError):
    """Raised when at least one integrity check has status ERROR."""


def run_setup(store: Store, args: Arguments) -> DataFrame:
    """Create the store's tables, optionally importing existing rows."""
    setup.set_up(store, args.import_dir)
    return setup.describe_tables(store)


def run_load(store: Store, args: Arguments) -> None:
    """Load landed feed responses and write the post-load reports."""
    scheduled.run_batch_ingest(store, args.input, args.as_of, args.output)


def run_load_and_analyze(store: Store, args: Arguments) -> DataFrame:
    """Load landed feed responses and run the analysis on the result."""
    return scheduled.run_load_and_analysis(store, args.input, args.as_of)


def run_screen(store: Store, args: Arguments) -> None:
    """Validate landed quotes, splitting them into accepted and rejected, without loading them."""
    ingest.validate_responses(
        store, read_files(store.spark, args.input, schemas.FEED_RESPONSES)
    )


def run_load_ticks(store: Store, args: Arguments) -> None:
    """Load a tick archive into one or more tables."""
    for table in args.into:
        TICK_LOADERS[table](store, read_files(store.spark, args.input, schemas.TICKS))


def run_analyze(store: Store, args: Arguments) -> DataFrame:
    """Run the six-hourly analysis, or a subset of its steps."""
    steps = ANALYSIS_STEPS | {
        "performance": partial(analysis.refresh_performance, day=args.day)
    }
    return analysis.run_analysis(
        store, args.as_of, [steps[n] for n in dict.fromkeys(args.steps)]
    )


def run_report(store: Store, args: Arguments) -> None:
    """Run the analysis and write all six text reports, or write only one report."""
    output_dir = args.output or scheduled.default_output_dir(store)
    if args.only is None:
        scheduled.run_report_suite(store, output_dir, args.as_of)
    else:
        inputs = reports.ReportInputs(
            store.read(schemas.ASSETS), args.as_of, args.listed
        )
        reporting.publish_report(REPORTS[args.only], inputs, output_dir)


def run_maintain(store: Store, args: Arguments) -> DataFrame:
    """Prune the analysis tables and saved reports, and refresh statistics."""
    return maintenance.run_maintenance(store, args.as_of, args.days)


def run_prune_history(store: Store, args: Arguments) -> DataFrame:
    """Prune and compact the price history, and refresh statistics."""
    return maintenance.run_history_maintenance(store, args.as_of, args.days)


def run_deduplicate(store: Store, args: Arguments) -> None:
    """Remove duplicate quotes from the price history."""
    maintenance.deduplicate_history(store)


def run_lifecycle(store: Store, args: Arguments) -> None:
    """Ingest feed responses and ticks, deduplicate, write daily bars and prune the history."""
    lifecycle.run_round(store, args.feed, args.ticks, args.as_of, args.days)
    if args.reclaim:
        log.info(
            "deleted %d folders that this run wrote and replaced", len(store.reclaim())
        )


def run_superseded(store: Store, args: Arguments) -> None:
    """Print the directories no longer referenced by the store's latest version."""
    for path in store.superseded_folders():
        print(path)


def run_backfill(store: Store, args: Arguments) -> None:
    """Backfill a daily table over a date range, from the store or from external files."""
    target = REBUILDS.get(args.table)
    source = target.source if target else schemas.TICKS
    if args.input is None:
        source_df = store.read(source, date_range(args.first, args.last))
    else:
        source_df = read_files(store.spark, args.input, source)
    if target:
        backfill.rebuild(
            store, target, source_df, args.first, args.last, args.input is not None
        )
    else:
        backfill.rebuild_performance(
            store, source_df, args.as_of, args.first, args.last
        )


def run_check(store: Store, args: Arguments) -> None:
    """Run the five daily integrity checks and fail if any has status ERROR."""
    snapshot = store.snapshot()
    today = whole_day(args.as_of)
    checks = quality.data_integrity(
        snapshot.read(schemas.ASSETS),
        snapshot.read(schemas.VOLATILITY_ANALYSIS, today),
        snapshot.read(schemas.MARKET_SENTIMENT),
        snapshot.read(schemas.DAILY_PERFORMANCE),
        args.as_of,
    ).collect()
    for check in checks:
        print(f"{check.status:8}{check.check_name}: {check.details}")
    if failed := [check.check_name for check in checks if check.status == "ERROR"]:
        raise IntegrityCheckError(f"failed checks: {', '.join(failed)}")


def run_sql(store: Store, args: Arguments) -> DataFrame | None:
    """Run a SQL statement against the store's tables, views and table functions."""
    setup.register(store, schemas.CORE_TABLES)
    sql_objects.publish_all(store, args.as_of)
    store.spark.catalog.setCurrentDatabase(store.catalog.database)
    return _write_or_show(store.spark.sql(args.statement), args.output)


def run_stream(store: Store, args: Arguments) -> None:
    """Start or resume a streaming job."""
    options = StreamOptions(
        interval=None if args.catch_up else timedelta(minutes=args.interval_minutes),
        files_per_batch=args.files_per_batch,
        lateness=(
            None
            if args.lateness_hours is None
            else timedelta(hours=args.lateness_hours)
        ),
        reclaim_after=(
            None if args.reclaim_hours is None else timedelta(hours=args.reclaim_hours)
        ),
    )
    STREAMS[args.name](store, args.input, options).awaitTermination()


def run_query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a predefined read-only query against a store or data directory."""
    query = discover_queries()[args.name]
    option_names = list(inspect.signature(query).parameters)[2:]
    kwargs = {
        name: value
        for name in option_names
        if (value := getattr(args, name)) is not None
    }
    return _write_or_show(query(spark, args.data, **kwargs), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> DataFrame | None:
    if output_path is None:
        return df
    df.write.parquet(output_path)
    return None


def _parse_utc_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)

    def add_command(name: str, handler: Callable, on_store: bool = True) -> Callable:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler, store=None)
        sub.add_argument(
            "--as-of",
            type=_parse_utc_timestamp,
            default=now,
            help="UTC time; default: now",
        )
        if on_store:
            sub.add_argument("--store", required=True, help="root folder of the store")
            sub.add_argument(
                "--database", help="catalog database of the store's tables"
            )
        return sub.add_argument

    add_arg = add_command("setup", run_setup)
    add_arg(
        "--import-dir",
        help="folder of <table>.parquet exports to load into empty tables",
    )

    add_arg = add_command("load", run_load)
    add_arg("--input", required=True, help="landed response files")
    add_arg("--output", help="folder for text reports; default: <store>/published")

    add_arg = add_command("load-and-analyze", run_load_and_analyze)
    add_arg("--input", required=True, help="landed response files")

    add_arg = add_command("screen", run_screen)
    add_arg("--input", required=True, help="landed response files")

    add_arg = add_command("load-ticks", run_load_ticks)
    add_arg("--input", required=True, help="tick files")
    add_arg(
        "--into",
        nargs="+",
        choices=TICK_LOADERS,
        default=["assets", "price_history", "ticks"],
    )

    add_arg = add_command("analyze", run_analyze)
    daily_steps = [
        name for name, step in ANALYSIS_STEPS.items() if step in analysis.DAILY_STEPS
    ]
    add_arg("--steps", nargs="+", choices=ANALYSIS_STEPS, default=daily_steps)
    add_arg("--day", type=date.fromisoformat, help="date for the performance step")

    add_arg = add_command("report", run_report)
    add_arg("--output", help="folder for text reports; default: <store>/published")
    add_arg("--only", choices=REPORTS)
    add_arg(
        "--listed",
        type=int,
        default=DEFAULT_TOP_N,
        help="assets listed by --only asset",
    )

    add_arg = add_command("maintain", run_maintain)
    add_arg(
        "--days",
        type=int,
        default=maintenance.ANALYSIS_RETENTION_DAYS,
        help="base days to keep",
    )

    add_arg = add_command("prune-history", run_prune_history)
    add_arg(
        "--days",
        type=int,
        default=maintenance.HISTORY_RETENTION_DAYS,
        help="days to keep",
    )

    add_arg = add_command("lifecycle", run_lifecycle)
    add_arg("--feed", required=True, help="landed response files")
    add_arg("--ticks", required=True, help="tick files")
    add_arg(
        "--days",
        type=int,
        default=maintenance.HISTORY_RETENTION_DAYS,
        help="days of prices to keep",
    )
    add_arg(
        "--reclaim",
        action="store_true",
        help="delete what this run wrote and then replaced",
    )

    add_command("deduplicate", run_deduplicate)
    add_command("superseded", run_superseded)
    add_command("check", run_check)

    add_arg = add_command("backfill", run_backfill)
    add_arg("table", choices=[*REBUILDS, schemas.DAILY_PERFORMANCE.name])
    add_arg("--input", help="tick or history files; default: the store's own table")
    add_arg("--first", type=date.fromisoformat)
    add_arg("--last", type=date.fromisoformat)

    add_arg = add_command("sql", run_sql)
    add_arg("statement")
    add_arg("--output", help="new folder for the whole result as Parquet")

    add_arg = add_command("stream", run_stream)
    add_arg("name", choices=STREAMS)
    add_arg("--input", required=True, help="folder where files land")
    add_arg("--interval-minutes", type=float, default=5)
    add_arg(
        "--catch-up", action="store_true", help="process what has landed, then stop"
    )
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--lateness-hours",
        type=float,
        help="bound the state; later rows may be ignored",
    )
    add_arg(
        "--reclaim-hours",
        type=float,
        help="delete this run's own folders once unused so long",
    )

    add_arg = add_command("query", run_query, on_store=False)
    add_arg(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("--data", required=True, help="a store, or a folder of <table>.parquet")
    add_arg("--output", help="new folder for the whole result as Parquet")
    add_arg("--symbol")
    add_arg("--ids", nargs="+")
    add_arg("--moment", type=_parse_utc_timestamp)
    add_arg("--moments", nargs="+", type=_parse_utc_timestamp)
    add_arg("--day", type=date.fromisoformat)
    add_arg("--first-test-day", type=date.fromisoformat)
    add_arg("--listed", type=int)
    add_arg("--factor", type=float)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, show the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"quotelake {args.command}"
    )
    try:
        target = (
            spark if args.store is None else Store(spark, args.store, args.database)
        )
        result = args.run(target, args)
    except (
        ingest.NoQuotesError,
        IntegrityCheckError,
        ConcurrentModificationError,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
