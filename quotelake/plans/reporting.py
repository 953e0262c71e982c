"""Publish market reports as text files and summary tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, struct

from quotelake.functions.clock import instant
from quotelake.operators import market, rankings, reports
from quotelake.operators.reports import Report, ReportInputs
from quotelake.operators.selection import union_by_name
from quotelake.session import run_concurrently
from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.schemas import (
    ASSETS,
    CAP,
    CHANGE,
    MONEY_TYPE,
    PRICE,
    QUOTE_COLUMNS,
    TIME_TYPE,
    TOTAL_TYPE,
    VOLUME,
    Table,
)
from quotelake.sources.store import Store

SUITE_LISTED_ASSETS = 15

MARKET_SUMMARY = Table(
    "market_summary",
    "Count, totals and mean change of the day's assets after each load",
    {
        "total_assets": "bigint",
        "total_market_cap": TOTAL_TYPE,
        "total_volume": TOTAL_TYPE,
        "avg_change": "double",
        "report_time": TIME_TYPE,
    },
    time="report_time",
)

VOLUME_STATS = Table(
    "volume_stats",
    "Statistics of the day's trading volumes after each load",
    {
        "total_assets": "bigint",
        "avg_volume": "double",
        "max_volume": MONEY_TYPE,
        "min_volume": MONEY_TYPE,
        "total_volume": TOTAL_TYPE,
        "report_time": TIME_TYPE,
    },
    time="report_time",
)

DAILY_LEADERS = Table(
    "daily_leaders",
    "The day's largest assets, biggest gainers and biggest losers after each load",
    {
        "section": "string",
        "position": "int",
        **{
            name: QUOTE_COLUMNS[name]
            for name in ("id", "rank", "symbol", "name", PRICE, CAP, CHANGE, VOLUME)
        },
        "report_time": TIME_TYPE,
    },
    time="report_time",
)


def report_path(output_dir: str, report: Report, as_of: datetime) -> str:
    """Return the report's path, which includes ``as_of`` so a retry overwrites only its own output."""
    return f"{str(output_dir).rstrip('/')}/{as_of:%Y-%m-%d_%H%M%S}/{report.name}.txt"


def render(report: Report, report_df: DataFrame, as_of: datetime) -> str:
    """Collect a small report and format it as text with section headings, omitting empty sections."""
    lines = report_df.select(
        report.section_number(), "position", "section", "line"
    ).collect()
    blocks = [report.title.upper()]
    for section, entries in groupby(sorted(lines), key=lambda entry: entry.section):
        blocks.append(
            "\n  ".join([f"{report.headings[section]}:", *(e.line for e in entries)])
        )
    blocks.append(f"Generated at {as_of:%Y-%m-%d %H:%M:%S}")
    return "\n\n".join(blocks) + "\n"


def publish_report(report: Report, inputs: ReportInputs, output_dir: str) -> DataFrame:
    """Write one report as text and return its rows."""
    report_df = report.rows(inputs)
    path = report_path(output_dir, report, inputs.as_of)
    HadoopFileSystem(report_df.sparkSession, path).write_text(
        path, render(report, report_df, inputs.as_of)
    )
    return report_df


def publish_all_reports(
    assets: DataFrame, output_dir: str, as_of: datetime
) -> DataFrame:
    """Write all six reports and return the assets listed in each, numbered in display order."""
    spark = assets.sparkSession
    inputs = ReportInputs(assets, as_of, SUITE_LISTED_ASSETS)
    run_concurrently(
        spark, [lambda: inputs.leaders, lambda: inputs.stats, lambda: inputs.trends]
    )

    def publish(report: Report) -> DataFrame:
        sort_key = struct(report.section_number().alias("section"), "position")
        return publish_report(report, inputs, output_dir).select(
            lit(report.name).alias("report"), sort_key.alias("place"), "symbol", "line"
        )

    lines = union_by_name(
        *run_concurrently(spark, [partial(publish, r) for r in reports.ALL_REPORTS])
    )
    position = row_number().over(Window.partitionBy("report").orderBy("place"))
    return lines.filter(col("symbol").isNotNull()).select(
        "report", position.alias("position"), "symbol", "line"
    )


def publish_load_reports(store: Store, output_dir: str, as_of: datetime) -> None:
    """Write the post-load outputs: market summary, volume statistics, leaders and asset report."""
    with store.transaction() as changes:
        assets = changes.read(ASSETS)
        period = instant(as_of)
        run_concurrently(
            store.spark,
            [
                lambda: changes.replace(
                    MARKET_SUMMARY, period, market.market_summary(assets, as_of)
                ),
                lambda: changes.replace(
                    VOLUME_STATS, period, market.volume_stats(assets, as_of)
                ),
                lambda: changes.replace(
                    DAILY_LEADERS, period, rankings.daily_leaders(assets, as_of)
                ),
                lambda: publish_report(
                    reports.ASSET, ReportInputs(assets, as_of), output_dir
                ),
            ],
        )
