"""Tests for text report rendering and publishing."""

from __future__ import annotations

from pathlib import Path
from textwrap import dedent

from quotelake.operators import reports
from quotelake.plans import reporting, scheduled
from quotelake.queries.inputs import AS_OF
from quotelake.sources.schemas import ASSETS, RANKING_HISTORY
from tests.helpers import asset, populate_store, create_df

LEADERS = [
    asset(
        "a",
        "10.004",
        rank=1,
        price_usd="1234.56785",
        market_cap_usd="987654321098765.43",
    ),
    asset("b", "5.004", rank=2, volume_usd_24hr="1000.5"),
    asset("c", "0.004", rank=3, name="Two\nlines"),
    asset("d", None, price_usd=None),
]


def render_report_text(spark, output_dir: Path, report, rows, **options) -> str:
    inputs = reports.ReportInputs(create_df(spark, ASSETS, rows), AS_OF, **options)
    reporting.publish_report(report, inputs, str(output_dir))
    return Path(reporting.report_path(output_dir, report, AS_OF)).read_text()


def test_asset_report_formats_amounts_and_missing_values(spark, tmp_path):
    assert render_report_text(spark, tmp_path, reports.ASSET, LEADERS).splitlines() == [
        "ASSET REPORT",
        "",
        "Leading assets:",
        "  #1 a (A): price $1,234.5679, market cap $987,654,321,098,765.43, 24h volume n/a,"
        " 24h change +10.00% UP",
        "  #2 b (B): price $1.0000, market cap $100.00, 24h volume $1,000.50, 24h change +5.00% UP",
        "  #3 Two lines (C): price $1.0000, market cap $100.00, 24h volume n/a,"
        " 24h change 0.00% STABLE",
        "  #n/a d (D): price n/a, market cap $100.00, 24h volume n/a, 24h change n/a STABLE",
        "",
        "Market totals:",
        "  3 priced assets, mean price $412.1893, total market cap $987,654,321,098,965.43",
        "",
        "Generated at 2025-03-31 18:00:00",
    ]


def test_asset_report_respects_row_limit(spark, tmp_path):
    rows = [asset(f"a{n}", rank=n) for n in range(70)]
    assert (
        render_report_text(spark, tmp_path, reports.ASSET, rows, listed=60).count("#")
        == 60
    )


def test_volatility_report_buckets_by_rounded_change_and_omits_empty_sections(
    spark, tmp_path
):
    assert render_report_text(spark, tmp_path, reports.VOLATILITY, LEADERS) == dedent(
        """\
        24-HOUR VOLATILITY

        Medium (over 3%):
          A (a): +10.00% UP
          B (b): +5.00% UP

        Low (up to 3%):
          2 assets

        Summary:
          3 assets, mean move 5.00%, largest move 10.00%

        Generated at 2025-03-31 18:00:00
        """
    )


def test_summary_report_shows_missing_totals_for_empty_input(spark, tmp_path):
    text = render_report_text(spark, tmp_path, reports.SUMMARY, [])
    assert "0 priced assets, mean price n/a, total market cap n/a" in text
    assert "Top 5" not in text


def test_report_suite_retry_overwrites_previous_output(spark, store, tmp_path):
    for rows in (LEADERS, [asset("z", 20)]):
        populate_store(store, {ASSETS: rows})
        scheduled.run_report_suite(store, str(tmp_path / "out"), AS_OF)
    report_texts = {
        path.stem: path.read_text() for path in tmp_path.glob("out/*/*.txt")
    }
    assert report_texts.keys() == {report.name for report in reports.ALL_REPORTS}
    for text in report_texts.values():
        assert "+20.00%" in text and "10.00%" not in text
        assert text.endswith("Generated at 2025-03-31 18:00:00\n")
    assert (
        store.read(RANKING_HISTORY).count()
        == spark.table("current_volatility").count()
        == 1
    )
