"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from quotelake.operators import sketches
from quotelake.queries import history, volatility
from tests.helpers import connect


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def by_day(data_dir: str, sql: str) -> dict:
    groups = defaultdict(list)
    for day, value in connect(data_dir).sql(sql).fetchall():
        if day is not None and value is not None:
            groups[day].append(value)
    return dict(groups)


def test_approx_active_assets_within_error_bounds(spark, data_dir):
    assets_by_day = by_day(
        data_dir, "SELECT timestamp::DATE, cryptocurrency_id FROM price_history"
    )
    rows = history.approx_active_assets(spark, data_dir).collect()
    assert sorted(row.trade_date for row in rows) == sorted(assets_by_day)
    for row in rows:
        assert row.price_records == len(assets_by_day[row.trade_date])
        for estimate, window_days in ((row.day_assets, 1), (row.week_assets, 7)):
            days = [row.trade_date - timedelta(days=n) for n in range(window_days)]
            exact_count = len(
                {asset for day in days for asset in assets_by_day.get(day, [])}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_change_quantiles_within_error_bounds(spark, data_dir):
    ticks_subquery = "(SELECT DISTINCT * FROM ticks)"
    changes_by_day = by_day(
        data_dir, f"SELECT observed_at::DATE, change_percent_24hr FROM {ticks_subquery}"
    )
    rows = volatility.approx_change_quantiles(spark, data_dir).collect()
    assert sorted(row.trade_date for row in rows) == sorted(changes_by_day)
    for row in rows:
        values = changes_by_day[row.trade_date]
        assert row.tick_count == len(values)
        assert list(row[2:]) == sorted(row[2:])
        for name, quantile in sketches.PERCENTILES.items():
            estimate = row[name]
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def assert_heavy_hitters(rows: list, counts: Counter) -> None:
    total = counts.total()
    reported_ids = {row.cryptocurrency_id for row in rows}
    assert len(reported_ids) == len(rows)
    assert reported_ids >= {
        asset for asset, count in counts.items() if count * 1000 >= total
    }
    for asset, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[asset] * 2000 >= total
        assert abs(estimate - counts[asset]) * 2000 <= total


def test_approx_most_polled_finds_heavy_hitters(spark, data_dir):
    counts = Counter(
        by_day(data_dir, "SELECT 0, cryptocurrency_id FROM price_history")[0]
    )
    assert_heavy_hitters(history.approx_most_polled(spark, data_dir).collect(), counts)


def test_most_polled_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    df = spark.range(600_000, numPartitions=7).selectExpr("""CASE
            WHEN id % 1000 < 333 THEN 'hot'
            WHEN id % 1000 < 350 THEN concat('on the limit ', id % 1000)
            WHEN id % 1000 < 360 THEN concat('too rare ', id % 3000)
            ELSE string(id)
        END AS cryptocurrency_id""")
    counts = Counter(df.toArrow()["cryptocurrency_id"].to_pylist())
    assert_heavy_hitters(sketches.estimate_most_polled(df).collect(), counts)
