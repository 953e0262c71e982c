"""Model tests using brute-force references, held-out data, and sparse or edge-case input."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotelake.models import anomalies, forecast, next_day, peers, segments, volume
from quotelake.operators.returns import daily_returns, smoothed_volatility
from quotelake.queries import models
from quotelake.queries.inputs import FIRST_TEST_DAY, read_table
from quotelake.queries.plain_sql import statement
from quotelake.sources.schemas import (
    ASSETS,
    CAP,
    CHANGE,
    PRICE,
    PRICE_HISTORY,
    TICKS,
    VOLUME,
)
from tests.helpers import (
    assert_same_rows,
    asset,
    connect,
    create_df,
    collect_as_dict,
    price,
    collect_sorted_rows,
    tick,
)


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def overwrite_column_since(df, time_col: str, since: date, column: str):
    """Perturb a column's values on or after the given date, preserving zeros and nulls."""
    perturbed = when(col(time_col) >= since, F.abs(column) / 7 + 11).otherwise(
        col(column)
    )
    replacement = when(col(column) != 0, perturbed).otherwise(col(column))
    return df.withColumn(column, replacement.cast(df.schema[column].dataType))


def test_market_factor_matches_first_singular_vector(spark, data_dir):
    returns = connect(data_dir).sql(statement("daily_returns")).df()
    pivoted = returns.pivot(
        index="cryptocurrency_id", columns="trade_date", values="log_return"
    )
    pivoted = pivoted[(pivoted.count(axis=1) >= 10) & (pivoted.abs().sum(axis=1) > 0)]
    vectors = pivoted.fillna(0).to_numpy()
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    loadings = vectors @ np.linalg.svd(vectors)[2][0]
    loadings *= np.sign(loadings.sum())
    rows = {
        row.cryptocurrency_id: row
        for row in models.market_factor(spark, data_dir).collect()
    }
    assert sorted(rows) == sorted(pivoted.index)
    for asset_id, days, loading in zip(pivoted.index, pivoted.count(axis=1), loadings):
        assert rows[asset_id][1:] == pytest.approx(
            (days, loading, np.mean(loadings**2)), abs=1e-10
        )


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_smoothed_volatility_matches_ewma_recurrence_on_long_series(spark, decay):
    returns_df = spark.range(16_000).selectExpr(
        "'a' AS cryptocurrency_id",
        "date_from_unix_date(id) AS trade_date",
        "sin(id + 1) AS log_return",
    )
    variance = math.sin(1) ** 2
    for _, _, log_return, volatility in collect_sorted_rows(
        smoothed_volatility(returns_df, decay)
    ):
        variance = decay * variance + (1 - decay) * log_return**2
        assert math.isclose(volatility, math.sqrt(variance), rel_tol=1e-10)


def test_segments_are_compact_and_ordered_by_market_cap(spark, large_dir):
    segments_pdf = models.asset_segments(spark, large_dir).toPandas()
    features = segments_pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_pdf.segment).mean()
    assert list(centroids.sort_values("log_cap", ascending=False).index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    labels = segments_pdf.segment.to_numpy() - 1
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (scaled.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "caps, expected", [([7], [1]), ([7, 7, 7], [1, 1, 1]), ([1, 9, 1], [2, 1, 2])]
)
def test_segmentation_handles_few_or_identical_assets(spark, caps, expected):
    rows = [
        asset(str(n), 0, market_cap_usd=cap, volume_usd_24hr=3)
        for n, cap in enumerate(caps)
    ]
    rows += [
        asset("no change", volume_usd_24hr=3),
        asset("not traded", 1, volume_usd_24hr=0),
    ]
    segments_df = segments.segment_assets(create_df(spark, ASSETS, rows))
    assert list(collect_as_dict(segments_df, "id", "segment").values()) == expected


def assert_probabilities(rows: list) -> None:
    for row in rows:
        probabilities = {label: row[f"p_{label}"] for label in next_day.CLASSES}
        assert min(probabilities.values()) > 0 and math.isclose(
            sum(probabilities.values()), 1
        )
        assert probabilities[row.predicted_class] == max(probabilities.values())


def next_day_classes(data_dir: str) -> list[tuple]:
    closing_sql = (
        f"SELECT id, trade_date, abs({CHANGE}) FROM ({statement('closing_ticks')})"
    )
    classes = {
        (asset_id, day): (
            "high" if abs_change > 10 else "medium" if abs_change > 3 else "low"
        )
        for asset_id, day, abs_change in connect(data_dir).sql(closing_sql).fetchall()
        if abs_change is not None
    }
    return [
        (asset_id, day, label)
        for (asset_id, day), label in classes.items()
        if (asset_id, day - timedelta(days=1)) in classes
    ]


def test_next_day_classifier_outperforms_class_prior_baseline(spark, large_dir):
    examples = next_day_classes(large_dir)
    class_counts = Counter(label for _, day, label in examples if day < FIRST_TEST_DAY)
    rows = models.next_day_volatility_model(spark, large_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        e for e in examples if e[1] >= FIRST_TEST_DAY
    )
    assert_probabilities(rows)
    loss = -sum(math.log(row[f"p_{row.actual_class}"]) for row in rows)
    assert loss < -0.97 * sum(
        math.log(class_counts[row.actual_class] / class_counts.total()) for row in rows
    )


def test_next_day_classifier_has_no_lookahead_bias(spark, awkward_dir):
    ticks_df = read_table(spark, awkward_dir, TICKS)
    original, perturbed = (
        next_day.backtest(df, FIRST_TEST_DAY)
        .where(col("target_date") == FIRST_TEST_DAY)
        .drop("actual_class")
        .collect()
        for df in (
            ticks_df,
            overwrite_column_since(ticks_df, "observed_at", FIRST_TEST_DAY, CHANGE),
        )
    )
    assert original
    assert_same_rows(original, perturbed)


def test_next_day_classifier_handles_empty_training_set(spark):
    ticks_df = create_df(
        spark, TICKS, [tick(1, "a", "2025-03-25", 50), tick(2, "a", "2025-03-26", 0)]
    )
    rows = next_day.backtest(ticks_df, FIRST_TEST_DAY).collect()
    assert len(rows) == 1
    assert_probabilities(rows)


def test_volume_model_outperforms_geometric_mean_baseline(spark, large_dir):
    ticks_pdf = connect(large_dir).sql("SELECT DISTINCT * FROM ticks").df()
    is_test = ticks_pdf.observed_at >= "2025-03-25"
    has_volume = ticks_pdf[VOLUME] > 0
    estimates = collect_as_dict(
        models.volume_model(spark, large_dir), "seq", "estimated_volume"
    )
    assert sorted(estimates) == sorted(ticks_pdf.seq[is_test])
    actual = np.log(ticks_pdf[VOLUME][is_test & has_volume])
    model_error = np.log(ticks_pdf.seq[is_test & has_volume].map(estimates)) - actual
    baseline_error = np.log(ticks_pdf[VOLUME][~is_test & has_volume]).mean() - actual
    assert np.linalg.norm(model_error) <= 0.3 * np.linalg.norm(baseline_error)


@pytest.mark.parametrize("first_test_day", [FIRST_TEST_DAY, date(2000, 1, 1)])
def test_volume_model_has_no_target_leakage(spark, awkward_dir, first_test_day):
    ticks_df = read_table(spark, awkward_dir, TICKS)
    original, perturbed = (
        collect_sorted_rows(
            volume.backtest(df, first_test_day), "seq", "estimated_volume"
        )
        for df in (
            ticks_df,
            overwrite_column_since(ticks_df, "observed_at", first_test_day, VOLUME),
        )
    )
    assert original and all(0 < estimate < math.inf for _, estimate in original)
    assert_same_rows(original, perturbed)


def test_prediction_intervals_have_about_80_percent_coverage(spark, large_dir):
    targets_sql = f"""
        SELECT cryptocurrency_id, trade_date, price_usd FROM ({statement("daily_closes")})
        WINDOW asset AS (PARTITION BY cryptocurrency_id ORDER BY trade_date)
        QUALIFY row_number() OVER asset > 10 AND lag(trade_date) OVER asset = trade_date - 1
            AND trade_date >= '2025-03-25'
    """
    rows = collect_sorted_rows(models.price_forecast(spark, large_dir))
    assert [row[:3] for row in rows] == sorted(
        connect(large_dir).sql(targets_sql).fetchall()
    )
    covered = [lower <= actual <= upper for _, _, actual, _, lower, upper in rows]
    assert 0.72 <= np.mean(covered) <= 0.88


def test_forecasts_have_no_lookahead_bias(spark, data_dir):
    history_df = read_table(spark, data_dir, PRICE_HISTORY)
    cutoff = date(2025, 3, 30)
    original, perturbed = (
        forecast.backtest(df, FIRST_TEST_DAY)
        .where(col("target_date") <= cutoff)
        .drop("actual_close")
        .collect()
        for df in (
            history_df,
            overwrite_column_since(history_df, "timestamp", cutoff, PRICE),
        )
    )
    assert original and all(
        0 < r.lower_close <= r.forecast_close <= r.upper_close for r in original
    )
    assert_same_rows(original, perturbed)


def test_detects_injected_anomalies_without_false_positives(spark, oversized):
    # Synthetic hourly prices for low-volatility, high-volatility and pegged assets, with anomalies.
    rng, rows = random.Random(5), {}
    for asset_id, volatility in (("calm", 0.005), ("wild", 0.2), ("pegged", 0)):
        value = 1.0
        for hour in range(200):
            jump_factor = {50: 1.3, 120: 0.7}.get(hour) if asset_id == "calm" else None
            is_frozen = asset_id == "calm" and 80 < hour <= 83
            value *= jump_factor or (
                1 if is_frozen else math.exp(rng.gauss(0, volatility))
            )
            quoted_price = (
                0.9 if (asset_id, hour) == ("pegged", 70) else round(value, 8)
            )
            rows[asset_id, hour] = price(
                len(rows),
                asset_id,
                datetime(2025, 3, 1) + timedelta(hours=hour),
                quoted_price,
                market_cap_usd=round(quoted_price * 1e9),
                volume_usd_24hr=round(
                    rng.uniform(900, 1100) * (5 if jump_factor else 1)
                ),
            )
    rows["wild", 30][PRICE] = round(rows["wild", 30][PRICE] * 100, 6)
    rows["wild", 90][PRICE] = 0
    edge_cases = [price(-1, None, "2025-03-01", 9), price(-2, "calm", None, 9)]
    edge_cases += [price(-3, "seen once", "2025-03-01", 9)]
    edge_cases += [rows["wild", 150] | {"id": 1000 + n} for n in range(700)]
    anomalies_df = anomalies.detect_price_anomalies(
        create_df(spark, PRICE_HISTORY, [*rows.values(), *edge_cases])
    )
    expected = {
        ("calm", 50): "pump",
        ("calm", 83): "frozen",
        ("calm", 120): "dump",
        ("wild", 30): "bad_print",
        ("wild", 90): "zero_price",
        ("pegged", 70): "lost_peg",
    }
    assert collect_as_dict(anomalies_df, "id", "kind") == {
        rows[key]["id"]: kind for key, kind in expected.items()
    }


def test_anomaly_detection_handles_short_history_duplicates_and_multivariate_outliers(
    spark,
):
    # Synthetic hourly prices. At hour 60, the return and volume are anomalous only in combination.
    rng, value, rows = random.Random(2), 50.0, []
    for hour in range(100):
        value *= (
            1.025
            if hour == 60
            else 1 if hour == 30 else 1 + rng.choice([-0.0035, 0.0035])
        )
        cap = round(value * (5e5 if hour == 80 else 1e6))
        metrics = {CAP: cap, VOLUME: 3000 if hour == 60 else 1000}
        ts = datetime(2025, 3, 1) + timedelta(hours=hour)
        rows.append(price(hour, "steady", ts, round(value, 8), **metrics))
    rows += [rows[hour] | {"id": 1000 + hour} for hour in (29, 30)]
    rows += [price(-1, "seen once", "2025-03-01", 0)]
    short_history = [(7, 10), (7.01, 10), (7, 11), (7.02, 10), (7.01, 10), (11, 90)]
    rows += [
        price(-2 - hour, "thin", f"2025-03-01 0{hour}:00", value, **{VOLUME: volume})
        for hour, (value, volume) in enumerate(short_history)
    ]
    detected = collect_as_dict(
        anomalies.detect_price_anomalies(create_df(spark, PRICE_HISTORY, rows)),
        "id",
        "kind",
    )
    assert detected == {60: "unusual", 80: "cap_slip", -1: "zero_price", -7: "pump"}


def test_flags_all_zero_prices_with_low_overall_anomaly_rate(spark, large_dir):
    detected = collect_as_dict(models.price_anomalies(spark, large_dir), "id", "kind")
    price_relation = connect(large_dir).sql(
        f"SELECT id, price_usd FROM ({statement('placed_prices')})"
    )
    prices = dict(price_relation.fetchall())
    zero_price_ids = {row_id for row_id, value in prices.items() if value <= 0}
    assert zero_price_ids == {
        row_id for row_id, kind in detected.items() if kind == "zero_price"
    }
    assert len(zero_price_ids) < len(detected) < 0.02 * len(prices)


def test_detects_watchlist_anomalies_and_ignores_benign_patterns(spark, large_dir):
    detected = collect_as_dict(models.watch_anomalies(spark, large_dir), "id", "kind")
    labels_sql = """
        WITH quotes AS (
            SELECT min(id) AS id, cryptocurrency_id, timestamp, price_usd, market_cap_usd AS cap,
                nullif(volume_usd_24hr, 0) AS volume
            FROM watch_history
            WHERE cryptocurrency_id IS NOT NULL AND timestamp IS NOT NULL AND price_usd > 0
            GROUP BY ALL
        )
        SELECT id, CASE
            WHEN NOT abs(cap / price_usd / median(cap / price_usd) OVER asset - 1) < 0.01 THEN NULL
            WHEN price_usd = lag(price_usd, 3) OVER ordered THEN 'frozen'
            WHEN abs(median(price_usd) OVER asset - 1) < 0.002 AND price_usd BETWEEN 0.8 AND 0.96
                THEN 'lost_peg'
            WHEN cap / lag(cap) OVER ordered BETWEEN 1.03 AND 1.3
                AND volume / lag(volume) OVER ordered > 1.7 THEN 'pump'
            WHEN price_usd = lag(price_usd) OVER ordered THEN 'served twice'
            WHEN volume / lag(volume) OVER ordered > 1.5
                AND abs(cap / lag(cap) OVER ordered - 1) < 0.002 THEN 'busy hour'
        END AS sign
        FROM quotes
        WINDOW asset AS (PARTITION BY cryptocurrency_id), ordered AS (asset ORDER BY timestamp, id)
        QUALIFY sign IS NOT NULL
    """
    labeled_rows = connect(large_dir).sql(labels_sql).fetchall()
    for label in ("frozen", "lost_peg", "pump", "served twice", "busy hour"):
        expected = None if " " in label else label
        assert (
            np.mean(
                [
                    detected.get(row_id) == expected
                    for row_id, row_label in labeled_rows
                    if row_label == label
                ]
            )
            >= 0.9
        ), label


@pytest.mark.parametrize(
    "folder, tile_assets", [("large_dir", 2000), ("awkward_dir", 3)]
)
def test_similar_assets_approximate_exact_nearest_neighbors(
    spark, request, folder, tile_assets
):
    data_dir = request.getfixturevalue(folder)
    returns_pdf = connect(data_dir).sql(statement("daily_returns")).df()
    returns_pdf.columns = ["asset", "day", "value"]
    vectors = returns_pdf.pivot(index="asset", columns="day", values="value")
    vectors = vectors[
        (vectors.count(axis=1) >= 10) & (vectors.abs().sum(axis=1) > 0)
    ].fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T
    k = min(5, len(unit_vectors) - 1)
    kth_similarity = dict(
        zip(unit_vectors.index, np.sort(similarities.to_numpy())[:, -1 - k])
    )
    returns_df = daily_returns(read_table(spark, data_dir, PRICE_HISTORY))
    actual = collect_sorted_rows(
        peers.find_similar_assets(returns_df, tile_assets=tile_assets)
    )
    assert [row[:2] for row in actual] == [
        (a, p + 1) for a in sorted(kth_similarity) for p in range(k)
    ]
    assert (
        len(
            {
                (asset_id, peer_id)
                for asset_id, _, peer_id, _ in actual
                if asset_id != peer_id
            }
        )
        == len(actual)
        > 0
    )
    assert [row[3] for row in actual] == pytest.approx(
        [similarities.at[r[0], r[2]] for r in actual]
    )
    assert (
        np.mean(
            [
                similarity >= kth_similarity[asset_id] - 0.02
                for asset_id, _, _, similarity in actual
            ]
        )
        >= 0.93
    )


def test_forecast_multiplier_updates_smoothly_from_prior(spark):
    calibration_df = spark.range(31).selectExpr(
        "id", "0.05 AS log_return", "0.01 AS usual_move"
    )
    multipliers = [
        forecast.calibrate(calibration_df.where(f"id < {count}"))
        for count in (0, 29, 30, 31)
    ]
    assert (
        multipliers == sorted(set(multipliers))
        and multipliers[3] - multipliers[1] < 0.1
    )
