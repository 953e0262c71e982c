"""Tests for column expressions, using exact Python arithmetic as the reference."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from quotelake.functions import bands, clock
from quotelake.functions.decimals import rounded_mean, rounded_ratio
from quotelake.functions.moments import correlation, power_sums, with_price_stats
from quotelake.functions.parsing import parse_decimal, parse_integer, sign_of
from quotelake.sources.schemas import PRICE_TYPE, TIME_TYPE, Table
from tests.helpers import create_df, collect_as_dict


def create_values_df(spark, columns: dict[str, str], rows):
    return create_df(
        spark, Table("values", "", columns), [dict(zip(columns, row)) for row in rows]
    )


def evaluate(spark, data_type: str, values, expression) -> dict:
    df = create_values_df(spark, {"value": data_type}, [(value,) for value in values])
    return collect_as_dict(df.withColumn("result", expression), "value", "result")


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
@pytest.mark.parametrize("scale", [2, 4, 8])
def test_ratio_avoids_double_rounding_for_large_counts(spark, scale, mode):
    unit = Decimal(1).scaleb(-scale)
    epsilon = Decimal("1e-8")
    cases = [
        (
            (sign * (steps + Decimal("0.5")) * unit * count).quantize(epsilon)
            + offset * epsilon,
            count,
        )
        for count in (1, 2, 7, 20_002, 2 * 10**12)
        for steps in (0, 1, 2, 99_999)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    ratio = rounded_ratio(
        col("total"), col("n"), 20, scale, half_even=mode == ROUND_HALF_EVEN
    )
    df = create_values_df(spark, {"total": "decimal(30,8)", "n": "bigint"}, cases)
    with localcontext() as context:
        context.prec = 60
        for total, count, result in df.select("*", ratio).collect():
            assert result == (total / count).quantize(unit, mode), (total, count)


def test_mean_of_all_null_column_is_null(spark):
    df = create_values_df(spark, {"value": PRICE_TYPE}, [(None,)])
    assert df.agg(rounded_mean("value", 20, 4)).first()[0] is None


def test_stddev_avoids_catastrophic_cancellation(spark):
    rng = random.Random(0)
    series = {
        "constant": ["0.1"] * 7,
        "constant and huge": ["999999999999.99999999"] * 7,
        "one unit apart and huge": ["999999999999.99999999", "999999999999.99999998"]
        * 3,
        "either side of a hundred": ["99.99999999", "100", "100.00000001"],
        "the whole range": [
            "-999999999999.99999999",
            "0.00000001",
            "999999999999.99999999",
        ],
        "ordinary": [f"{rng.uniform(40_000, 60_000):.8f}" for _ in range(200)],
    }
    rows = [
        (name, value) for name, values in series.items() for value in [*values, None]
    ]
    prices_df = create_values_df(
        spark, {"name": "string", "price": PRICE_TYPE}, rows
    ).repartition(5)
    for row in with_price_stats(
        prices_df.groupBy("name").agg(*power_sums(col("price")))
    ).collect():
        exact_prices = [Fraction(value) for value in series[row.name]]
        assert math.isclose(
            row.price_deviation, statistics.stdev(exact_prices), rel_tol=1e-14
        ), row.name
        assert math.isclose(
            row.price_mean, statistics.mean(exact_prices), rel_tol=1e-14
        )


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (9.0, None)], 1.0),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (5.0, None)], None),
        ([(1.0, 1.0)], None),
    ],
)
def test_correlation_is_null_for_a_constant_series(spark, points, expected):
    df = create_values_df(spark, {"x": "double", "y": "double"}, points).repartition(3)
    assert df.agg(correlation(col("x"), col("y"))).first()[0] == pytest.approx(expected)


def test_parse_decimal_rounds_exactly_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "0": "0",
        " +1e3 ": "1000",
        ".5": "0.5",
        "5.": "5",
        "0.123456785": "0.12345679",
        "-0.123456785": "-0.12345679",
        "0.1234567849999999999999999999999999999999999999": "0.12345678",
        "999999999999.999999994": "999999999999.99999999",
        "0" * 60 + "7": "7",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1,204.5",
        "4%",
        "1d",
        "0x10",
        "1\n",
        "\t1",
        "١",
        "1e",
    ]
    invalid_inputs += [
        "999999999999.999999995",
        "1e12",
        "1e999999999",
        "1e99999999999999999999",
    ]
    parsed = evaluate(
        spark,
        "string",
        [*valid_cases, *invalid_inputs],
        parse_decimal(col("value"), PRICE_TYPE),
    )
    assert parsed == {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)


def test_parse_integer_accepts_only_32_bit_integers(spark):
    expected = {
        " 7 ": 7,
        "+007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
    }
    assert evaluate(spark, "string", expected, parse_integer(col("value"))) == expected


def test_sign_is_computed_before_rounding(spark):
    expected = {"0.000001": 1, " -1e-400": -1, "-0.00": 0, "0e5": 0, "": 0, None: 0}
    assert evaluate(spark, "string", expected, sign_of(col("value"))) == expected


def test_boundary_values_map_to_less_extreme_band(spark):
    expected = {
        5.1: "surging",
        5.0: "rising",
        0.0: "flat",
        -5.0: "flat",
        -5.1: "falling",
    }
    label = bands.SYMBOL_TREND.label(col("value"))
    assert evaluate(spark, "double", [*expected, None], label) == expected | {
        None: "flat"
    }


def test_time_arithmetic_ignores_session_timezone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    timestamps = [dst_gap_timestamp, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    expected_micros = {
        ts: (ts - datetime(1970, 1, 1)) // clock.MICROSECOND for ts in timestamps
    }
    assert (
        evaluate(spark, TIME_TYPE, timestamps, clock.epoch_micros("value"))
        == expected_micros
    )
    buckets = evaluate(
        spark,
        TIME_TYPE,
        timestamps,
        clock.time_bucket_start("value", timedelta(hours=6)),
    )
    assert [buckets[ts] for ts in timestamps] == [
        datetime(2025, 3, 9),
        datetime(1969, 12, 31, 18),
    ]


def test_period_detects_overlapping_and_fully_covered_dates():
    period = clock.last_days(datetime(2025, 3, 31, 18), 2)
    days = [date(2025, 3, 28) + timedelta(days=n) for n in range(5)]
    assert [period.touches(day) for day in days] == [False, True, True, True, False]
    assert [period.covers(day) for day in days] == [False, False, True, False, False]


def test_timestamp_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="naive"):
        clock.timestamp(datetime(2025, 1, 1, tzinfo=timezone.utc))
