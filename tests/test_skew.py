"""Tests that skew-aware operators match brute-force results and distribute work across tasks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from quotelake.operators import ordered
from quotelake.operators.components import connected_components
from quotelake.operators.joins import join_as_of, join_lookup, join_skewed
from quotelake.operators.ordered import OrderedGroups
from tests.helpers import (
    collect_as_dict,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("oversized")


def skewed_rows(seed: int, count: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 5 + [f"k{n}" for n in range(15)]
    return [
        (rng.choice(keys), rng.randrange(12), n, rng.randrange(-50, 50))
        for n in range(count)
    ]


def create_skew_df(spark, rows):
    return spark.createDataFrame(rows, "key string, time int, id int, value int")


def test_window_functions_match_python_reference(spark, either_way):
    rows, value_col = skewed_rows(0), col("value")
    groups = OrderedGroups(create_skew_df(spark, rows), ["key"], ["time", "id"])
    columns = {
        "place": ordered.row_number(),
        "total": ordered.running_sum(value_col),
        "peak": ordered.running_max(value_col),
        "last_high": ordered.last_non_null(when(value_col > 40, value_col)),
        "earlier": ordered.previous_row("value"),
        "later": ordered.next_value(value_col),
    }
    expected_scan, expected_lags = [], []
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), *row[1:3]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        ids, values = zip(*(row[2:] for row in group))
        for n, row_id in enumerate(ids, start=1):
            prefix = values[:n]
            last_high = next((v for v in reversed(prefix) if v > 40), None)
            next_value = values[n] if n < len(values) else None
            expected_scan.append(
                (
                    row_id,
                    n,
                    sum(prefix),
                    max(prefix),
                    last_high,
                    prefix[-2:-1] or None,
                    next_value,
                )
            )
            expected_lags.append(
                (row_id, *[*reversed(prefix[:-1]), None, None, None][:3])
            )
    assert collect_sorted_rows(groups.scan(**columns), "id", *columns) == sorted(
        expected_scan
    )
    assert collect_sorted_rows(
        groups.lags(value_col, ["a", "b", "c"]), "id", "a", "b", "c"
    ) == sorted(expected_lags)


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    df = spark.range(90_000).selectExpr(
        "id",
        "if(id < 30000, 'hot', string(id DIV 10)) AS key",
        "TIMESTAMP_NTZ '2025-03-31 12:00:00.123456' AS time",
    )
    slice_row_number = ordered.row_number()._replace(resume=lambda local, offset: local)
    with settings(spark, {ordered.MIN_SLICE_ROWS_SETTING: "2000"}):
        numbered_df = OrderedGroups(df, ["key"], ["time", "id"]).scan(
            in_slice=slice_row_number, in_group=ordered.row_number()
        )
    largest_slice, largest_group = numbered_df.agg(
        F.max("in_slice"), F.max("in_group")
    ).first()
    assert largest_group == 30_000
    assert largest_slice < 4_500


def test_global_row_numbering_avoids_single_partition(spark, oversized):
    numbered_df = ordered.with_row_number(spark.range(500), "number", [-col("id")])
    assert (
        "SinglePartition"
        not in get_executed_plan(numbered_df).split("BroadcastExchange")[0]
    )
    assert collect_as_dict(numbered_df, "id", "number") == {
        n: 500 - n for n in range(500)
    }


def test_merged_rows_are_numbered_sequentially_across_partitions(spark):
    for duplicate_count in (0, 200_000):
        df = spark.range(-duplicate_count, 150_000).selectExpr(
            "-greatest(id, 0) AS key"
        )
        partitioned = ordered.merge_range_partitioned(
            df, ["key"], lambda input_df: input_df.distinct()
        )
        numbered_df, count = ordered.number_partitioned_rows(
            partitioned, "number", ["key"]
        )
        assert count == numbered_df.filter("number = key + 150000").count() == 150_000
        partition_sizes = [
            row["count"]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_way, how):
    facts_df = create_skew_df(spark, skewed_rows(1))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k3", 2), ("unused", 3)], "key string, extra int"
    )
    joined_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        join_skewed(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, either_way):
    left_rows, right_rows = (
        [row for row in skewed_rows(seed, 150) if row[0]] for seed in (2, 3)
    )
    order_by = (col("time"), col("id"))
    input_dfs = create_skew_df(spark, left_rows), create_skew_df(spark, right_rows)
    joined_df = join_as_of(*input_dfs, ["key"], order_by, order_by, ["id"])
    expected = {
        row_id: max(
            (r[1:3] for r in right_rows if r[0] == key and r[1] <= time),
            default=(0, None),
        )[1]
        for key, time, row_id, _ in left_rows
    }
    assert collect_as_dict(joined_df, "id", "match.id") == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark, either_way):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        (-1, -1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    expected = {
        n: min(component)
        for component in (chain, star, pair)
        for n in component
        if n != min(component)
    }
    assert collect_as_dict(components_df, "node", "root") == expected
