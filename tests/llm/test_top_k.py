"""Tests for histogram-based top-k selection against a brute-force sort of all scores."""

from __future__ import annotations

import math
import random

import duckdb
import pytest

from quotelake.llm.plain_sql import NEAREST_VECTORS
from quotelake.llm.queries import nearest_vectors
from quotelake.llm.top_k import quantise, top_k
from tests.llm.corpus import sort_rows, with_clashing_columns


def vectors(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return with_clashing_columns(df.coalesce(2))


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(rows: list[tuple]) -> list[tuple]:
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    def find_top_matches(query_id: int, query: list[int]) -> list[tuple]:
        others = [(i, v) for i, v in filter_valid(candidates) if i != query_id]
        return sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in others)[:k]

    return sort_rows(
        (query[0], rank, vec_id, -score)
        for query in filter_valid(queries)
        for rank, (score, vec_id) in enumerate(find_top_matches(*query), 1)
    )


def test_top_k_handles_ties_and_edge_cases_across_blocks(spark):
    rng = random.Random(1)
    random_rows = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(100)]
    tied_rows = [(rng.randrange(-(2**63), 2**63), [9, 9, 9, 9]) for _ in range(150)]
    edge_cases = [
        (None, [99]),
        (200, None),
        (201, [99, None]),
        (202, []),
        (203, [1] * 9),
        random_rows[0],
    ]
    candidates = random_rows + tied_rows + edge_cases
    queries = [*random_rows[:6], tied_rows[0], *edge_cases, (7, [1] * 20)]
    result_df = top_k(
        vectors(spark, queries), vectors(spark, candidates), 4, block_queries=6
    )
    assert sort_rows(result_df.collect()) == brute_force_top_k(queries, candidates, 4)


@pytest.mark.parametrize("k", [1, 10])
def test_scores_are_exact_beyond_double_precision(spark, k):
    rows = [(i, [2**30, i % 3 - 1]) for i in range(6)]
    result_df = top_k(vectors(spark, rows), vectors(spark, rows), k, bins=2**16)
    assert sort_rows(result_df.collect()) == brute_force_top_k(rows, rows, k)


def test_top_k_raises_on_score_overflow(spark):
    df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k(df, df, 1)


def test_top_k_is_empty_without_candidate_pairs(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries, candidates, 3).collect() == []


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert df.select(quantise("v")).first()[0] == [128, -1, None, None, None]


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'")
    expected = connection.sql(NEAREST_VECTORS).fetchall()
    assert sort_rows(nearest_vectors(spark, sample_dir).collect()) == sort_rows(
        expected
    )
