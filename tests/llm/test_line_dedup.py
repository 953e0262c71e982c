"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from string import ascii_letters

import pyarrow as pa
import pytest

from quotelake.llm.line_dedup import (
    LineSimilarity,
    dedup_lines,
    drop_repeated_lines,
    repeated_lines,
)
from quotelake.llm.line_shingles import compute_band_buckets, meets_jaccard_threshold
from quotelake.llm.union_find import union_find
from quotelake.llm.workspace import workspace
from tests.helpers import settings, measure_shuffle_write, get_job_stages
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    connected_components,
    generate_text,
)

parametrize_vectorised = pytest.mark.parametrize("vectorised", [False, True])


def expected_removals(rows: list[tuple]) -> list[tuple]:
    shingles_by_line = {
        (doc_id, line_number): {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for doc_id, text in rows
        for line_number, raw_line in enumerate((text or "").split("\n"))
        if (line := raw_line.strip(" \t\v\f\r"))
    }
    edges = [
        (left_key, right_key)
        for (left_key, a), (right_key, b) in combinations(shingles_by_line.items(), 2)
        if 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    roots = connected_components(shingles_by_line, edges)
    return sort_rows(
        (*line_key, *root) for line_key, root in roots.items() if line_key != root
    )


@parametrize_vectorised
def test_components_match_brute_force(spark, vectorised):
    base_line = generate_text(60, 1)
    long_line = generate_text(30_000, 2)
    chain = [generate_text(50, 3)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    lines = [
        *(replace_random_words(base_line, 1 + seed % 6, seed) for seed in range(300)),
        *chain,
        *["Subscribe to our newsletter"] * 150,
        *(generate_text(12, seed) for seed in range(1000, 1100)),
        *(
            long_line,
            replace_random_words(long_line, 200, 4),
            "",
            "short",
            "short",
            "12345678",
            "\t12345678 \r",
        ),
    ]
    random.Random(0).shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    # Use enough bands that no pair at the threshold is missed and large buckets are the norm.
    high_recall = LineSimilarity(bands=20, rows_per_band=3, vectorised=vectorised)
    result_df = repeated_lines(documents(spark, rows), high_recall)
    assert sort_rows(result_df.collect()) == expected_removals(rows)


def test_dissimilar_lines_in_large_buckets_are_not_shuffled_as_shingle_sets(spark):
    passage = generate_text(300, 0)
    rows = [(seed, f"{passage} {generate_text(80, seed)}") for seed in range(1, 201)]
    docs, actual = documents(spark, rows), []
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: actual.extend(repeated_lines(docs).collect())
    )
    assert actual == expected_removals(rows) == []
    assert 0 < shuffle_bytes < 8 * sum(len(text.encode()) for _, text in rows)


def test_task_count_stays_bounded_with_skewed_buckets(spark):
    passage = generate_text(300, 0)
    num_partitions = 32
    lines = [f"{passage} {generate_text(50, seed)}" for seed in range(1, 61)]
    rows = list(enumerate([*lines, *(f"{line}!" for line in lines[:10])]))
    aggressive_skew_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    docs, actual = documents(spark, rows), []
    with settings(spark, aggressive_skew_conf):
        stages = get_job_stages(
            spark, lambda: actual.extend(repeated_lines(docs).collect())
        )
    assert sort_rows(actual) == expected_removals(rows) and len(actual) == 10
    assert max(stage.numTasks() for stage in stages) <= 2 * num_partitions


@parametrize_vectorised
def test_repeated_shingles_count_once_per_line(spark, vectorised):
    repeated_prefix = f"{generate_text(12, 0)} " * 20
    rows = [
        (seed, repeated_prefix + generate_text(1 + seed % 4, seed))
        for seed in range(1, 41)
    ]
    high_recall = LineSimilarity(bands=20, rows_per_band=3, vectorised=vectorised)
    actual = sort_rows(repeated_lines(documents(spark, rows), high_recall).collect())
    assert actual == expected_removals(rows) and 0 < len(actual) < len(rows) - 1


@parametrize_vectorised
def test_default_bands_have_high_recall_near_threshold(spark, vectorised):
    originals = [generate_text(60, seed) for seed in range(300)]
    rows = [
        (i, f"{line}\n{replace_random_words(line, 3, i)}")
        for i, line in enumerate(originals)
    ]
    expected = {removal for row in rows for removal in expected_removals([row])}
    similarity = LineSimilarity(vectorised=vectorised)
    actual = set(
        map(tuple, repeated_lines(documents(spark, rows), similarity).collect())
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 200
    assert LineSimilarity().recall(0.8) > 0.99


@parametrize_vectorised
@pytest.mark.parametrize("bands", [12, 20])
def test_recall_is_high_for_short_lines_near_threshold(spark, vectorised, bands):
    rng = random.Random(0)
    lengths = range(11, 26)
    lines_per_length = 400
    lines = [
        "".join(rng.choices(ascii_letters, k=n))
        for n in lengths
        for _ in range(lines_per_length)
    ]
    # Append as many characters as possible while keeping the similarity at or above 0.8.
    near_duplicates = [line + "1234"[: (len(line) - 7) // 4] for line in lines]
    rows = list(enumerate(map("\n".join, zip(lines, near_duplicates))))
    expected = {removal for row in rows for removal in expected_removals([row])}
    similarity = LineSimilarity(bands=bands, vectorised=vectorised)
    actual = set(
        map(tuple, repeated_lines(documents(spark, rows), similarity).collect())
    )
    assert actual <= expected and len(expected) == len(rows)
    assert len(actual) >= (similarity.recall(0.8) - 0.01) * len(expected)
    matches_by_length = Counter(len(lines[doc_id]) for doc_id, *_ in actual)
    assert (
        min(matches_by_length[length] for length in lengths) >= 0.96 * lines_per_length
    )


@parametrize_vectorised
def test_deduplicates_short_lines_and_keeps_blank_lines(spark, vectorised):
    # Synthetic navigation menus.
    rows = [
        (1, "Home\n\nSign in\n|\n語\n|"),
        (2, " Home\r\n\n \t\nSign in\nhome\nHome\0\nSign in!\n語\n \t"),
    ]
    result_df = dedup_lines(
        documents(spark, rows), LineSimilarity(vectorised=vectorised)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "Home\n\nSign in\n|\n語", [5]),
        (2, "\n \t\nhome\nHome\0\nSign in!\n \t", [0, 3, 7]),
    ]


@parametrize_vectorised
def test_dedup_preserves_other_lines_and_columns_for_edge_cases(
    spark, oversized, vectorised
):
    footer = "All rights reserved by the made-up press, 2024"
    body = generate_text(9, 1)
    rows = [
        (None, f"{footer}\nanonymous text"),
        (2, f"{body}\n\n{footer[:-1]}5\nend\n{body}\n"),
        *[(1, f"end\n{footer}")] * 2,
        (3, f"{footer}\n \n{body}"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs, LineSimilarity(vectorised=vectorised))
    assert deduped_df.columns == docs.columns
    actual = deduped_df.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [(None, "anonymous text"), (2, f"{body}\n\n"), *rows[2:4], (4, None), (5, "")]
    )
    assert {row[2:] for row in actual} == {docs.first()[2:]}


@parametrize_vectorised
def test_empty_input_returns_no_rows(spark, vectorised):
    assert (
        dedup_lines(
            documents(spark, []), LineSimilarity(vectorised=vectorised)
        ).collect()
        == []
    )


@pytest.mark.parametrize("chars", [1, 3, 8, 9])
def test_batched_jaccard_matches_python_sets_for_any_shingle_length(chars):
    def get_shingles(line: str) -> set[bytes]:
        encoded = line.encode("utf-16-le")
        return {
            encoded[i : i + 2 * chars]
            for i in range(0, len(encoded) - 2 * chars + 1, 2)
        }

    rng = random.Random(chars)
    left = ["".join(rng.choices("ab\0é語\U0001f600", k=9 + i % 40)) for i in range(400)]
    right = [line + "xyz"[: i % 4] * (1 + i % 3) for i, line in enumerate(left)]
    set_pairs = zip(map(get_shingles, left), map(get_shingles, right))
    expected = [100 * len(a & b) >= 80 * len(a | b) for a, b in set_pairs]
    assert (
        meets_jaccard_threshold(pa.array(left), pa.array(right), chars, 80).to_pylist()
        == expected
    )
    assert set(expected) == {False, True}


def test_band_buckets_are_independent_of_batching():
    def get_buckets(lines: list[str]) -> list[list[int]]:
        band_starts = LineSimilarity().band_starts
        return compute_band_buckets(
            pa.array(lines, pa.string()), 8, 6, band_starts, 5
        ).to_pylist()

    lines = ["12345678", *(generate_text(5 + i % 50, i) for i in range(300))]
    assert get_buckets(lines) == [get_buckets([line])[0] for line in lines]
    assert get_buckets([]) == []


def test_union_find_handles_long_paths_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (-1, -2),
    ]
    with workspace(spark, "test") as temp_workspace:
        actual = union_find(
            spark.createDataFrame(edges, "a long, b long"), temp_workspace
        ).collect()
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(expected.items())
