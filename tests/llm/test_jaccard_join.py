"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.count_tree import CountTree
from quotelake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from quotelake.llm.queries import near_duplicate_classes
from quotelake.llm.shingle_sets import ShingleSimilarity, shingle_sets
from tests.llm.corpus import (
    WORD,
    documents,
    replace_random_words,
    sort_rows,
    connected_components,
    generate_text,
    sample_rows,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall((text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def brute_force_similar_pairs(
    rows: list[tuple], width: int, percent: int
) -> list[tuple[int, int]]:
    sets = [shingles(text, width) for _, text in rows]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        if 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]


def expected_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    edges = brute_force_similar_pairs(rows, width, percent)
    roots = connected_components(range(len(rows)), edges)
    degree = Counter(node for edge in edges for node in edge)
    return sort_rows(
        (doc_id, len(shingles(text, width)), rows[roots[i]][0], degree[i])
        for i, (doc_id, text) in enumerate(rows)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_text = generate_text(200, 1)
    passage = generate_text(80, 2)
    long_text = generate_text(60_000, 3)
    prefix_words = generate_text(400, 4).split(" ")
    texts = [
        *(replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(60)),
        *[base_text] * 20,
        *(
            f"{passage} {generate_text(2 + seed % 14, 100 + seed)}"
            for seed in range(40)
        ),
        # Prefixes of one text form chains through every level, with pairs exactly at the threshold.
        *(
            " ".join(prefix_words[:size])
            for size in (*range(1, 70), *range(70, 400, 7))
        ),
        *(
            long_text,
            replace_random_words(long_text, 300, 5),
            replace_random_words(long_text, 9000, 6),
        ),
        *(
            None,
            "",
            " \t\n",
            "One two",
            "one\x0bTWO ",
            "É",
            "é",
            "a\u00a0b",
            "ha " * 50,
            "ha " * 9,
        ),
    ]
    numbered_rows = list(enumerate(reversed(texts), -5))
    return [
        *numbered_rows,
        (None, base_text),
        (None, "alone"),
        *[(900, passage.upper())] * 2,
        (900, "x"),
    ]


@pytest.mark.parametrize("width, percent, tree_bytes", [(3, 90, 2**22), (5, 80, 2**16)])
def test_components_match_brute_force(spark, rows, width, percent, tree_bytes):
    similarity = ShingleSimilarity(width, percent)
    result_df = find_similarity_components(
        documents(spark, rows), similarity, tree_bytes
    )
    assert sort_rows(result_df.collect()) == expected_clusters(rows, width, percent)


def test_similar_pairs_of_distinct_sets_are_emitted_once(spark, rows, oversized):
    distinct_rows = list(
        enumerate({shingles(text, 2): text for _, text in rows[20:]}.values())
    )
    result = find_similar_pairs(
        documents(spark, distinct_rows), ShingleSimilarity(2, 60), 2**17
    )
    doc_id_by_set = {row.set_id: row.doc_id for row in result.members.collect()}
    actual = [
        tuple(sorted((doc_id_by_set[r.set_a], doc_id_by_set[r.set_b])))
        for r in result.pairs.collect()
    ]
    assert sorted(actual) == brute_force_similar_pairs(distinct_rows, 2, 60)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (2, text),
        (1, replace_random_words(text, 1, 0)),
        (None, text),
        (3, other_text),
        (3, other_text),
        (4, None),
    ]
    docs = documents(spark, [*rows, (5, ""), (6, "")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[0] for row in deduped_df.collect()) == [1, 3, 4, 5, 6]
    assert deduped_df.first()[2:] == docs.first()[2:]


def test_skipping_intra_component_tiles_does_not_change_dedup_result(spark, rows):
    deduped_df = drop_near_duplicates(
        documents(spark, rows), ShingleSimilarity(3, 90), 2**15
    )
    component_ids = {component for _, _, component, _ in expected_clusters(rows, 3, 90)}
    # Two unrelated texts share doc_id 900.
    assert Counter(row[0] for row in deduped_df.collect()) == Counter(
        [*component_ids, 900]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = expected_clusters(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert sort_rows(near_duplicate_classes(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("count", [1, 4, 5, 333])
def test_count_tree_candidates_match_brute_force(count):
    points = np.random.default_rng(count).integers(1, 9, (count, 6))
    pairs = points[:, None], points[None]
    meets_threshold = 100 * np.minimum(*pairs).sum(axis=2) >= 80 * np.maximum(
        *pairs
    ).sum(axis=2)
    assert sorted(zip(*CountTree(points).candidates(points, 80))) == list(
        zip(*np.nonzero(meets_threshold))
    )


@pytest.mark.parametrize("texts", [[], [None], ["", " "], ["a"], ["a b", "c"]])
def test_handles_batches_shorter_than_shingle_width(texts):
    sizes = [
        len(shingle_set)
        for shingle_set in shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    assert sizes == [len(shingles(text, 5)) for text in texts]
