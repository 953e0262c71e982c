"""Test the factorisation machine against a pairwise sum, and the classifier on held-out rows."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest

from quotelake.llm.factorisation_machine import FactorisationMachine, SparseRows
from quotelake.llm.quality_classifier import QualityClassifier
from quotelake.llm.queries import quality_scores
from tests.llm.corpus import documents, sort_rows, generate_text, sample_rows


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)) / 2)
    features = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    terms = list(zip(model.factors[features], values))
    pairwise_sum = sum(u @ v * x * y for (u, x), (v, y) in combinations(terms, 2))
    logits = np.array([0.3, 0.3 + model.weights[features] @ values + pairwise_sum, 0.3])
    actual = model.probabilities(SparseRows(np.array([0, 0, 4, 4]), features, values))
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_interactions_between_words_and_metadata(spark):
    rows = [
        (i, ["alpha", "omega"][i % 2], ["web", None][i // 2 % 2]) for i in range(40)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, channel string"
    ).coalesce(1)
    xor_labels = [(i, (i ^ i // 2) % 2) for i in range(40)]
    classifier = QualityClassifier.fit(docs, labels(spark, xor_labels), ["channel"])
    scores = sorted(classifier.score(docs).collect())
    assert [(doc_id, round(score)) for doc_id, score in scores] == xor_labels


def test_scores_and_filters_edge_cases_preserving_columns(spark):
    good_rows = [(i, generate_text(20 + 5 * i, i)) for i in range(40)]
    spam_rows = [
        (i, generate_text(5 * i - 180, i).replace(" ", "$$$ ")) for i in range(40, 80)
    ]
    label_rows = [(i, int(i < 40)) for i in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 0),
    ]
    classifier = QualityClassifier.fit(
        documents(spark, good_rows + spam_rows + good_rows), labels(spark, label_rows)
    )
    unseen_text = generate_text(90, 99)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(200_000, 98)),
        *[(None, unseen_text)] * 2,
    ]
    rows.append((4, "$$$ buy$$$ " * 30))
    docs = documents(spark, rows)
    scores = sort_rows(classifier.score(docs).collect())
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[1][1] and scores[4] == scores[5]
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert sort_rows(row[:2] for row in filtered_df.collect() if row[1]) == sort_rows(
        rows[2:5]
    )
    assert classifier.score(documents(spark, [])).collect() == []


def test_training_sample_respects_limits_and_untrained_model_scores_one_half(spark):
    docs = documents(spark, [(i, f"word{i}") for i in range(30)])
    labels_df = labels(spark, [(i, i % 2) for i in range(30)])
    row_limited_model = QualityClassifier.fit(docs, labels_df, max_rows=5).model
    assert 5 <= np.count_nonzero(row_limited_model.weights) <= 5 + 12
    untrained = QualityClassifier.fit(docs, labels_df, max_values=3)
    assert {row.score for row in untrained.score(docs).collect()} == {0.5}
    assert not QualityClassifier.fit(
        documents(spark, []), labels(spark, [])
    ).model.weights.any()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert len(results_by_id) == len(sample_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in results_by_id.items()
    )
    label_rows = sample_rows(sample_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        predictions = [
            results_by_id[doc_id].predicted
            for doc_id, q in label_rows
            if q == quality and results_by_id[doc_id].held_out
        ]
        assert predictions.count(quality) >= 0.95 * len(predictions) > 0
