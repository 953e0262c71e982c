"""Test indexed secret scanning against a full regex scan. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.queries import secret_spans
from quotelake.llm.secret_scan import RULES, SecretRule, find_secrets, scan
from quotelake.llm.trigram_index import TrigramIndex
from quotelake.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.llm.corpus import documents, sort_rows, generate_text, sample_rows


def full_scan(text: str | None) -> list[tuple]:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_value_chars
    )
    return [(RULES[rule_index].kind, start, end) for start, rule_index, end in matches]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(t, text) for t in query.terms
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z0-9]+", all_of(["aki", "kia"])),
        ("abc.*(def|ghi)", all_of(["abc", any_of(["def", "ghi"])])),
        ("ab[cd]", any_of(["abc", "abd"])),
        ("x{5}", "xxx"),
        *(
            (pattern, MATCH_ALL)
            for pattern in ("[0-9a-f]{24,}", "abc|d", "(abc)*", r"\p{L}abc")
        ),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


REPEATS = st.sampled_from(["?", "*", "+", "{2}", "{2,5}", "{4}"])
PATTERNS = st.recursive(
    st.sampled_from(["a", "bA", "abb", "[ab]", "[^a]", ".", "é", r"\b", "(?=a)"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds("(?:{}){}".format, inner, REPEATS),
    ),
    max_leaves=7,
)
TEXTS = ["".join(random.Random(seed).choices("aabbAé ", k=10)) for seed in range(300)]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0])
        for text in TEXTS
        if (match := re.search(pattern, text))
    )


def test_spans_match_full_scan_for_edge_cases(spark):
    texts = [
        *(None, "", "ab", "token:token:abcdefg"),
        *('Api_Key\' : "abc12" apikey=abc123', "secret\t=abcdefg"),
        *(
            "😀İß PASSWD=hunter22",
            "toKen=abcdef toKen=abcdef",
            "f" * 23,
            "AKIA" + "A" * 15,
        ),
        "AKIA"
        + "0" * 30
        + " ghp_"
        + "x" * 36
        + " xoxb-"
        + "1" * 12
        + " sk_live_"
        + "y" * 20,
        "-----BEGIN RSA PRIVATE KEY----- AIza"
        + "z" * 35
        + " eyJa.eyJb.c ftp://me:sesame@host",
        generate_text(100_000, 1) + " password=abcdef" * 5000 + "a" * 100_000,
    ]
    rows = [*enumerate(texts * 2), *[(None, texts[6])] * 150]
    actual = find_secrets(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows((doc_id, full_scan(text)) for doc_id, text in rows)
    assert {span.kind for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_persisted_index_prunes_candidates_for_new_rules(spark, tmp_path):
    rows = [(i, generate_text(20, i)) for i in range(200)] + [
        (200, "an ACME-77"),
        (201, "acm cme me-"),
    ]
    TrigramIndex.build(documents(spark, rows), str(tmp_path))
    index = TrigramIndex(spark, str(tmp_path))
    rule = SecretRule("acme", "ACME-[0-9]+")
    candidates = index.candidates([build_trigram_query(rule.pattern)])
    assert sorted(row.doc_id for row in candidates.collect()) == [200, 201]
    (hit,) = scan(index, [rule]).filter("size(spans) > 0").collect()
    assert (hit.doc_id, tuple(hit.spans[0])) == (200, ("acme", 3, 10))


def test_index_stores_one_posting_row_per_trigram_per_256_documents(spark, tmp_path):
    matching_ids = [0, 63, 64, 127, 128, 191, 192, 255, 256, 511]
    rows = [(i, "ABCDE" if i in matching_ids else "abcd") for i in range(512)]
    index = TrigramIndex.build(documents(spark, rows).coalesce(1), str(tmp_path))
    assert index.postings.count() == 2 * len(["abc", "bcd", "cde"])
    assert (
        sorted(row.doc_id for row in index.candidates(["cde"]).collect())
        == matching_ids
    )
    assert index.candidates([all_of(["abc", "bcd"])]).count() == len(rows)


def test_null_and_duplicate_rows_get_correct_spans_across_blocks(spark):
    texts = [
        None,
        "",
        "token=abcdef",
        "/0123456789abcdef01234567g",
        "0123456789ABCDEF" * 2,
    ]
    rows = [(i % 7 or None, texts[i % len(texts)]) for i in range(700)]
    actual = find_secrets(documents(spark, rows)).collect()
    expected_spans = {texts[2]: [("assign", 0, 12)], texts[3]: [("hex", 1, 25)]}
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows((doc_id, expected_spans.get(text, [])) for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_query_matches_full_scan_on_sample(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in full_scan(text)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return (
            doc_id,
            *map(serialized_spans.count, ("assign", "access", "hex")),
            digest,
            serialized_spans,
        )

    expected = [
        build_expected_row(*row)
        for row in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(secret_spans(spark, sample_dir).collect()) == sort_rows(expected)
