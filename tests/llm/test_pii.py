"""Test PII detection against reference regexes, and obfuscated PII against known offsets.

All addresses and numbers are synthetic.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.pii import KINDS, find_pii, redact_pii, find_spans
from quotelake.llm.queries import personal_data_spans
from tests.llm.corpus import documents, sort_rows, sample_rows

OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] com"),
    ("email", "jo(AT)mail.example.org"),
    ("email", "jo at example dot com"),
    ("email", "jo DOT doe AT example DOT co DOT uk"),
    ("email", "j\u043e＠\u0435xample．com"),
    ("email", "jo\u200b&#64;exam\u00adple.com"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192[.]0[.]2[.]1"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four" + " one" * 15),
    ("card", "4111-1111-1111-111 ONE"),
    ("phone", "plus one five five five zero one zero zero one nine nine"),
    ("phone", "+١ ٥٥٥ ٠١٠ ٠١٩٩"),
]
NON_PII_TEXTS = [
    "We met at noon. Look at example.com or stay at home, one or two days.",
    "The dot product of someone's ninety tones, plus 5, at 3 dot 14.",
    "Он сказал: привет. 5 apples @ 2.50 each, build 1.2.3, ref 4111 1111 1111 1112",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits: list[int]) -> bool:
        weighted_digits = "".join(
            str(n * (1 + i % 2)) for i, n in enumerate(reversed(digits))
        )
        return sum(map(int, weighted_digits)) % 10 == 0

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(extract_digits(s)) <= 15),
    ]
    matches = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(KINDS[kind_index], start, end) for start, kind_index, end in matches]


FRAGMENTS = [*"a@._-+ (é1", "b.c", "@x.y", "0.0", "255.", "256.", "0007"]
FRAGMENTS += ["4111111111111111", "+1 555"]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=16).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    prefix = "😀 \u200bTwo, three words (dot) first: "
    expected_span = (kind, len(prefix), len(prefix) + len(disguise), True)
    assert find_spans(f"{prefix}{disguise}; that is all") == [expected_span]


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_has_no_spans(text):
    assert find_spans(text) == []


def test_find_pii_matches_find_spans_for_edge_cases(spark):
    long_text = (
        "x" * 500_000
        + " "
        + "1" * 200_000
        + ".1.1.1 "
        + "a@" * 100_000
        + " jo@example.com"
    )
    texts = [
        None,
        "",
        long_text,
        *NON_PII_TEXTS,
        *(obfuscated for _, obfuscated in OBFUSCATED_PII),
    ]
    rows = [*enumerate(texts), *[(None, "10.0.0.1")] * 2]
    actual = find_pii(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows(
        (doc_id, list(map(tuple, find_spans(text or "")))) for doc_id, text in rows
    )


def test_redaction_changes_only_pii_spans(spark):
    cases = {
        None: None,
        "": "",
        NON_PII_TEXTS[0]: NON_PII_TEXTS[0],
        "é jo@10.0.0.1, +1 (555) 010-0199.\nj\u043eann@example.com!": (
            "é [EMAIL], [PHONE].\n[EMAIL]!"
        ),
    }
    docs = documents(spark, enumerate(cases))
    redacted_df = redact_pii(docs)
    passthrough_values = docs.first()[2:]
    assert redacted_df.columns == docs.columns
    expected = [(*row, *passthrough_values) for row in enumerate(cases.values())]
    assert sort_rows(redacted_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert find_pii(empty_df).collect() == redact_pii(empty_df).collect() == []


def test_query_matches_reference_spans_on_sample(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(text)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return doc_id, *map(serialized_spans.count, KINDS), digest, serialized_spans

    expected = [
        build_expected_row(*row)
        for row in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(personal_data_spans(spark, sample_dir).collect()) == sort_rows(
        expected
    )
