"""Test quality metrics against a Python reference, and ablations against disabling each rule."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from unicodedata import category

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, md5, split

from quotelake.llm import quality_rules as rules
from quotelake.llm.documents import WHITESPACE, only
from quotelake.llm.queries import quality_verdicts
from tests.helpers import get_executed_plan
from tests.llm.corpus import WORD, documents, sort_rows, generate_text, sample_rows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_cases(spark):
    texts = [
        *(None, "", " \t\n\x0b\x0c\r", "a", "a a", "a a a", "a a a a"),
        *("a b c x a b c", "a B c a b c"),
        *("😀 é\u00a0x\u2028y\x1c\x85z\x00", "<a>|#*$%&"),
        *("x\nx\n\n\n \n \nx \nx\r\nx", "ab c d a bc d"),
        generate_text(120_000, 1) + " la" * 50_000,
    ]
    rows = [*enumerate(texts), (None, "a b"), (3, "a")]
    metrics_df = rules.compute_quality_metrics(documents(spark, rows))
    assert not any(
        node in get_executed_plan(metrics_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    actual = metrics_df.select("doc_id", *COUNTS).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )


def test_trigram_hash_collisions_are_resolved_by_comparing_words(spark):
    first_words = spark.range(400_000).select(
        md5(col("id").cast("string")).alias("word")
    )
    trigram_hash = rules._window_hashes(array("word", lit("b"), lit("c")))[0]
    hash_groups_df = first_words.groupBy(trigram_hash).agg(
        F.min("word").alias("a"), F.max("word").alias("z")
    )
    _, a, z = hash_groups_df.filter("a != z").first()
    texts = [f"{a} b c {z} b c", f"{a} b c 1 {z} b c 2 {a} b c"]
    result_df = rules.measure(documents(spark, enumerate(texts))).select(
        "doc_id", "n_repeat_words"
    )
    assert sort_rows(result_df.collect()) == [(0, 0), (1, 6)]


def test_only_trigrams_sharing_a_hash_are_sorted_by_words(spark):
    docs = documents(
        spark,
        enumerate([generate_text(500, 1), f"a b c {generate_text(500, 1)} a b c"]),
    )
    positions_df = (
        only(docs)
        .withColumn("words", split("text", " "))
        .withColumn("by_hash", rules._sort_by_hash(rules._window_hashes(col("words"))))
        .select(
            "doc_id", rules._sorted_windows(col("words"), col("by_hash"))["position"]
        )
    )
    assert sort_rows(positions_df.collect()) == [(0, []), (1, [0, 503])]


def test_letter_and_line_counts_match_reference_for_edge_cases(spark):
    def count_letters_and_lines(text: str) -> tuple[int, ...]:
        lines = [
            line.strip(WHITESPACE) for line in text.split("\n") if WORD.search(line)
        ]
        return (
            sum(category(character)[0] in "LM" for character in text),
            sum(category(character) == "Lu" for character in text),
            len(lines),
            sum(line[0] in "-*•‣◦" and line[1:2] == " " for line in lines),
            sum(line.endswith(("...", "…")) for line in lines),
        )

    # Synthetic test data.
    texts = [
        *(None, "", " \t\n\x0b\x0c\r", "abc", "ABC 123"),
        "Éé e\u0301 ǅ ʰ Ωω Жж 漢字 ا 𝐀𝐚 😀 Ⅷ Ⓐⓐ ª \u00a0\u2028\x85\x00",
        "- a\n\t• b\n- \n-\tc\n-d\n◦  e\r\nf - g\n* *",
        "a...\nb… \r\n...c\n..\n…\nd…e\n \n",
    ]
    metric_cols = (
        "n_letters",
        "n_capitals",
        "n_lines",
        "n_bullet_lines",
        "n_ellipsis_lines",
    )
    rows = [*enumerate(texts), (None, "A b"), (3, "abc")]
    actual = (
        rules.measure(documents(spark, rows)).select("doc_id", *metric_cols).collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *count_letters_and_lines(text or "")) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def ledger(spark):
    lines = [generate_text(20, seed) for seed in range(5)]
    texts = [
        generate_text(50, 1),
        generate_text(49, 1),
        f"{generate_text(15, 2)} {generate_text(30, 3)} {generate_text(15, 2)}",
        f"{generate_text(15, 2)} {generate_text(29, 3)} {generate_text(15, 2)}",
        generate_text(80, 4).upper(),
        generate_text(80, 5).replace(" ", "# "),
        "\n".join(f"- {line}" for line in lines),
        "\n".join(f" • {line}… " for line in lines),
    ]
    return rules.compute_quality_metrics(documents(spark, enumerate(texts))).cache()


def test_each_failure_sets_its_bit_and_policy_uses_only_the_bitmask(ledger):
    expected = [
        ([], True),
        (["too_short"], False),
        ([], True),
        (["repeated_phrases"], False),
        (["shouting"], False),
        (["many_symbols"], False),
        (["bullet_list"], True),
        (["bullet_list", "cut_off_lines"], False),
    ]
    actual = sorted(rules.apply_policy(ledger.select("doc_id", "failures")).collect())
    assert [(r.failures, r.kept) for r in actual] == [
        (rules.build_rule_mask(names), is_kept) for names, is_kept in expected
    ]


def test_ablations_match_policy_with_each_rule_disabled(ledger):
    policy = rules.PROSE_POLICY
    ablated_policies = [
        replace(
            policy, required=policy.required & mask, advisory=policy.advisory & mask
        )
        for mask in (~(1 << rule.bit) for rule in rules.RULES)
    ]
    keep_flags = ledger.select(
        *(p.keeps(ledger.failures) for p in (policy, *ablated_policies))
    ).collect()
    baseline_count, *ablated_counts = map(sum, zip(*keep_flags))
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(ledger).collect()
    }
    assert [ablations[rule.name].regained for rule in rules.RULES] == [
        n - baseline_count for n in ablated_counts
    ]
    assert (
        ablations["bullet_list"].failed == 2
        and ablations["bullet_list"].always_with == 0
    )
    assert ablations["cut_off_lines"].always_with == rules.build_rule_mask(
        ["bullet_list"]
    )
    transitions = rules.compare_policies(ledger, rules.BASE_POLICY, policy).collect()
    expected = [(False, False, 2), (True, False, 3), (True, True, 3)]
    assert sorted(row[:3] for row in transitions) == expected


def test_empty_input_returns_no_metrics_or_ablations(spark):
    metrics_df = rules.compute_quality_metrics(documents(spark, []))
    assert (
        metrics_df.collect() == rules.compute_rule_ablations(metrics_df).collect() == []
    )


def test_query_computes_metrics_and_keeps_high_quality_sample_documents(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = expected = expected_counts(text)
        assert results_by_id[doc_id][1:7] == (
            *expected,
            n_words < 50 or 100 * n_repeat_words > 50 * n_words,
        )
    for doc_id, quality in sample_rows(sample_dir, "labels", "doc_id", "quality"):
        assert results_by_id[doc_id].kept == (
            quality == 1 and not results_by_id[doc_id].base_failed
        )
