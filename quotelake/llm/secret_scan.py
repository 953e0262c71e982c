"""Scan a corpus for credentials using a trigram index. No Python code runs on executors.

Each rule's pattern is compiled to a Boolean trigram query. The index returns the candidate
documents for that query, and the regex runs only on those. A pattern with no required trigrams
falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quotelake.llm.trigram_index import TrigramIndex
from quotelake.llm.trigram_query import MATCH_ALL, build_trigram_query
from quotelake.llm.workspace import workspace
from quotelake.operators.selection import union_by_name
from quotelake.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    The pattern must use syntax common to Java and Python and must never match the empty string.
    Matches are found left to right without overlap. A match whose ``value_group`` has fewer than
    ``min_value_chars`` characters is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_chars: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    # This rule runs on every document, and Java matches enumerated characters faster than ranges.
    SecretRule("hex", r"[0123456789abcdef]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    SecretRule("url_password", r"://[A-Za-z0-9._%+-]+:[^\s/@:]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Index the documents, ``scan`` them once, and discard the index."""
    with workspace(docs.sparkSession, "secret-scan") as scratch:
        return materialize(scan(TrigramIndex.build(docs, scratch.folder), rules))


def scan(index: TrigramIndex, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the matched ``spans`` of ``(kind, start, end)`` for each indexed row.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule order. Null and empty texts have no spans, and long texts are never truncated.
    Duplicate rows and null ids are kept, extra columns are ignored, and empty input returns no
    rows.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_ids = [rule_id for rule_id, query in queries.items() if query != MATCH_ALL]
    match_dfs = []
    if indexed_ids:
        candidates = index.candidates([queries[rule_id] for rule_id in indexed_ids])
        indexed_flags = {
            rule_id: col("satisfies")[i] for i, rule_id in enumerate(indexed_ids)
        }
        match_dfs.append(_find_matches(candidates, rules, indexed_flags))
    if full_scan_flags := {
        rule_id: lit(True) for rule_id in queries if rule_id not in indexed_ids
    }:
        match_dfs.append(_find_matches(index.documents, rules, full_scan_flags))
    kinds = array(*(lit(rule.kind) for rule in rules))
    spans = transform(
        coalesce("located", array()),
        lambda span: struct(
            kinds[span["rule"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end")),
        ),
    )
    joined_df = index.documents.drop("text").join(
        _with_match_offsets(union_by_name(*match_dfs)), "slot", "left"
    )
    return joined_df.select("doc_id", spans.alias("spans"))


def _find_matches(
    docs: DataFrame, rules: Sequence[SecretRule], rule_flags: dict[int, Column]
) -> DataFrame:
    """Return a row per match of each flagged rule, with its ``length`` and preceding ``gap``."""

    def match_rule(rule_id: int) -> Column:
        rule, text = rules[rule_id], col("text")
        pattern = lit(rule.pattern)
        parts = arrays_zip(
            split(text, pattern).alias("gap"),
            regexp_extract_all(text, pattern, 0).alias("whole"),
            regexp_extract_all(text, pattern, rule.value_group).alias("value"),
        )
        matches = transform(
            parts,
            lambda part, i: struct(
                lit(rule_id).alias("rule"),
                i.alias("ordinal"),
                length(part["gap"]).alias("gap"),
                length(part["whole"]).alias("length"),
                (length(part["value"]) >= rule.min_value_chars).alias("valid"),
            ),
        )
        return when(rule_flags[rule_id] & text.rlike(rule.pattern), matches).otherwise(
            array()
        )

    return docs.select("slot", inline(concat(*map(match_rule, rule_flags))))


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Compute each document's match offsets from a running sum of gaps and lengths.

    Each group is a single document, so its size is bounded by the text length.
    """
    running_window = Window.partitionBy("slot", "rule").orderBy("ordinal")
    return (
        matches.repartition("slot")
        .withColumn("end", F.sum(col("gap") + col("length")).over(running_window))
        .filter("valid")
        .withColumn("start", col("end") - col("length"))
        .groupBy("slot")
        .agg(sort_array(collect_list(struct("start", "rule", "end"))).alias("located"))
    )
