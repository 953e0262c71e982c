"""Heuristic quality rules with failures recorded as a bitmask. No Python runs on executors.

Scanning the text is the expensive step, so it happens once: ``compute_quality_metrics`` computes
each document's metrics and sets one bit per failed rule. Persist this metrics table. A ``Policy``
defines which failures filter a document out, and both applying a policy and computing per-rule
ablations need only bitwise operations on that table.

Words are delimited by ASCII whitespace and lines by ``\\n``. No rule depends on the vocabulary of
a particular language.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    btrim,
    col,
    count,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from quotelake.llm.documents import WHITESPACE, only, text_or_empty

WINDOW_WORDS = 3
_WORD_FIELDS = tuple(f"word{i}" for i in range(WINDOW_WORDS))
_BULLETS = "-*•‣◦"

# Whitespace and non-uppercase letters make up most prose and are in no counted character class.
_UNCOUNTED = r"[a-z\s\p{Ll}\p{Lo}\p{M}]+"


@dataclass(frozen=True)
class Rule:
    """A quality rule, defined by a SQL predicate on the metrics that is true on failure.

    Persisted failure bitmasks depend on ``bit``, so assign a new bit when a rule changes.
    """

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(5, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(7, "repeated_line_text", "100 * dup_line_chars > 20 * line_chars"),
    Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "very_long", "n_words > 100000"),
)


def build_rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keep a document that fails no ``required`` rule and at most ``tolerated`` advisory rules."""

    version: int
    required: int
    advisory: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        n_warnings = bit_count(failures.bitwiseAND(self.advisory))
        return (failures.bitwiseAND(self.required) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(1, required=build_rule_mask(["too_short", "repeated_phrases"]))
PROSE_POLICY = Policy(
    2,
    required=BASE_POLICY.required
    | build_rule_mask(["odd_word_length", "many_symbols", "shouting", "few_letters"]),
    advisory=build_rule_mask(
        [
            "repeated_lines",
            "repeated_line_text",
            "bullet_list",
            "cut_off_lines",
            "very_long",
        ]
    ),
    tolerated=1,
)


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and metrics over the full text for each row, without a shuffle.

    Lengths are in code points, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an
    earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    text = col("text")
    lines = col("lines")
    counted_chars = col("counted")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(WHITESPACE)) != ""
    )
    parsed = (
        only(docs)
        .withColumn("text", text_or_empty())
        .withColumn("lines", non_blank_lines)
        .withColumns(
            {
                "parts": split(_normalise_whitespace(text), " "),
                "distinct_lines": array_distinct(lines),
            }
        )
        .withColumns(
            {
                "words": array_remove("parts", ""),
                "word_chars": length(text) - (size("parts") - 1),
                "counted": regexp_replace(text, _UNCOUNTED, ""),
            }
        )
        .withColumn("hashes", _window_hashes(col("words")))
        .withColumn("by_hash", _sort_by_hash(col("hashes")))
        .withColumn("windows", _sorted_windows(col("words"), col("by_hash")))
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": _count_characters(counted_chars, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size("distinct_lines"),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_letters": col("word_chars")
        - _count_characters(counted_chars, r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": _count_characters(counted_chars, r"\p{Lu}"),
        "n_lines": size(lines),
        "line_chars": _total_length(lines),
        "dup_line_chars": _total_length(lines) - _total_length(col("distinct_lines")),
        "n_bullet_lines": _count_lines_with_affix(
            F.filter(lines, _starts_with_bullet), 1, "^. "
        ),
        "n_ellipsis_lines": _count_lines_with_affix(
            F.filter(lines, _has_ellipsis), -3, r"\.{3}|…$"
        ),
    }
    return parsed.select(
        "doc_id",
        *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()),
    )


def _normalise_whitespace(text: Column) -> Column:
    """Replace whitespace with spaces, skipping the rare whitespace characters if none occur."""

    def replace_with_spaces(chars: str) -> Column:
        return reduce(lambda acc, char: replace(acc, lit(char), lit(" ")), chars, text)

    has_rare_whitespace = reduce(
        or_, (text.contains(char) for char in WHITESPACE if char not in " \n")
    )
    return when(has_rare_whitespace, replace_with_spaces(WHITESPACE[1:])).otherwise(
        replace_with_spaces("\n")
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(text, lit(character_class))


def _total_length(lines: Column) -> Column:
    return length(array_join(lines, ""))


def _count_lines_with_affix(lines: Column, start: int, pattern: str) -> Column:
    """Count trimmed lines whose three-character substring at ``start`` matches the pattern."""
    affixes = transform(
        lines, lambda line: substring(btrim(line, lit(WHITESPACE)), start, 3)
    )
    return size(F.filter(affixes, lambda affix: affix.rlike(pattern)))


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line, lit(WHITESPACE)), 1, 1).isin(*_BULLETS)


def _has_ellipsis(line: Column) -> Column:
    return line.contains("...") | line.contains("…")


def _window(words: Column, start: Column) -> list[Column]:
    return [words[start + i].alias(name) for i, name in enumerate(_WORD_FIELDS)]


def _window_hashes(words: Column) -> Column:
    ngram_count = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    positions = F.slice(sequence(lit(0), ngram_count), 1, ngram_count)
    return transform(positions, lambda start: F.hash(*_window(words, start)))


def _sort_by_hash(hashes: Column) -> Column:
    """Return sorted (hash, position) pairs, or an empty array if all n-gram hashes are unique."""
    positions = sequence(lit(0), size(hashes) - 1)
    sorted_hashes = sort_array(
        arrays_zip(hashes.alias("hash"), positions.alias("position"))
    )
    return when(size(array_distinct(hashes)) < size(hashes), sorted_hashes).otherwise(
        array()
    )


def _sorted_windows(words: Column, sorted_hashes: Column) -> Column:
    """Return the words and position of n-grams that share a hash, sorted to group duplicates.

    Hashes are only a prefilter. Equality is checked on the words, so collisions are harmless.
    """
    starts = _repeated_positions(sorted_hashes, ["hash"])
    return sort_array(
        transform(
            starts,
            lambda start: struct(*_window(words, start), start.alias("position")),
        )
    )


def _repeated_positions(ngrams: Column, fields: Sequence[str]) -> Column:
    """Return the positions of sorted n-grams that match an adjacent entry on all ``fields``."""

    def fields_equal(left: Column, right: Column) -> Column:
        return reduce(and_, (left[field] == right[field] for field in reversed(fields)))

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return fields_equal(ngram, get(ngrams, i - 1)) | fields_equal(
            ngram, get(ngrams, i + 1)
        )

    return F.filter(ngrams, is_duplicate)["position"]


def _count_repeated_words(ngrams: Column) -> Column:
    starts = _repeated_positions(ngrams, _WORD_FIELDS)
    word_positions = transform(
        starts, lambda start: sequence(start, start + (WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(word_positions)))


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``doc_id``, the quality metrics and the ``failures`` bitmask for each input row.

    All metrics are zero for null or empty text, and long texts are never truncated. A value exactly
    at a rule's threshold passes. Duplicate rows and null ids get no special handling, extra columns
    are ignored, and empty input returns no rows.
    """
    return evaluate_rules(measure(docs), rules)


def evaluate_rules(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute the ``failures`` bitmask. Can be rerun on persisted metrics to test new rules."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failure_flags = (
        when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics.withColumn("failures", sum(failure_flags, lit(0).cast("bigint")))


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag indicating whether each row passes the policy."""
    policy_columns = {
        "policy_version": lit(policy.version),
        "kept": policy.keeps(col("failures")),
    }
    return metrics.withColumns(policy_columns)


def _aggregate_by_failures(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = PROSE_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute the effect of removing each rule from a policy. Empty input returns no rows.

    ``failed`` counts documents that fail the rule. ``regained`` and ``regained_words`` count the
    additional documents and words kept without it. ``always_with`` and ``sometimes_with`` are
    bitmasks of the other rules failed by all, or any, of the failing documents.
    """
    rule_masks = array(
        *(
            struct(lit(r.name).alias("rule"), lit(1 << r.bit).alias("mask"))
            for r in rules
        )
    )
    failures = col("failures")
    other_failures = failures.bitwiseAND(bitwise_not(col("mask").cast("bigint")))
    fails_rule = failures != other_failures
    is_regained = policy.keeps(other_failures) & ~policy.keeps(failures)
    return (
        _aggregate_by_failures(metrics)
        .select("*", inline(rule_masks))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failed"),
            F.sum(when(is_regained, col("documents")).otherwise(0)).alias("regained"),
            F.sum(when(is_regained, col("words")).otherwise(0)).alias("regained_words"),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
            bit_or(when(fails_rule, other_failures)).alias("sometimes_with"),
        )
    )


def compare_policies(metrics: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Return ``documents`` and ``words`` totals grouped by ``kept_before`` and ``kept_after``."""
    failures = col("failures")
    return (
        _aggregate_by_failures(metrics)
        .groupBy(
            before.keeps(failures).alias("kept_before"),
            after.keeps(failures).alias("kept_after"),
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )
