"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on a deobfuscated copy, whose matches are mapped
back to source offsets. Rows are processed independently, without a shuffle.

Null and empty texts have no matches. Texts of any length are scanned in full, in linear time.
Duplicate rows and null ids get no special handling, extra columns do not affect detection, and
empty input returns no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.llm.deobfuscation import TRANSDUCERS, NormalisedText
from quotelake.llm.documents import only, restore_columns, alias_passthrough_columns
from quotelake.llm.workers import prepare_workers

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}$")

# Texts that do not match cannot contain PII, so they are never converted to Python strings.
_PREFILTER_PATTERN = "|".join(
    ["[0-9@]", *(transducer.cue for transducer in TRANSDUCERS)]
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per input row, with spans sorted by start, then ``KINDS``."""
    prepare_workers(docs.sparkSession)
    find_spans_udf = arrow_udf(_find_in_batch, from_arrow_type(_SPANS_TYPE))
    return only(docs).select(
        "doc_id", find_spans_udf(col("text").cast("string")).alias("spans")
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share the first span's placeholder. Null text stays null.
    """
    prepare_workers(docs.sparkSession)
    redact_udf = arrow_udf(_redact_batch, "string")
    return restore_columns(
        alias_passthrough_columns(docs).withColumn(
            "text", redact_udf(col("text").cast("string"))
        ),
        docs,
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in the text, including those found only after deobfuscation."""
    spans = set(_detect(text))
    normalised = NormalisedText(text)
    if normalised.text != text:
        mapped_spans = {
            Span(kind, *normalised.source_span(start, end))
            for kind, start, end, _ in _detect(normalised.text)
            if kind != "email" or _TOP_LEVEL_DOMAIN.search(normalised.text, start, end)
        }
        spans |= {span._replace(disguised=True) for span in mapped_spans - spans}
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(
        texts, _PREFILTER_PATTERN, ignore_case=True
    ).fill_null(False)


def _find_in_batch(texts: pa.Array) -> pa.Array:
    candidates = pc.if_else(_may_contain_pii(texts), texts, None).to_pylist()
    return pa.array(
        [find_spans(text) if text else [] for text in candidates], _SPANS_TYPE
    )


def _redact_batch(texts: pa.Array) -> pa.Array:
    is_candidate = _may_contain_pii(texts)
    redacted = [_redact_text(text) for text in texts.filter(is_candidate).to_pylist()]
    return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> Iterator[Span]:
    """Yield non-overlapping matches per kind, left to right. Invalid matches are not rescanned."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part to stay linear on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        local_part = _LOCAL_PART.match(text[search_start : domain.start()][::-1])
        if local_part:
            yield Span("email", domain.start() - local_part.end(), domain.end())
        search_start = domain.end() if local_part else domain.start() + 1


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15
