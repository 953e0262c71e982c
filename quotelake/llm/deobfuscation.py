"""Deobfuscate email addresses and numbers while tracking source offsets.

Each transducer reverses one kind of obfuscation and records its length-changing edits, so a span
of the normalised text can be mapped back through all transducers to the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Map Cyrillic and Greek letters and Unicode punctuation to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("аеіјкорсухѕһԁԛԝ", "aeijkopcyxshdqw")),
    **dict(zip("АВЕІЈКМНОРСТУХЅ", "ABEIJKMHOPCTYXS")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("‐‑‒–−。", "-----.")),
}
# Soft hyphen, zero-width spaces and joiners, direction marks, and the byte order mark.
_INVISIBLE = "[\u00ad\u200b-\u200f\u2060\ufeff]"
# Any character other than ASCII and accented Latin letters.
_NON_LATIN = "[^\x00-\x7f\u00c0-\u024f]"

_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"


def _bracketed(content: str) -> str:
    return rf"[\[({{<] ?(?:{content}) ?[\])}}>]"


_BRACKETED_AT = _bracketed("at|@")
_BRACKETED_DOT = _bracketed(r"dot|\.")
_DOT = rf"(?: ?{_BRACKETED_DOT} ?|[ _-]dot[ _-]|&#46;)"
# A bare "at" is an ordinary word, so match it only if the following domain is also obfuscated.
_AT = rf" ?{_BRACKETED_AT} ?| @ |&#64;|[ _-]at[ _-](?=[a-z0-9.-]{{1,253}}{_DOT})"


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """A regex substitution that tracks offset changes.

    ``cue`` is a simpler prefilter pattern, without lookarounds, that matches every text that
    ``pattern`` matches.
    """

    pattern: str
    replace: Callable[[re.Match], str]
    cue: str

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        """Return the rewritten text and the edits that changed its length."""
        edits: list[_Edit] = []

        def replace_match(match: re.Match) -> str:
            replacement = self.replace(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return (
            re.sub(self.pattern, replace_match, text, flags=re.ASCII | re.IGNORECASE),
            edits,
        )


@lru_cache(maxsize=2**16)
def _fold_to_ascii(character: str) -> str:
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return folded if len(folded) == 1 and folded.isascii() else character


TRANSDUCERS = (
    Transducer(f"{_INVISIBLE}+", lambda match: "", _INVISIBLE),
    Transducer(
        f"{_NON_LATIN}+",
        lambda match: "".join(map(_fold_to_ascii, match[0])),
        _NON_LATIN,
    ),
    Transducer(
        rf"\b({_DIGIT_WORD})\b(?:(?:, |[ -])(?={_DIGIT_WORD}\b))?",
        lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
        rf"\b{_DIGIT_WORD}\b",
    ),
    Transducer(r"\bplus ?(?=[0-9])", lambda match: "+", "[0-9]"),
    Transducer(
        rf"(?<=[a-z0-9])(?:{_AT})(?=[a-z0-9])",
        lambda match: "@",
        f"{_BRACKETED_AT}|@|&#",
    ),
    Transducer(rf"(?<=[a-z0-9]){_DOT}(?=[a-z0-9])", lambda match: ".", _DOT),
)


class NormalisedText:
    """Deobfuscated ``text`` with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text = source
        self._steps: list[list[_Edit]] = []
        for transducer in transducers:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text to its span in the source."""
        for edits in reversed(self._steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map a character position to its source span through one transducer's edits."""
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    if num_preceding:
        edit = edits[num_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
