"""Compile a regular expression to a Boolean query over the trigrams that a match requires.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Patterns are parsed with
Python's regex parser, so they must use syntax common to Python and Java. A pattern that fails to
parse falls back to ``MATCH_ALL``.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded into exact strings only while it matches at most this many.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class AllOf:
    """Logical AND of the terms. Always true if there are no terms."""

    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of the terms."""

    terms: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Result of analysing a subpattern: the exact set of strings it matches, or else a trigram query.
_MatchInfo = set[str] | Query


def all_of(terms: Iterable[Query]) -> Query:
    """Return the flattened conjunction of the terms."""
    flat = {
        t for term in terms for t in (term.terms if isinstance(term, AllOf) else [term])
    }
    return flat.pop() if len(flat) == 1 else AllOf(frozenset(flat))


def any_of(terms: Iterable[Query]) -> Query:
    """Return the flattened disjunction of the terms."""
    flat = {
        t for term in terms for t in (term.terms if isinstance(term, AnyOf) else [term])
    }
    if MATCH_ALL in flat:
        return MATCH_ALL
    return flat.pop() if len(flat) == 1 else AnyOf(frozenset(flat))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a lowercase ASCII trigram query that every text matching ``pattern`` satisfies."""
    with warnings.catch_warnings(action="error", category=FutureWarning):
        try:
            parsed = syntax.parse(pattern)
        except (re.error, FutureWarning):
            return MATCH_ALL
    return _as_query(_analyse_sequence(parsed))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the exact strings of adjacent nodes, since trigrams can span node boundaries."""
    required: list[Query] = []
    exact_strings = {""}
    for info in (info for node in nodes for info in _analyse_node(*node)):
        if not isinstance(info, set):
            required += [_as_query(exact_strings), info]
            exact_strings = {""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyse_node(operator, operand) -> Iterator[_MatchInfo]:
    """Yield the match info for one node of the parsed pattern, from left to right."""
    match operator:
        case syntax.LITERAL:
            yield _analyse_character_class([(operator, operand)])
        case syntax.IN:
            yield _analyse_character_class(operand)
        case syntax.SUBPATTERN:
            yield _analyse_sequence(operand[-1])
        case syntax.BRANCH:
            yield _analyse_alternation(
                [_analyse_sequence(branch) for branch in operand[-1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            yield from _analyse_repeat(*operand)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            yield {""}
        case _:
            yield MATCH_ALL


def _analyse_repeat(
    min_repeats: int, max_repeats: int, nodes: Iterable[tuple]
) -> list[_MatchInfo]:
    info = _analyse_sequence(nodes)
    if (min_repeats, max_repeats) == (0, 1):
        return [_analyse_alternation([info, {""}])]
    required = [info] * min(min_repeats, 3)
    return (
        required if max_repeats == len(required) else [*required, MATCH_ALL, *required]
    )


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return any_of(map(_as_query, branches))


def _analyse_character_class(members: Iterable[tuple]) -> _MatchInfo:
    chars: set[str] = set()
    for operator, operand in members:
        if operator not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = operand if operator is syntax.RANGE else (operand, operand)
        if high > 127:
            return MATCH_ALL
        chars |= {chr(code).lower() for code in range(low, high + 1)}
    return chars if len(chars) <= _MAX_EXACT_STRINGS else MATCH_ALL
