"""Build trigram queries that prefilter texts for a regular expression search.

Based on Cox, "Regular expression matching with a trigram index", 2012. Trigrams are lowercase ASCII.
Unsupported syntax adds no constraint, so a query may give false positives but never false negatives.
"""

import re
from collections.abc import Iterable, Sequence
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

# A subpattern is expanded into exact strings only if it matches at most this many.
MAX_EXACT_STRINGS = 8

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Return a query every matching text satisfies, or :data:`MATCH_ALL` if no trigram is required."""
    try:
        return _build_sequence_query(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _and_query(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _or_query(parts: Sequence[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(parts))


def _build_strings_query(strings: set[str]) -> Query:
    minimal_strings = [
        s for s in sorted(strings) if not any(other in s for other in strings - {s})
    ]
    return _or_query(
        [_and_query(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings]
    )


def _build_sequence_query(items: Iterable[tuple]) -> Query:
    """Expand the longest possible runs of items into exact strings and AND their queries together."""
    clauses, run_strings = [], {""}
    for item in items:
        expansions = _expand_item(*item)
        if extended := _cross_concat(run_strings, expansions):
            run_strings = extended
            continue
        clauses.append(_build_strings_query(run_strings))
        run_strings = (
            _cross_concat({string[-2:] for string in run_strings}, expansions)
            or expansions
            or {""}
        )
        if not expansions:
            clauses.append(_build_item_query(*item))
    return _and_query([*clauses, _build_strings_query(run_strings)])


def _build_item_query(opcode, value) -> Query:
    if opcode is syntax.BRANCH:
        return _or_query([_build_sequence_query(branch) for branch in value[-1]])
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _build_sequence_query(value[-1])
    return MATCH_ALL


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        _limit_strings({a + b for a in prefixes for b in suffixes})
        if prefixes and suffixes
        else None
    )


def _limit_strings(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= MAX_EXACT_STRINGS else None


def _union_strings(alternatives: Sequence[set[str] | None]) -> set[str] | None:
    return _limit_strings(set().union(*alternatives)) if all(alternatives) else None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for item in items:
        strings = _cross_concat(strings, _expand_item(*item))
    return strings


def _expand_item(opcode, value) -> set[str] | None:
    """Return the lowercased strings an item can match, or None if they are not a small ASCII set."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE and value[1] < 128:
        return _limit_strings(
            {chr(code_point).lower() for code_point in range(value[0], value[1] + 1)}
        )
    if opcode is syntax.IN:
        return _union_strings([_expand_item(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _union_strings([_expand_sequence(branch) for branch in value[-1]])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= MAX_EXACT_STRINGS:
        min_count, max_count, body = value
        return _union_strings(
            [_expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)]
        )
    return {""} if opcode in _ZERO_WIDTH_OPCODES else None
