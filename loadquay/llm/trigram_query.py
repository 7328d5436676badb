"""Convert a regular expression into a Boolean trigram query that every matching text satisfies.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8 bytes
with ASCII letters lowercased, so one index supports both case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# A subpattern that expands to more literals than this is treated as matching anything.
_MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class Condition:
    """A Boolean AND or OR over ``parts``, each of which is a trigram or a nested condition."""

    needs_all: bool
    parts: frozenset[Condition | bytes]

    @property
    def trigrams(self) -> set[bytes]:
        """All trigrams referenced by this condition."""
        nested = (
            part.trigrams if isinstance(part, Condition) else {part}
            for part in self.parts
        )
        return set().union(*nested)


MATCH_ALL = Condition(True, frozenset())


def build_trigram_query(pattern: str) -> Condition:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if it has no required trigrams."""
    return _build_sequence_query(_parser.parse(pattern, re.ASCII))


def _all_of(parts: Iterable[Condition | bytes]) -> Condition:
    return Condition(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Condition]) -> Condition:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Condition(False, parts)


def _build_literals_query(literals: set[bytes]) -> Condition:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _build_sequence_query(nodes: Iterable[tuple]) -> Condition:
    """Build a query by expanding runs of nodes into at most ``_MAX_EXPANSIONS`` literals each."""
    conditions, run_expansions = [], {b""}
    for node in nodes:
        node_expansions = _spellings(node)
        extended = _concat_expansions(run_expansions, node_expansions)
        if extended is None:
            conditions += [
                _build_literals_query(run_expansions),
                _build_node_query(node),
            ]
        run_expansions = extended or node_expansions or {b""}
    return _all_of([*conditions, _build_literals_query(run_expansions)])


def _build_node_query(node: tuple) -> Condition:
    match node:
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _build_sequence_query(body)
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_build_sequence_query, branches))
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_count, _, body):
            return _build_sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _spellings(node: tuple) -> set[bytes] | None:
    """Return every literal that a node can match, or None if there are too many to enumerate."""
    match node:
        case syntax.LITERAL, code_point:
            return {chr(code_point).encode(errors="replace").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_EXPANSIONS:
            return _union_expansions(
                _spellings((syntax.LITERAL, code_point))
                for code_point in range(low, high + 1)
            )
        case syntax.IN, members:
            return _union_expansions(map(_spellings, members))
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _:
            return {b""}
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _expand_sequence(body)
        case syntax.BRANCH, (_, branches):
            return _union_expansions(map(_expand_sequence, branches))
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_count, max_count, body) if (
            max_count <= _MAX_EXPANSIONS
        ):
            counts = range(min_count, max_count + 1)
            return _union_expansions(
                _expand_sequence(list(body) * count) for count in counts
            )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[bytes] | None:
    expansions = {b""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _spellings(node))
    return expansions


def _concat_expansions(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= _MAX_EXPANSIONS else None
