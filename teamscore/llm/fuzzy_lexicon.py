"""Fuzzy word lookup using a Levenshtein automaton intersected with a trie of terms."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

# A term ending in this wildcard is a prefix: it matches on its own or with any suffix.
SUFFIX_WILDCARD = "*"

_ROOT = 0
_MOST_STATES = 50_000

# A trie node, the character needed to complete a pending transposition (or ""), and the edit count so far.
_Position = tuple[int, str, int]


class FuzzyLexicon:
    """Matches words against terms, each with its own maximum edit distance.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters, anywhere in
    the word. An automaton state is the set of trie nodes reachable from the input so far, each with its
    minimum edit count. States and transitions are built lazily and cached, so most words take only a few
    dictionary lookups, regardless of the number of terms.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._terms: dict[int, tuple[str, int]] = {}
        self._endings: set[int] = set()
        for term, edits in max_edits_by_term.items():
            node = _ROOT
            self._budget[node] = max(self._budget[node], edits)
            for char in term:
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                    self._budget.append(0)
                node = self._children[node][char]
                self._budget[node] = max(self._budget[node], edits)
            self._terms[node] = term, edits
            if term.endswith(SUFFIX_WILDCARD):
                self._endings.add(node)
        self._forget_states()

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return each term that matches the word, with its edit distance."""
        if len(self._states) > _MOST_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            next_state = state.transitions.get(char)
            if next_state is None:
                next_state = state.transitions[char] = self._state(
                    self._step(state.positions, char)
                )
            if not next_state.positions:
                return []
            state = next_state
        return state.matches

    def _forget_states(self) -> None:
        self._states: dict[tuple[_Position, ...], _AutomatonState] = {}
        reachable: dict[tuple[int, str], int] = {}
        self._reach(reachable, _ROOT, 0)
        self._start = self._state(_sorted_positions(reachable))

    def _state(self, positions: tuple[_Position, ...]) -> _AutomatonState:
        if positions not in self._states:
            candidates = [
                (self._terms[node], edits)
                for node, owed, edits in positions
                if node in self._terms and not owed
            ]
            matches = [
                (term, edits)
                for (term, max_edits), edits in candidates
                if edits <= max_edits
            ]
            self._states[positions] = _AutomatonState(positions, matches)
        return self._states[positions]

    def _reach(
        self,
        reachable: dict[tuple[int, str], int],
        node: int,
        edits: int,
        owed: str = "",
    ) -> None:
        """Add a node and its epsilon closure (nodes reached without consuming input) to ``reachable``."""
        if edits < reachable.get((node, owed), self._budget[node] + 1):
            reachable[node, owed] = edits
            if (
                not owed
                and (wildcard_node := self._children[node].get(SUFFIX_WILDCARD))
                in self._endings
            ):
                self._reach(reachable, wildcard_node, edits)
            if not owed and edits < self._budget[node]:
                for child in self._children[node].values():
                    self._reach(reachable, child, edits + 1)

    def _step(
        self, positions: tuple[_Position, ...], char: str
    ) -> tuple[_Position, ...]:
        reachable: dict[tuple[int, str], int] = {}
        add_position = partial(self._reach, reachable)
        for node, owed, edits in positions:
            if owed:
                if owed == char:
                    add_position(node, edits)
                continue
            if node in self._endings:
                add_position(node, edits)
            if char in self._children[node]:
                add_position(self._children[node][char], edits)
            if edits < self._budget[node]:
                add_position(node, edits + 1)
                for expected, child in self._children[node].items():
                    add_position(child, edits + 1)
                    if char in self._children[child]:
                        add_position(
                            self._children[child][char], edits + 1, owed=expected
                        )
        return _sorted_positions(reachable)


def _sorted_positions(
    reachable: Mapping[tuple[int, str], int],
) -> tuple[_Position, ...]:
    return tuple(
        sorted((node, owed, edits) for (node, owed), edits in reachable.items())
    )


class _AutomatonState:
    __slots__ = ("positions", "matches", "transitions")

    def __init__(
        self, positions: tuple[_Position, ...], matches: list[tuple[str, int]]
    ) -> None:
        self.positions, self.matches = positions, matches
        self.transitions: dict[str, _AutomatonState] = {}
