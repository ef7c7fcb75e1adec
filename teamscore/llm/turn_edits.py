"""Minimum-cost edits that make turns alternate: an optional system turn, then user/assistant pairs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from teamscore.llm.audit_trail import Trail

DELETE, INSERT, KEEP, REROLE = b"DIKR"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# A state is the first letter of the most recent role, or one of these two sentinels.
START, END = "^", "$"
# The role expected next in each state. A conversation may also start with a system turn.
NEXT_ROLE = {START: "user", "s": "user", "u": "assistant", "a": "user"}
_ACCEPTING_STATES = (START, "a")


class Path(NamedTuple):
    """A sequence of steps that reaches a state. Paths are ordered by cost, with ties broken by trail."""

    cost: int
    trail: Trail


class Route(NamedTuple):
    """A summary of the best edit sequence through a segment of turns, from an entry state to an exit state.

    ``rank`` is the lexicographic rank of that sequence among routes with the same ``entry``.
    """

    entry: str
    exit: str
    cost: int
    rank: int


def find_best_paths(
    turns: Iterable[tuple[str, str | None]], entry_state: str = START
) -> dict[str, Path]:
    """Find the minimum-cost edits from ``entry_state`` to each state. Turns are (role initial, fault or None) pairs.

    Only the path to ``END`` may insert after the last turn. As a result, no path is a prefix of one it is
    compared with, and extending two paths preserves their order.
    """
    paths = {entry_state: Path(0, Trail())}
    for role_initial, fault in turns:
        prev_paths, paths = _with_insertions(paths), {}
        for state, path in prev_paths.items():
            if fault in (None, TRUNCATED):
                penalty = TRUNCATION_COST if fault else 0
                expected_initial = NEXT_ROLE[state][0]
                edit = KEEP if role_initial == expected_initial else REROLE
                _relax_path(paths, expected_initial, path, edit, COSTS[edit] + penalty)
                if (state, role_initial) == (START, "s"):
                    _relax_path(paths, role_initial, path, KEEP, penalty)
        for state, path in prev_paths.items():
            _relax_path(paths, state, path, DELETE, COSTS[DELETE])
    return paths | {
        END: min(
            path
            for state, path in _with_insertions(paths).items()
            if state in _ACCEPTING_STATES
        )
    }


def find_routes(turns: Sequence[tuple[str, str | None]]) -> list[Route]:
    """Summarize a segment as its best route per entry and exit state, which is enough to combine it with others."""
    routes = []
    for entry_state in NEXT_ROLE:
        sorted_paths = sorted(
            find_best_paths(turns, entry_state).items(), key=lambda item: item[1].trail
        )
        routes += [
            Route(entry_state, state, path.cost, rank)
            for rank, (state, path) in enumerate(sorted_paths)
        ]
    return routes


def select_best_routes(segments: Sequence[Sequence[Route]]) -> list[Route]:
    """Select the route through each segment that :func:`find_best_paths` would take on the concatenated turns."""
    paths = {START: Path(0, Trail())}
    for candidates in segments:
        prev_paths, paths = paths, {}
        for route in candidates:
            if route.entry in prev_paths:
                _relax_path(
                    paths, route.exit, prev_paths[route.entry], route.rank, route.cost
                )

    best_routes, state = [], START
    for candidates, rank in zip(segments, paths[END].trail.symbols(), strict=True):
        best_routes.append(
            next(
                route
                for route in candidates
                if (route.entry, route.rank) == (state, rank)
            )
        )
        state = best_routes[-1].exit
    return best_routes


def _with_insertions(paths: dict[str, Path]) -> dict[str, Path]:
    """Return a copy of ``paths`` relaxed with insertions. More than two consecutive insertions only form a cycle."""
    paths = dict(paths)
    for state, role in NEXT_ROLE.items():
        if state in paths:
            _relax_path(paths, role[0], paths[state], INSERT, COSTS[INSERT])
    return paths


def _relax_path(
    paths: dict[str, Path], state: str, path: Path, symbol: int, cost: int
) -> None:
    """Extend ``path`` by one step and store it in ``paths`` if it is the best path to ``state`` so far."""
    best_path = paths.get(state)
    total_cost = path.cost + cost
    if best_path is None or total_cost <= best_path.cost:
        extended_path = Path(total_cost, Trail(path.trail, symbol))
        paths[state] = (
            extended_path if best_path is None else min(best_path, extended_path)
        )
