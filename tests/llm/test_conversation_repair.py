"""Test conversation repair against a brute-force search over edits. All chat turns are synthetic."""

import heapq
import random
import re
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from teamscore.llm import audit_trail
from teamscore.llm.audit_trail import Trail
from teamscore.llm.conversation_repair import (
    BYTES_PER_ROW,
    COUNT_COLUMNS,
    repair_conversations,
    explode_repaired_turns,
)
from teamscore.llm.turn_edits import (
    END,
    select_best_routes,
    find_best_paths,
    find_routes,
)
from teamscore.skew.groups import GROUP_ROWS_SETTING
from tests.llm.support import frame, to_multiset, with_clashing_columns
from tests.support.faults import session_settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIAGNOSES = st.tuples(
    st.sampled_from(["s", "u", "a", "t", ""]),
    st.sampled_from([None, None, "truncated", "blank"]),
)


def brute_force_edits(turns):
    """Return the optimal cost, audit string and resulting roles by searching edit sequences in (cost, audit) order."""
    queue, visited = [(0, "", 0, "")], set()
    while True:
        cost, audit, position, roles = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", roles) or (position, roles[-1:]) in visited:
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if len(turns) > 7:
            visited.add((position, roles[-1:]))
        edits = [(2, "I", 0, role) for role in "ua"]
        if position < len(turns):
            role_code, defect = turns[position]
            edits.append((3, "D", 1, ""))
            if defect in (None, "truncated"):
                edits += [
                    (bool(defect), "K", 1, role_code or "?"),
                    *((2 + bool(defect), "R", 1, role) for role in "ua"),
                ]
        for edit_cost, op, advance, role in edits:
            heapq.heappush(
                queue, (cost + edit_cost, audit + op, position + advance, roles + role)
            )


def reference_repair(rows):
    """Compute the expected counts, audit string and repaired turns for one conversation's (turn, role, text) rows."""
    rows = [
        (turn, *(" " if value is None else value for value in message))
        for turn, *message in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages, defects = [row[1:] for row in rows], []
    for index, (role, text) in enumerate(messages):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = dict(
            blank=not stripped,
            duplicate=(role, text) in messages[:index],
            truncated=stripped[-1:] not in ".!?",
        )
        defects.append(
            next((name for name, applies in checks.items() if applies), None)
        )
    cost, audit, role_codes = brute_force_edits(
        [
            (role[:1], defect)
            for (role, _), defect in zip(messages, defects, strict=True)
        ]
    )

    message_iter, repaired = iter(messages), []
    for op in audit:
        role, text = ("", "") if op == "I" else next(message_iter)
        if op != "D":
            repaired.append(
                (
                    (
                        role
                        if op == "K"
                        else {"u": "user", "a": "assistant"}[role_codes[len(repaired)]]
                    ),
                    text,
                )
            )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (prev_role, _), (next_role, _) in pairwise(messages)
    )
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        repaired,
    )


def collect_by_conversation(repaired_df):
    results = {}
    for conv_id, group in groupby(
        repaired_df.orderBy("conv_id", "part").collect(), lambda row: row.conv_id
    ):
        parts = list(group)
        turns = [(turn.role, turn.text) for part in parts for turn in part.turns]
        counts = (sum(part[name] for part in parts) for name in COUNT_COLUMNS)
        results[conv_id] = (*counts, "".join(part.audit for part in parts), turns)
    return results


def generate_random_rows():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "usher", "", None]
    texts = [None, "", " \t\x0b", "\xa0", "Hi.", "Hi. \n", "Why?", "So", "Yes!"]

    def generate_turns(conv_id, num_turns):
        for turn in rng.choices([None, *range(-2, num_turns)], k=num_turns):
            yield conv_id, turn, rng.choice(roles), rng.choice(
                [*texts, *[f"Said {rng.random()}."] * 12]
            )

    rows = [
        row
        for conv_id in range(80)
        for row in generate_turns(conv_id, rng.randint(1, 7))
    ]
    long_text_rows = [
        (100, 0, "user", "word " * 200_000),
        (100, 1, "assistant", "word " * 200_000 + "end."),
    ]
    return [
        *rows,
        *rows[:9],
        *long_text_rows,
        *generate_turns(101, 300),
        *generate_turns(None, 60),
        *[(102, 3, "user", "Again.")] * 70,
    ]


@pytest.mark.parametrize("modulus", [1, 3, audit_trail.HASH_MODULUS])
@given(steps=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2)), max_size=40))
def test_trails_compare_like_lists_even_when_hashes_collide(modulus, steps):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audit_trail, "HASH_MODULUS", modulus)
        trails = [(Trail(), [])]
        for parent_offset, symbol in steps:
            trail, symbols = trails[max(len(trails) - 1 - parent_offset, 0)]
            trails.append((Trail(trail, symbol), [*symbols, symbol]))
    for trail, symbols in trails:
        assert trail.symbols() == symbols
        for other_trail, other_symbols in trails[-6:]:
            assert trail.common_length(other_trail) == len(
                commonprefix([symbols, other_symbols])
            )
            assert (trail < other_trail) == (symbols < other_symbols)


@settings(deadline=None, max_examples=300)
@given(st.lists(DIAGNOSES, max_size=7))
def test_best_path_minimizes_cost_and_breaks_ties_lexicographically(turns):
    cost, trail = find_best_paths(turns)[END]
    assert (cost, bytes(trail.symbols()).decode()) == brute_force_edits(turns)[:2]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(DIAGNOSES, min_size=1, max_size=5), min_size=1, max_size=6))
def test_chunked_edits_match_whole_conversation_edits(chunks):
    best_routes = select_best_routes([find_routes(turns) for turns in chunks])
    paths = [
        find_best_paths(turns, route.entry)[route.exit]
        for turns, route in zip(chunks, best_routes, strict=True)
    ]
    assert (
        sum((path.trail.symbols() for path in paths), [])
        == find_best_paths(sum(chunks, []))[END].trail.symbols()
    )


def test_long_run_of_ties_is_repaired_without_copying_audits():
    cost, trail = find_best_paths([("u", None)] * 30_000)[END]
    assert (cost, bytes(trail.symbols())) == (30_000, b"KR" * 15_000)


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello, how can I"),
        ("user", "Bye."),
    ]
    rows = [
        (1, turn, *message)
        for turn, message in zip([0, 1, 1, 2, 5], messages, strict=True)
    ]
    # Keeping the truncated turn as the reply and inserting a final reply (KKDRKI) also costs 8, but sorts later.
    expected = (2, 0, 1, 1, 3, 8, "KKDDR", [*messages[:2], ("assistant", "Bye.")])
    assert collect_by_conversation(
        repair_conversations(frame(spark, rows, TURNS_SCHEMA))
    ) == {1: expected}


@pytest.mark.parametrize("group_rows", [100_000, 25])
def test_edge_case_and_long_conversations_match_reference(spark, group_rows):
    rows = generate_random_rows()
    with session_settings(spark, {GROUP_ROWS_SETTING: str(group_rows)}):
        repaired_df = repair_conversations(
            with_clashing_columns(frame(spark, rows, TURNS_SCHEMA))
        ).cache()
    conv_ids = {row[0] for row in rows}
    split_ids = {row.conv_id for row in repaired_df.where("split").collect()}
    assert collect_by_conversation(repaired_df) == {
        conv_id: reference_repair(row[1:] for row in rows if row[0] == conv_id)
        for conv_id in conv_ids
    }
    assert split_ids == ({100, 101, 102, None} if group_rows == 25 else set())
    assert (
        max(len(row.audit.replace("I", "")) for row in repaired_df.collect())
        <= 2 * group_rows
    )


def test_conversation_with_few_long_turns_is_split_by_byte_size(spark):
    texts = [f"Turn {turn % 35}." * (1500 if turn >= 30 else 1) for turn in range(45)]
    rows = [
        (1, turn, ("user", "assistant", "user")[turn % 3], text)
        for turn, text in enumerate(texts)
    ]
    with session_settings(spark, {GROUP_ROWS_SETTING: "50"}):
        repaired_df = repair_conversations(frame(spark, rows, TURNS_SCHEMA)).cache()
    assert collect_by_conversation(repaired_df) == {
        1: reference_repair(row[1:] for row in rows)
    }
    part_sizes = [
        sum(len(turn.text) for turn in row.turns) for row in repaired_df.collect()
    ]
    assert max(part_sizes) <= 50 * BYTES_PER_ROW + max(map(len, texts))


def test_empty_input_returns_no_conversations(spark):
    assert repair_conversations(frame(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.usefixtures("tiny_tasks")
def test_repaired_turns_are_numbered_consecutively_across_parts(spark):
    long_conversation = [
        (None, 10 * i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(16)
    ]
    rows = [
        *long_conversation,
        long_conversation[3],
        (1, 5, "assistant", "Hello."),
        (2, 0, "user", None),
    ]
    repaired_df = repair_conversations(frame(spark, rows, TURNS_SCHEMA))
    expected = [
        (None, turn // 10, role, text, turn)
        for _, turn, role, text in long_conversation
    ]
    expected += [(1, 0, "user", "", None), (1, 1, "assistant", "Hello.", 5)]
    assert repaired_df.where("split").count() > 1
    assert to_multiset(explode_repaired_turns(repaired_df)) == Counter(expected)
