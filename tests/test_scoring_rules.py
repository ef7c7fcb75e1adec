"""Tests for the scoring rules, using hand-calculated matches and invariants that hold for all matches."""

import random
from typing import NamedTuple

import pytest
from pyspark.sql.functions import isnotnull

from teamscore.keys import MATCH_KEY
from teamscore.operators.boards import complete_boards, pair_rooms, filter_paired_boards
from teamscore.operators.matches import (
    STORED_VALUE_COLUMNS,
    apply_corrections,
    apply_draw_to_matches,
    match_result,
    rescore,
    join_match_rules,
)
from teamscore.operators.segments import score_segments, segment_adjustments
from teamscore.plans.rescoring import SCORING_TABLES
from teamscore.sources.archive import load_tables
from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    INT_MAX,
    INT_MIN,
    frame,
    match,
    make_opening_ledger_row,
    make_board_scores,
    score,
    make_settings,
)

TOURNAMENTS = {"IMP": 1, "BAM": 2}
TIED_BOARDS = [(0, 0)] * 3


class ScoringCase(NamedTuple):
    """Input board scores as (open, closed) pairs and expected values as (home, visitors) pairs."""

    boards: list[tuple[int | None, int | None]]
    balance: tuple[int, int]
    imp_correction: tuple[float, float]
    bam_correction: tuple[float, float]
    imp_result: tuple[float, float]
    bam_result: tuple[float, float]


CASES = {
    "flat": ScoringCase(
        [(420, 420), (-100, -100), (620, 620), (110, 110)],
        (1250, 1250),
        (0, 0),
        (2, 2),
        (6, 6),
        (6, 6),
    ),
    "ten ties and twenty wins": ScoringCase(
        [(430, 420), (110, 120), (630, 620), (140, 120)],
        (1310, 1280),
        (1, -1),
        (1, 3),
        (7, 5),
        (7, 5),
    ),
    "just under a tenth": ScoringCase(
        [(510, 460), *TIED_BOARDS], (510, 460), (1, -1), (2, 2), (7, 5), (7, 5)
    ),
    "exactly a tenth": ScoringCase(
        [(500, 450), *TIED_BOARDS], (500, 450), (2, -2), (3, 1), (8, 4), (8, 4)
    ),
    "exactly a third": ScoringCase(
        [(600, 400), *TIED_BOARDS], (600, 400), (2, -2), (3, 1), (8, 4), (8, 4)
    ),
    "just over a third": ScoringCase(
        [(610, 400), *TIED_BOARDS], (610, 400), (3, -3), (4, 0), (9, 3), (9, 3)
    ),
    "sweep": ScoringCase(
        [(-100, 620), (-50, 420), (110, 140), (-200, -100)],
        (210, 1530),
        (-6, 6),
        (0, 4),
        (0, 12),
        (0, 12),
    ),
    "all passed out": ScoringCase(
        [(0, 0), *TIED_BOARDS], (0, 0), (0, 0), (2, 2), (6, 6), (6, 6)
    ),
    "unfinished": ScoringCase(
        [(420, 170), (100, 100), (620, None), (None, None)],
        (520, 270),
        (3, -3),
        (4, 0),
        (9, 3),
        (7, 1),
    ),
    "half points": ScoringCase(
        [(420, -50), (100, 100), (-110, -110)],
        (680, 210),
        (2.5, -2.5),
        (3, 0),
        (7, 2),
        (7, 2),
    ),
    "boards won and balance lost": ScoringCase(
        [(140, 110), (450, 420), (120, 90), (-100, 200)],
        (710, 920),
        (1, -1),
        (1, 3),
        (7, 5),
        (7, 5),
    ),
    "difference of five": ScoringCase(
        [(105, 100), *TIED_BOARDS], (105, 100), (0, 0), (2, 2), (6, 6), (7, 5)
    ),
    "extreme scores": ScoringCase(
        [(INT_MAX, INT_MIN), *TIED_BOARDS],
        (2**32 - 1, 0),
        (3, -3),
        (4, 0),
        (9, 3),
        (9, 3),
    ),
}


def rescore_in_both_modes(spark, scores, matches=None, boards=4, ledger=()):
    """Rescore the same rows once as an IMP-mode tournament and once as a BAM-mode one."""

    def make_df_for_both_modes(table_name, rows):
        return frame(
            spark,
            table_name,
            [
                {**row, "tournament_id": tournament_id}
                for tournament_id in TOURNAMENTS.values()
                for row in rows
            ],
        )

    settings_rows = [
        make_settings(mode, boards, tournament_id=tournament_id)
        for mode, tournament_id in TOURNAMENTS.items()
    ]
    matches_with_rules_df = join_match_rules(
        make_df_for_both_modes("team_matches", matches or [match()]),
        frame(spark, "tournament_settings", settings_rows),
    )
    return rescore(
        matches_with_rules_df,
        make_df_for_both_modes("scores", scores),
        make_df_for_both_modes("opening_ledger", ledger),
    )


@pytest.mark.parametrize("length", [3, 4])
def test_hand_calculated_matches_with_original_and_swapped_rooms(
    spark, subtests, length
):
    cases = dict(
        enumerate(item for item in CASES.items() if len(item[1].boards) == length)
    )
    # In round 1 the rooms are as given; in round -1 they are swapped.
    match_keys = [(step, table) for table in cases for step in (1, -1)]
    scores = [
        row
        for step, table in match_keys
        for row in make_board_scores(
            *(room_scores[::step] for room_scores in cases[table][1].boards),
            rnd=step,
            tabl=table,
        )
    ]
    matches_df = rescore_in_both_modes(
        spark,
        scores,
        [match(rnd=step, tabl=table) for step, table in match_keys],
        length,
    )
    rows = matches_df.join(
        match_result(matches_df).select(*MATCH_KEY, "h_vp", "v_vp"), MATCH_KEY
    ).collect()

    assert len(rows) == len(match_keys) * len(TOURNAMENTS)
    for row in rows:
        name, case = cases[row.tabl]
        mode, step = row.scoring_mode.lower(), row.rnd
        with subtests.test(name, mode=mode, swapped=step < 0):
            assert (row.h_saldo, row.v_saldo) == case.balance[::step]
            assert (row.corrh, row.corrv) == getattr(case, f"{mode}_correction")[::step]
            assert (row.h_vp, row.v_vp) == getattr(case, f"{mode}_result")[::step]


def test_board_completeness_uses_score_count_and_pairing_requires_both_rooms(spark):
    room_scores_by_board = {
        1: [(1, 0), (2, 0)],
        2: [(1, 100), (2, 50), (1, None)],
        3: [(1, 100), (1, 50)],
        4: [(1, 100), (3, 50)],
        5: [(1, 100), (2, 50), (2, 50)],
        6: [(1, 100), (2, None)],
    }
    scores_df = frame(
        spark,
        "scores",
        [
            score(board, *row)
            for board, rows in room_scores_by_board.items()
            for row in rows
        ],
    )
    assert values(complete_boards(scores_df), "board") == [(1,), (2,), (3,), (4,)]
    assert values(pair_rooms(scores_df), "board", "difference") == [(1, 0), (2, 50)]


def test_corrections_use_only_first_segment_but_any_complete_board_forces_draw(spark):
    stale_values = {"vph": 1.0, "vpv": None, "corrh": 9.0, "corrv": None}
    scores = [
        *make_board_scores((610, 400), segment=2, tabl=2),
        score(1, 1, 100, tabl=3),
        score(1, 1, 50, tabl=3),
    ]
    matches_df = rescore_in_both_modes(
        spark, scores, [match(tabl=table, **stale_values) for table in (1, 2, 3)]
    )
    assert values(matches_df, "scoring_mode", "tabl", *STORED_VALUE_COLUMNS) == [
        ("BAM", 1, 1, None, 0, 0),
        ("BAM", 2, 1, None, 0, 0),
        ("BAM", 3, 1, None, 0, 0),
        ("IMP", 1, 1, None, 0, 0),
        ("IMP", 2, 6, 6, 0, 0),
        ("IMP", 3, 6, 6, 0, 0),
    ]


def test_ledger_adjustments_are_added_exactly_and_null_counts_as_zero(spark):
    matches_df = rescore_in_both_modes(
        spark,
        make_board_scores((500, 450), *TIED_BOARDS),
        ledger=[make_opening_ledger_row(-1.9, None)],
    )
    assert values(matches_df, "scoring_mode", "corrh", "corrv") == [
        ("BAM", 1.1, 1),
        ("IMP", 0.1, -2),
    ]


def test_finished_match_awards_three_points_per_board_identically_in_both_modes(spark):
    rng, tables = random.Random(1), range(300)
    scores = [
        score(board, room, rng.randrange(-60, 70, 10), tabl=table)
        for table in tables
        for board in range(1, 6)
        for room in (1, 2)
    ]
    matches_df = rescore_in_both_modes(
        spark, scores, [match(tabl=table) for table in tables], boards=5
    )
    results = set(values(match_result(matches_df), "tabl", "h_vp", "v_vp"))
    assert len(results) == len(tables)
    assert {home_vp + visitor_vp for _, home_vp, visitor_vp in results} == {15}


def test_stored_adjustments_match_direct_rescore(spark, messy_archive):
    tables = load_tables(spark, messy_archive, *SCORING_TABLES)
    matches_with_rules_df = join_match_rules(
        tables.team_matches, tables.tournament_settings, keep_rejected=True
    )
    boards_df = complete_boards(tables.scores)
    adjustments_df = segment_adjustments(
        score_segments(filter_paired_boards(boards_df), tables.tournament_settings)
    )
    draw_applied_df = apply_draw_to_matches(
        matches_with_rules_df.join(
            boards_df.groupBy(MATCH_KEY).count(), MATCH_KEY, "left"
        ),
        isnotnull("count"),
    )
    staged_df = apply_corrections(
        draw_applied_df, adjustments_df, tables.opening_ledger
    )
    direct_df = rescore(matches_with_rules_df, tables.scores, tables.opening_ledger)
    assert_same_rows(
        staged_df.select(*MATCH_KEY, *STORED_VALUE_COLUMNS),
        direct_df.select(*MATCH_KEY, *STORED_VALUE_COLUMNS),
    )
