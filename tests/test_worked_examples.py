"""Small test cases with hand-calculated results, covering each job's boundary conditions."""

from datetime import UTC, datetime, timedelta

import pytest

from teamscore.jobs import JOBS
from teamscore.operators.pairings import seat_teams
from tests.support.compare import values
from tests.support.rows import (
    MATCH_START,
    INT_MAX,
    INT_MIN,
    minutes_after_start,
    change,
    make_score_event,
    match,
    make_opening_ledger_row,
    make_board_scores,
    score,
    make_settings,
    upload,
    write_archive,
)

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

# One board per match, so a win is 3:0. Team 1 has no match in round 2, where team 4 has a bye worth 2 points.
# Head-to-head wins among teams 1, 2 and 3 form a cycle, and a penalty halves team 3's points for its win.
LEAGUE = dict(
    tournament_settings=[make_settings("IMP", 1)],
    teams=[dict(team_id=1, team_name="Aces")],
    team_matches=[
        match(
            rnd=1,
            tabl=1,
            home_team_id=1,
            visitor_team_id=2,
            starts_at=NEW_YEAR - ONE_MICROSECOND,
        ),
        match(
            rnd=1,
            tabl=2,
            home_team_id=3,
            visitor_team_id=4,
            starts_at=NEW_YEAR - ONE_MICROSECOND,
        ),
        match(rnd=2, tabl=1, home_team_id=2, visitor_team_id=3, starts_at=NEW_YEAR),
        match(rnd=2, tabl=2, home_team_id=4, visitor_team_id=None, vph=2.0),
        match(rnd=5, tabl=1, home_team_id=3, visitor_team_id=1),
    ],
    scores=[
        *make_board_scores((0, 0), tabl=2),
        *(row for rnd in (1, 2, 5) for row in make_board_scores((100, 0), rnd=rnd)),
    ],
    match_changes=[change(1, 0, -1.5, rnd=5)],
)


@pytest.fixture
def run(spark, root):
    """Run a job on the given tables and return its rows, selecting ``start_column`` and all later columns."""

    def run_job(job_name, start_column, **tables):
        result_df = JOBS[job_name](
            spark,
            write_archive(
                root / job_name, **{"tournament_settings": [make_settings()], **tables}
            ),
        )
        return values(
            result_df, *result_df.columns[result_df.columns.index(start_column) :]
        )

    return run_job


def make_match_scores(*matches):
    """Build score rows from each match's boards, numbering the match tables from 1."""
    return [
        row
        for table, boards in enumerate(matches, 1)
        for row in make_board_scores(*boards, tabl=table)
    ]


def test_tournament_standings(run):
    assert run("tournament_standings", "team_id", **LEAGUE) == [
        (1, "Aces", 2, 1, 0, 1, 3, 2),
        (2, None, 2, 1, 0, 1, 3, 2),
        (3, None, 3, 1, 1, 1, 3, 2),
        (4, None, 2, 0, 1, 0, 3.5, 1),
    ]


def test_standings_by_round(run):
    assert run("standings_by_round", "rnd", **LEAGUE) == [
        *[
            (1, 1, 3, 3, 1, None),
            (1, 2, 0, 0, 4, None),
            (1, 3, 1.5, 1.5, 2, None),
            (1, 4, 1.5, 1.5, 2, None),
        ],
        *[
            (2, 1, 0, 3, 2, -1),
            (2, 2, 3, 3, 2, 2),
            (2, 3, 0, 1.5, 4, -2),
            (2, 4, 2, 3.5, 1, 1),
        ],
        *[
            (5, 1, 0, 3, 2, 0),
            (5, 2, 0, 3, 2, 0),
            (5, 3, 1.5, 3, 2, 2),
            (5, 4, 0, 3.5, 1, 0),
        ],
    ]


def test_penalty_impact(run):
    expected = [(1, 3, 0, 2, 3), (2, 3, 0, 2, 3), (3, 3, -1.5, 2, 1), (4, 3.5, 0, 1, 2)]
    assert run("penalty_impact", "team_id", **LEAGUE) == expected


def test_break_ties(run):
    expected = [
        (1, 3, 2, 3, 2, 1.5, 2),
        (2, 3, 2, 3, 2, 0, 3),
        (3, 3, 2, 3, 2, -1.5, 4),
    ]
    assert run("break_ties", "team_id", **LEAGUE) == expected


def test_team_season_totals(run):
    assert run("team_season_totals", "team_id", **LEAGUE) == [
        (1, 2024, 1, 1, 1, 3, 0, 1, 1),
        (1, 2025, 1, 1, 1, 0, 1.5, 0, 0),
        (2, 2024, 1, 1, 1, 0, 3, 0, 0),
        (2, 2025, 1, 1, 1, 3, 0, 1, 1),
        (3, 2024, 1, 1, 1, 1.5, 1.5, 0, 0),
        (3, 2025, 1, 2, 2, 1.5, 3, 1, 1),
        (4, 2024, 1, 1, 1, 1.5, 1.5, 0, 0),
    ]


def test_draw_resets_win_streak(run):
    scores = [
        row
        for rnd, points in enumerate([100, 100, 0, 100])
        for row in make_board_scores((points, 0), rnd=rnd)
    ]
    matches = [match(rnd=rnd) for rnd in range(4)]
    assert run("team_season_totals", "wins", team_matches=matches, scores=scores) == [
        (0, 0),
        (3, 2),
    ]


def test_next_round_pairings(run):
    assert run("next_round_pairings", "rnd", **LEAGUE) == [
        (6, 1, 4, 1, False),
        (6, 2, 2, 3, True),
    ]


def test_pairs_skipped_teams_first_and_assigns_bye_to_remaining_team():
    previous_opponents = {
        1: [2, 3],
        2: [1, 3, 4, 5, 6, 7],
        3: [1, 2],
        4: [2],
        5: [2, 6],
        6: [2, 5],
        7: [2],
    }
    assert list(seat_teams(previous_opponents.items())) == [
        (1, 4, False),
        (2, 3, True),
        (5, 7, False),
        (6, None, False),
    ]


def test_archive_inventory(run):
    invalid_settings = [
        make_settings(None, None, tournament_id=3),
        make_settings("BAM ", tournament_id=4),
    ]
    assert run(
        "archive_inventory",
        "tournament_id",
        tournament_settings=[
            make_settings(),
            *[make_settings(tournament_id=2)] * 2,
            *invalid_settings,
        ],
        scores=make_board_scores((0, None)),
        team_matches=[match()],
        tabvp=[dict(tournament_id=1, dimp=margin) for margin in (0, 0, 1)],
        opening_ledger=[make_opening_ledger_row(None, tournament_id=5)],
    ) == [
        (1, "usable", 4, "IMP", 2, 1, 1, 1, 0, 3, 2),
        (2, "repeated_settings", None, None, 0, 0, 0, 2, 0, 0, 0),
        (3, "null_boards", None, None, 0, 0, 0, 1, 0, 0, 0),
        (4, "unknown_mode", None, None, 0, 0, 0, 1, 0, 0, 0),
        (5, "no_settings", None, None, 0, 0, 0, 0, 1, 0, 0),
    ]


def test_board_scores(spark, root):
    boards = [(11, 0), (10, 0), (9, 0), (0, 10), (0, 11), (INT_MAX, INT_MIN)]
    archive = write_archive(
        root,
        tournament_settings=[
            make_settings("IMP"),
            make_settings("BAM", tournament_id=2),
        ],
        scores=make_board_scores(*boards) + make_board_scores(*boards, tournament_id=2),
    )
    actual = values(
        JOBS["board_scores"](spark, archive), "tournament_id", "board", "h_bam", "v_bam"
    )
    assert [row[2:] for row in actual[:6]] == [
        (1, -1),
        (0, 0),
        (0, 0),
        (0, 0),
        (-1, 1),
        (1, -1),
    ]
    assert [row[2:] for row in actual[6:]] == [
        (0, 0),
        (-1, 1),
        (0, 0),
        (1, -1),
        (0, 0),
        (0, 0),
    ]


def test_segment_balances(run):
    scores = make_match_scores(
        [(100, 90)], [(1000, 901)], [(300, 200)], [(-301, -200)], [(0, 0)]
    )
    assert run(
        "segment_balances",
        "tabl",
        tournament_settings=[make_settings("BAM", 3)],
        scores=scores,
    ) == [
        (1, "BAM", 100, 90, 100, 1, 2.5, 0.5),
        (2, "BAM", 1000, 901, 1000, 0, 1.5, 1.5),
        (3, "BAM", 300, 200, 300, 1, 2.5, 0.5),
        (4, "BAM", 200, 301, 301, -1.5, 0, 3),
        (5, "BAM", 0, 0, 0, 0, 1.5, 1.5),
    ]


def test_correction_deltas(run):
    changes = [
        change(1, None, 2),
        change(2, 0.1, 0.3, suppressed=None),
        change(3, 1, None, reason="slip"),
    ] * 2
    assert run(
        "correction_deltas",
        "bam_h_delta",
        match_changes=[*changes, change(4, 0, 5, suppressed=1)],
    ) == [
        (None, 0, 0, 0, "slip"),
        (0.2, 0, 0.2, 0, None),
        (2, 0, 0, 0, None),
    ]


def test_pending_rescores(run):
    pending_events = [
        make_score_event(2, 1, 1, None, received_at=minutes_after_start(1)),
        make_score_event(3, 2, 1, 0, received_at=minutes_after_start(2)),
    ]
    assert run(
        "pending_rescores",
        "tournament_id",
        match_changes=[
            change(seq, 0, 0, suppressed=1, tournament_id=seq) for seq in (1, 3)
        ],
        score_events=[
            make_score_event(1, 1, 1, 0),
            *pending_events,
            *pending_events,
            make_score_event(4, 1, 1, 0, tournament_id=3),
        ],
        score_uploads=[
            upload(1, None),
            upload(2, None, uploaded_at=minutes_after_start(3)),
            upload(3, "", tournament_id=2),
        ],
    ) == [
        (1, MATCH_START, 2, 1, 1, minutes_after_start(1)),
        (2, None, 0, 0, 1, MATCH_START),
    ]


def test_round_progress(run):
    assert run(
        "round_progress",
        "rnd",
        tournament_settings=[make_settings(boards=2)],
        team_matches=[
            *(match(tabl=n) for n in (1, 2, 3)),
            *(match(rnd=n, tabl=4, home_team_id=None) for n in (1, 2)),
        ],
        scores=make_match_scores([(0, 0)] * 3, [(0, 0), (0, None)])
        + make_board_scores((0, 0), tabl=3, segment=2),
    ) == [(1, 1, 1, 1, 1, 3, False), (2, 1, 0, 0, 0, 0, True)]


def test_irregular_scores(run):
    scores = [
        *make_board_scores((7600, -7600), (7610, -15)),
        score(3, 1, 100, mecz=None),
        score(3, 2, None, mecz=0),
    ]
    assert run("irregular_scores", "board", scores=scores) == [
        (2, 1, 7610, 1, False, True, False, True),
        (2, 2, -15, 1, True, False, False, True),
        (3, 1, 100, None, False, False, True, False),
    ]


def test_orphan_matches(run):
    assert run(
        "orphan_matches",
        "tournament_id",
        team_matches=[match()],
        scores=make_match_scores([(0, 0)], [(None, None)]),
        score_events=[make_score_event(1, 1, 1, 0, tabl=2)] * 2,
        match_changes=[change(1, 0, 0, tabl=2, suppressed=1)],
        opening_ledger=[make_opening_ledger_row(None, None, tournament_id=2)],
    ) == [(1, 1, 2, 2, 1, 1, False, True), (2, 1, 1, 0, 0, 0, True, False)]


def test_reconcile_score_feed(run):
    feed_scores = {1: 50, 2: 50, 4: None, 5: 50, 6: 0, 7: None}
    assert run(
        "reconcile_score_feed",
        "board",
        scores=[
            *(score(board, 1, 50) for board in (1, 3, 4, 5, 5, 6)),
            score(1, 1, None),
            score(1, 1, 9, tabl=2),
        ],
        score_events=[
            make_score_event(0, 1, 1, 400),
            *(
                make_score_event(board, board, 1, points)
                for board, points in feed_scores.items()
            ),
        ],
    ) == [
        (2, 1, 50, [], "not_stored"),
        (3, 1, None, [50], "not_in_feed"),
        (4, 1, None, [50], "withdrawn"),
        (5, 1, 50, [50, 50], "repeated"),
        (6, 1, 0, [50], "different"),
    ]


def test_uncaptured_corrections(run):
    assert run(
        "uncaptured_corrections",
        "link",
        opening_ledger=[make_opening_ledger_row(1, None)],
        match_changes=[
            change(3, 0.1, 3),
            change(1, 0.5, 2),
            change(2, 2, None, suppressed=1),
        ]
        * 2,
        team_matches=[match(corrh=3.25), match(tabl=2)],
    ) == [
        (1, 1, "before_log", -0.5, 0),
        (3, 3, "inside_log", 0.1, 0),
        (4, None, "after_log", 0.25, 0),
    ]


def test_voided_ledger_sides(run):
    edits = [(None, 2), (2, None), (None, -0.5), (1, None)]
    assert run(
        "voided_ledger_sides",
        "tournament_id",
        tournament_settings=[
            make_settings("BAM"),
            make_settings("IMP", tournament_id=2),
        ],
        opening_ledger=[make_opening_ledger_row(0, None, tournament_id=2)],
        match_changes=[
            *(change(seq, *edit) for seq, edit in enumerate(edits, 1)),
            change(9, 1, None, tournament_id=2),
        ],
    ) == [(1, 1, 1, "home", "change", 2, 1.5), (2, 1, 1, "visitor", "opening", None, 0)]


def test_ignored_segments(run):
    scores = (
        make_board_scores((500, 450))
        + make_board_scores((0, 100), segment=2)
        + make_board_scores((10, 0), segment=3)
    )
    assert run(
        "ignored_segments",
        "tabl",
        scores=scores + make_board_scores((0, 0), tabl=2, segment=2),
    ) == [
        (1, [2, 3], 2, -1, 1, 2, -2, True),
        (2, [2], 1, 0, 0, 0, 0, False),
    ]


def test_score_versions(run):
    events = [
        make_score_event(seq, 1, 1, points, entered_at=minutes_after_start(-seq))
        for seq, points in enumerate([0, 0, None, None, 0], 1)
    ]
    assert run("score_versions", "version", score_events=events * 2) == [
        (1, 0, 1, 3, minutes_after_start(-1), 2),
        (2, None, 3, 5, minutes_after_start(-3), 2),
        (3, 0, 5, None, minutes_after_start(-5), 1),
    ]


def test_ledger_history(run):
    assert run(
        "ledger_history",
        "edit_no",
        tournament_settings=[make_settings("BAM")],
        opening_ledger=[make_opening_ledger_row(0.1, 2)],
        match_changes=[
            change(4, None, 1),
            change(1, 0, 0.2),
            change(2, 0, 9, suppressed=1),
            change(3, 0.2, None),
        ],
    ) == [
        (1, MATCH_START, 0.2, 0, 0.3, 2),
        (2, MATCH_START, None, 0, None, 2),
        (3, MATCH_START, 1, 0, None, 2),
    ]


def test_match_timeline(run):
    entries = [(1, 100), (2, 90), (2, 150), (3, 0), (3, None)]
    actual = run(
        "match_timeline",
        "seq",
        score_events=[
            make_score_event(seq, 1, *entry) for seq, entry in enumerate(entries)
        ],
    )
    expected = [
        (0, 0, 0, 0),
        (1, 100, 90, 1),
        (1, 100, 150, -2),
        (0, 0, 0, 0),
        (1, 100, 150, -2),
    ]
    assert [row[4:] for row in actual] == expected


def test_results_as_of(run):
    at_cutoff, after_cutoff = (
        {"received_at": datetime(2025, 6, 12, 19, 20, 0, micros, UTC)}
        for micros in (0, 1)
    )
    assert run(
        "results_as_of",
        "tabl",
        tournament_settings=[make_settings("IMP", 1)],
        team_matches=[match(), match(tabl=2), match(tabl=3, vph=9.0)],
        opening_ledger=[make_opening_ledger_row(0, 0.5)],
        score_events=[
            *[
                make_score_event(1, 1, 1, 100, **at_cutoff),
                make_score_event(2, 1, 2, 0, **at_cutoff),
                make_score_event(3, 1, 2, 100, **after_cutoff),
            ],
            *[make_score_event(4, 1, 1, 0, tabl=2, **after_cutoff)],
            *[
                make_score_event(6, 1, 1, 0, tabl=3, **at_cutoff),
                make_score_event(5, 1, 2, 0, tabl=3, **after_cutoff),
            ],
        ],
        match_changes=[
            change(1, 0, -1, **at_cutoff),
            change(2, 0, -0.25, **after_cutoff),
        ],
    ) == [(1, 1, 2, 0.5, 1, 0.25, 2), (3, 0, 9, 0, 1, 1.5, 1.5)]


def test_overturned_results(run):
    entries = [(1, 1, 100), (1, 2, 90), (1, 2, 100), (2, 1, 100), (2, 2, 90), (2, 2, 0)]
    events = [
        make_score_event(seq, 1, room, points, tabl=table)
        for seq, (table, room, points) in enumerate(entries)
    ]
    assert run("overturned_results", "tabl", score_events=events) == [(1, 1, 0, 1)]


def test_field_comparison(run):
    assert run(
        "field_comparison",
        "score",
        scores=make_match_scores([(100, 110)], [(111, -100)], [(500, None)]),
    ) == [
        (-100, 3, 0, 0, 0, True),
        (100, 3, 1, 1, 3 / 6, False),
        (110, 3, 1, 2, 4 / 6, False),
        (111, 3, 2, 1, 5 / 6, False),
    ]


def test_decisive_boards(run):
    scores = make_match_scores(
        [(500, 450), (0, 0)], [(100, 0), (100, 0)], [(100, 0), (0, 100)]
    )
    expected = [(1, 1, 500, 450, 2, 0), (3, 1, 100, 0, 0, -3), (3, 2, 0, 100, 0, 3)]
    assert run("decisive_boards", "tabl", scores=scores) == expected


def test_mode_disagreements(run):
    scores = make_match_scores(
        [(110, 100), (100, 100)], [(109, 100), (100, 100)], [(100, 90)]
    )
    actual = run(
        "mode_disagreements",
        "tabl",
        tournament_settings=[make_settings(boards=2)],
        scores=scores,
    )
    assert actual == [(2, 3, 3, 4, 2, 0, 1), (3, 4, 2, 3, 1, 1, 0)]


def test_rule_sensitivity(run):
    rows = run(
        "rule_sensitivity",
        "tie_margin",
        scores=make_match_scores([(100, 90)], [(200, 300)]),
    )
    metrics_by_rule_set = {row[:3]: row[3:] for row in rows}
    assert len(metrics_by_rule_set) == 27
    assert metrics_by_rule_set[10, 10, 3] == (0, 2, 0, 1, 0, 1, 0)
    assert metrics_by_rule_set[10, 10, 4] == (1, 1, 0, 1, 0, 1, 0)
    assert metrics_by_rule_set[10, 5, 3] == (0, 1, 1, 0, 1, 1, 1)
    assert metrics_by_rule_set[0, 5, 3] == (0, 1, 1, 1, 0, 1, 0)


def test_balance_tier_summary(run):
    two_wins = [(100, 80), (100, 80)]
    scores = make_match_scores(
        [(100, 90)], [(0, 0)], [*two_wins, (0, 140)], [*two_wins, (0, 141)]
    )
    assert run("balance_tier_summary", "scoring_mode", scores=scores) == [
        ("IMP", 4, 4, 1, 2, 1, 2, 1, 1, 1, 1)
    ]


def test_rescore_stream(run):
    entries = [(1, 1, 100), (1, 2, 90), (2, 1, 100), (2, 2, 0), (2, 2, None)]
    assert run(
        "rescore_stream",
        "tabl",
        team_matches=[match(tabl=table, vph=9.0, corrh=9.0) for table in (1, 2, 3)],
        opening_ledger=[make_opening_ledger_row(-0.5, None)],
        score_events=[
            make_score_event(seq, 1, room, points, tabl=table)
            for seq, (table, room, points) in enumerate(entries)
        ],
    ) == [(1, 6, 6, 0.5, -1, 1), (2, 9, None, 0, 0, 4)]


def test_entry_activity_stream(run):
    events = [
        make_score_event(1, 1, 1, 0, received_at=minutes_after_start(10)),
        make_score_event(
            2,
            1,
            1,
            None,
            tabl=2,
            entered_at=minutes_after_start(15) - ONE_MICROSECOND,
            received_at=minutes_after_start(25),
        ),
        make_score_event(3, 1, 1, 0, entered_at=minutes_after_start(15)),
        make_score_event(4, 1, 1, 0, entered_at=None),
    ]
    expected = [
        (minutes_after_start(0), 2, 2, 1, 1),
        (minutes_after_start(15), 1, 1, 0, 0),
    ]
    assert (
        run("entry_activity_stream", "window_start", score_events=events * 2)
        == expected
    )


def test_schedule_conflicts(run):
    pairings = [(1, 2), (3, 1), (4, 4), (None, 5), (None, None)]
    assert run(
        "schedule_conflicts",
        "team_id",
        team_matches=[
            match(tabl=n, home_team_id=h, visitor_team_id=v)
            for n, (h, v) in enumerate(pairings)
        ],
        teams=[dict(team_id=team) for team in (1, 2, 3, 4)],
    ) == [
        (1, 2, True, False, False),
        (4, 2, False, True, False),
        (5, 1, False, False, True),
    ]


def test_draw_scale_faults(run):
    assert run(
        "draw_scale_faults",
        "tournament_id",
        tournament_settings=[
            make_settings(mode, n, tournament_id=n)
            for n, mode in enumerate(["IMP"] * 4 + ["BAM"], 1)
        ],
        tabvp=[
            dict(tournament_id=tournament_id, dimp=margin)
            for tournament_id, margin in [(1, 0), (3, 1), (4, 0), (4, 0)]
        ],
    ) == [
        (2, "no_scale", 0, 0, 3),
        (3, "no_draw_row", 1, 0, 4.5),
        (4, "repeated_draw_row", 2, 2, 6),
    ]


def test_repaired_results(run):
    boards = [(0, 0), (100, 0)]
    assert run(
        "repaired_results",
        "tabl",
        tournament_settings=[make_settings(boards=2)],
        team_matches=[match(), match(tabl=2)],
        scores=[
            *make_match_scores(boards, boards),
            score(2, 1, 100),
            score(2, 1, 110, tabl=2),
        ],
    ) == [(1, 1, 3, 3, 5, 1, True)]


def test_consolidate_scores_uses_latest_upload_and_prefers_correction_sheet_on_tie(run):
    assert run(
        "consolidate_scores",
        "board",
        scores=[score(board, 1, 10) for board in (1, 2, 3, 4)],
        score_events=[make_score_event(board, board, 1, 20) for board in (2, 3, 4)],
        score_uploads=[
            upload(8, "1,1,1,3,1,30,1"),
            upload(9, "1,1,1,4,1,30,1", uploaded_at=minutes_after_start(1)),
        ],
        correction_uploads=[upload(1, "1,1,1,2,1,,1\n1,1,1,3,1,40,1\n1,1,1,4,1,40,1")],
    ) == [
        (1, 1, 10, 1, "stored"),
        (2, 1, 20, 1, "feed"),
        (3, 1, 40, 1, "paper"),
        (4, 1, 30, 1, "paper"),
    ]
