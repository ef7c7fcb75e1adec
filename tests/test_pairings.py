"""Tests that range-partitioned pairing produces the same table assignments as the sequential algorithm."""

import random
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from teamscore.operators.pairings import pair_arrivals, seat_teams
from teamscore.plans.standings import next_round_pairings
from teamscore.skew.groups import GROUP_ROWS_SETTING
from tests.support.compare import assert_same_rows, values
from tests.support.faults import session_settings
from tests.support.rows import (
    match,
    make_opening_ledger_row,
    make_board_scores,
    make_settings,
    write_archive,
)


@given(st.integers(0, 9), st.sets(st.sampled_from(list(combinations(range(9), 2)))))
def test_pair_arrivals_matches_sequential_pairing_until_first_unpaired_team(
    team_count, past_pairings
):
    standings = [
        (team, [sum(pair) - team for pair in past_pairings if team in pair])
        for team in range(team_count)
    ]
    pairs, unpaired_teams = pair_arrivals([], standings)
    finalized_pairs = sorted(
        pair for pair in pairs if pair[0] < min(unpaired_teams, default=team_count)
    )
    remaining_entrants = [
        entrant
        for entrant in standings
        if not any(entrant[0] in pair for pair in finalized_pairs)
    ]
    assert [
        *((*pair, False) for pair in finalized_pairs),
        *seat_teams(remaining_entrants),
    ] == list(seat_teams(standings))
    assert not remaining_entrants or {
        team for team, _ in remaining_entrants[1:]
    } <= set(remaining_entrants[0][1])


def test_range_partitioning_large_leagues_preserves_pairings(spark, root):
    def generate_past_pairings(team_count):
        """Generate a history where most adjacent teams have met and one team has played every lower-ranked team.

        No team has points, so teams are ranked by ID.
        """
        neighbour_pairs = [
            (team, team + gap)
            for gap in (1, 2, 3)
            for team in range(team_count - gap)
            if rng.random() < 0.6
        ]
        return [
            *neighbour_pairs,
            *((team_count - 60, team) for team in range(team_count)),
        ]

    rng = random.Random(0)
    league_sizes = {1: 401, 2: 200, 3: 6}
    matches = [
        match(
            tournament_id=league,
            tabl=table,
            home_team_id=home,
            visitor_team_id=visitors,
        )
        for league, team_count in league_sizes.items()
        for table, (home, visitors) in enumerate(generate_past_pairings(team_count))
    ]
    settings = [make_settings(tournament_id=league) for league in league_sizes]
    scores = [
        row
        for match_row in matches
        for row in make_board_scores(
            (0, 0), tournament_id=match_row["tournament_id"], tabl=match_row["tabl"]
        )
    ]
    penalties = [
        make_opening_ledger_row(
            -6, -6, tournament_id=match_row["tournament_id"], tabl=match_row["tabl"]
        )
        for match_row in matches
    ]
    tables = dict(
        tournament_settings=settings,
        team_matches=matches,
        scores=scores,
        opening_ledger=penalties,
    )
    archive = write_archive(root, **tables)

    expected = next_round_pairings(spark, archive)
    with session_settings(spark, {GROUP_ROWS_SETTING: "40"}):
        assert_same_rows(next_round_pairings(spark, archive), expected)
    assert (1, True) in values(expected, "tournament_id", "rematch")
