"""The models are accurate on held-out matches, and never see what they are to predict."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from teamscore.keys import MATCH_KEY, SLOT_KEY
from teamscore.models import amendments, ratings, win_probability
from teamscore.models.unusual_edits import MISTAKE_TYPES, rank_for_review
from teamscore.plans import predictions
from teamscore.plans.predictions import LEARN_BEFORE
from teamscore.sources.archive import load_table, load_tables
from tests.support.compare import assert_same_rows, get_expected_rows, query, values
from tests.support.rows import (
    minutes_after_start,
    change,
    frame,
    match,
    make_board_scores,
    make_settings,
)


def with_later_scores_negated(tables):
    """The scores, with those of the matches to predict turned round."""
    later = tables.team_matches.select(
        *MATCH_KEY, (col("starts_at") >= LEARN_BEFORE).alias("later")
    )
    negated = col("later") & col("score").between(-7600, 7600)
    return tables.scores.join(later, MATCH_KEY, "left").withColumn(
        "score", when(negated, -col("score")).otherwise(col("score"))
    )


def test_amendment_risk_separates_amended_entries_and_is_calibrated(
    spark, large_archive
):
    entries = predictions.amendment_risk(spark, large_archive).toArrow().to_pandas()
    amended = entries.amended.sum()
    kept = (~entries.amended).sum()
    area_under_curve = (
        entries.risk.rank()[entries.amended].sum() - amended * (amended + 1) / 2
    ) / (amended * kept)
    assert area_under_curve >= 0.88
    assert entries.risk.mean() == pytest.approx(entries.amended.mean(), rel=0.1)


def test_amendment_risk_labels_first_entries_and_ignores_their_later_events(
    spark, messy_archive
):
    events = load_table(spark, messy_archive, "score_events")
    risks = amendments.amendment_risk(events, LEARN_BEFORE)
    expected = query(
        messy_archive,
        f"""SELECT own.seq, own.score, bool_or(own.score IS DISTINCT FROM other.score) AS amended
            FROM score_events own JOIN score_events other USING (tournament_id, rnd, segment, tabl, board, room)
            WHERE own.score IS NOT NULL AND own.received_at >= '{LEARN_BEFORE}'
            GROUP BY own.seq, own.score HAVING own.seq = min(other.seq)""",
    )
    assert_same_rows(risks.select(expected.column_names), expected)

    revisions = events.join(risks.drop("seq", "score"), SLOT_KEY).join(
        risks, "seq", "left_anti"
    )
    blind = amendments.amendment_risk(
        events.join(revisions.select("seq"), "seq", "left_anti"), LEARN_BEFORE
    )
    assert not blind.where("amended").count()
    assert dict(values(blind, "seq", "risk")) == pytest.approx(
        dict(values(risks, "seq", "risk"))
    )


def test_win_probabilities_beat_the_shares_of_the_outcomes(spark, large_archive):
    matches = (
        predictions.live_win_probability(spark, large_archive).toArrow().to_pandas()
    )
    chances = matches[["p_home", "p_draw", "p_visitor"]].to_numpy()
    happened = matches.outcome.to_numpy()[:, None] == np.array(
        ["home", "draw", "visitor"]
    )
    shares = happened.mean(axis=0)
    assert (chances > 0).all() and np.allclose(chances.sum(axis=1), 1)
    assert np.log(chances[happened]).mean() / (shares @ np.log(shares)) <= 0.8


def test_win_probabilities_use_only_the_first_half_of_finished_matches(spark):
    first_half = (420, 170)
    boards = {
        1: [first_half, (100, 100), (100, 100)],
        2: [first_half, (170, 420), (100, 100)],
        3: [first_half, (-800, 620), (-50, 420)],
        4: [first_half, (100, 100), (100, None)],
    }
    fixtures = [dict(rnd=rnd, tabl=table) for rnd in (0, 1) for table in boards]
    half_times = win_probability.compute_half_time_tallies(
        frame(
            spark,
            "team_matches",
            [
                match(**key, starts_at=minutes_after_start(key["rnd"]))
                for key in fixtures
            ],
        ),
        frame(
            spark,
            "scores",
            [
                row
                for key in fixtures
                for row in make_board_scores(*boards[key["tabl"]], **key)
            ],
        ),
        frame(spark, "tournament_settings", [make_settings(boards=3)]),
    )
    chances = win_probability.predict_win_probabilities(
        half_times, learn_before=minutes_after_start(1)
    )
    assert values(chances, "rnd", "tabl", "outcome") == [
        (1, 1, "home"),
        (1, 2, "draw"),
        (1, 3, "visitor"),
    ]
    assert len(set(values(chances, "p_home", "p_draw", "p_visitor"))) == 1

    without_history = win_probability.predict_win_probabilities(
        half_times, learn_before=minutes_after_start(-1)
    )
    assert np.allclose(
        values(without_history, "p_home", "p_draw", "p_visitor"), np.full((6, 3), 1 / 3)
    )


def test_forecasts_beat_always_predicting_a_draw(spark, large_archive):
    forecasts = predictions.match_forecast(spark, large_archive).toArrow().to_pandas()
    exact = (
        get_expected_rows(large_archive, "match_edges")
        .to_pandas()
        .query("starts_at >= @LEARN_BEFORE")
    )
    assert (
        len(forecasts.merge(exact, on=[*MATCH_KEY, "edge"]))
        == len(forecasts)
        == len(exact)
    )
    assert np.linalg.norm(
        forecasts.edge - forecasts.predicted_edge
    ) <= 0.97 * np.linalg.norm(forecasts.edge)


def test_forecasts_ignore_the_scores_of_the_matches_to_predict(spark, messy_archive):
    tables = load_tables(
        spark, messy_archive, "team_matches", "scores", "tournament_settings"
    )
    actual, altered = (
        ratings.forecast_edges(
            ratings.match_edges(tables.team_matches, rows, tables.tournament_settings),
            LEARN_BEFORE,
        )
        for rows in (tables.scores, with_later_scores_negated(tables))
    )
    assert values(actual, *MATCH_KEY, "edge") != values(altered, *MATCH_KEY, "edge")
    assert np.allclose(
        values(actual, *MATCH_KEY, "predicted_edge"),
        values(altered, *MATCH_KEY, "predicted_edge"),
    )


def test_planted_mistakes_disputes_and_favours_top_the_review_list_and_a_large_league_does_not(
    spark,
):
    # The misconduct is made up for the test.
    league = 1
    careless = 2
    partial = 3
    quarrelsome = 5
    favourite = 4
    dice, matches, changes = random.Random(5), [], []
    for tournament in range(1, 60):
        for rnd in range(600 if tournament == league else 40):
            key = dict(tournament_id=tournament, rnd=rnd)
            home, visitors = dice.sample(range(8), 2)
            amount = dice.choice([-0.5, -0.5, -1, -2, 0.5])
            if tournament == careless and rnd < 5:
                amount = [-50, -5, 100, None, -0.05][rnd]
            if tournament == partial and rnd < 25:
                home, visitors, amount = (
                    (favourite, 0, 0.5) if rnd % 2 else (1, favourite, -1)
                )
            matches.append(match(**key, home_team_id=home, visitor_team_id=visitors))
            changes.append(change(len(changes), 0, amount, **key))
    changes += [
        change(-seq, 0, 0.5 * (-1) ** seq, tournament_id=quarrelsome, rnd=7)
        for seq in range(1, 17)
    ]
    changes += [
        change(-100 - rnd, 0, -0.5, tournament_id=league, rnd=rnd) for rnd in range(200)
    ]

    ranking = rank_for_review(
        frame(spark, "match_changes", changes * 2),
        frame(spark, "team_matches", matches),
        frame(spark, "tournament_settings", [make_settings(tournament_id=careless)]),
    )
    flagged = ranking.where(col("finding") != "none")
    assert values(flagged, "review_rank") == [(1,), (2,), (3,)]
    assert values(
        flagged,
        "tournament_id",
        "finding",
        *MISTAKE_TYPES,
        "favoured_team_id",
        "disputed_rnd",
    ) == [
        (careless, "likely_mistakes", 1, 2, 2, None, None),
        (partial, "favours_team", 0, 0, 0, favourite, None),
        (quarrelsome, "disputed_match", 0, 0, 0, None, 7),
    ]


def test_splitting_busy_teams_and_long_matches_changes_no_result(
    spark, messy_archive, request
):
    tables = load_tables(
        spark, messy_archive, "team_matches", "scores", "tournament_settings"
    )
    inputs = (tables.team_matches, tables.scores, tables.tournament_settings)

    def results():
        rated = dict(
            values(
                ratings.fit_ratings(ratings.match_edges(*inputs)), "team_id", "rating"
            )
        )
        return rated, values(win_probability.compute_half_time_tallies(*inputs))

    rated, half_times = results()
    request.getfixturevalue("tiny_tasks")
    assert half_times and results() == (pytest.approx(rated), half_times)
