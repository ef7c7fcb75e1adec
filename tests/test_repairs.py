"""Tests comparing suggested tournament settings with the actual settings."""

from pyspark.sql.functions import avg, col, count

from teamscore.keys import TOURNAMENT_KEY
from teamscore.operators.repairs import suggest_settings
from teamscore.operators.settings import get_usable_settings
from teamscore.sources.archive import load_tables
from tests.support.compare import values
from tests.support.rows import frame, match, make_board_scores, make_settings


def test_missing_settings_are_inferred_from_scores_and_corrections(
    spark, sample_archive
):
    tables = load_tables(
        spark, sample_archive, "tournament_settings", "team_matches", "scores"
    )
    suggested_df = suggest_settings(
        frame(spark, "tournament_settings"), tables.team_matches, tables.scores
    )
    comparison_df = suggested_df.alias("suggested").join(
        get_usable_settings(tables.tournament_settings).alias("true"), TOURNAMENT_KEY
    )
    is_length_correct, is_mode_correct = (
        (col(f"suggested.{column}") == col(f"true.{column}")).cast("int")
        for column in ("boardspersegment", "scoring_mode")
    )
    length_accuracy, mode_accuracy, mode_coverage = comparison_df.agg(
        avg(is_length_correct),
        avg(is_mode_correct),
        count(is_mode_correct) / count("*"),
    ).first()
    assert length_accuracy >= 0.97 and mode_accuracy >= 0.97
    assert mode_coverage >= 0.7


def test_consistent_settings_values_take_precedence_over_inferred_values(spark):
    suggested_df = suggest_settings(
        frame(
            spark,
            "tournament_settings",
            [
                make_settings("imp", 3),
                make_settings("IMP ", 4),
                make_settings(None, tournament_id=2),
            ],
        ),
        frame(spark, "team_matches", [match(corrh=1, corrv=1), match(tournament_id=3)]),
        frame(spark, "scores", make_board_scores((0, 0), (0, None))),
    )
    assert values(suggested_df) == [
        (1, "repeated_settings", 2, "scores", "IMP", "settings"),
        (2, "unknown_mode", 4, "settings", None, None),
        (3, "no_settings", None, None, None, None),
    ]
