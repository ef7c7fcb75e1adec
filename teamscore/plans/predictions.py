"""Ratings, forecasts and review lists from models trained on the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from teamscore.models import amendments, ratings, unusual_edits, win_probability
from teamscore.sources.archive import Source, load_table, load_tables

# By default, models train on data before this timestamp and predict on the rest.
LEARN_BEFORE = datetime(2025, 7, 1, tzinfo=UTC)


def team_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Rate every team in the archive, adjusting for opponent strength."""
    return ratings.fit_ratings(_load_match_edges(spark, source))


def match_forecast(
    spark: SparkSession, source: Source, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Forecast the margin of each match after the training cutoff from the teams' earlier results."""
    return ratings.forecast_edges(_load_match_edges(spark, source), learn_before)


def live_win_probability(
    spark: SparkSession, source: Source, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict each side's win probability at half-time for matches after the training cutoff."""
    tables = load_tables(spark, source, "team_matches", "scores", "tournament_settings")
    half_time_tallies = win_probability.compute_half_time_tallies(
        tables.team_matches, tables.scores, tables.tournament_settings
    )
    return win_probability.predict_win_probabilities(half_time_tallies, learn_before)


def amendment_risk(
    spark: SparkSession, source: Source, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict the probability that each newly entered score will be amended, so directors can prioritize checks."""
    return amendments.amendment_risk(
        load_table(spark, source, "score_events"), learn_before
    )


def unusual_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Rank tournaments for review by how erroneous or one-sided their manual edits appear."""
    tables = load_tables(
        spark, source, "match_changes", "team_matches", "tournament_settings"
    )
    return unusual_edits.rank_for_review(
        tables.match_changes, tables.team_matches, tables.tournament_settings
    )


def _load_match_edges(spark: SparkSession, source: Source) -> DataFrame:
    tables = load_tables(spark, source, "team_matches", "scores", "tournament_settings")
    return ratings.match_edges(
        tables.team_matches, tables.scores, tables.tournament_settings
    )
