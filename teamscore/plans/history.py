"""Change history and point-in-time reports for scores, penalties and results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from teamscore.operators import feed, history
from teamscore.sources.archive import Source, load_table, load_tables
from teamscore.sources.snapshots import publish

SCORE_VERSIONS = "score_versions"

DEFAULT_MOMENT = datetime(2025, 6, 12, 19, 20, tzinfo=UTC)


def score_versions(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish every version of each slot's score, with the range of events over which it was valid."""
    return publish(
        history.score_versions(load_table(spark, source, "score_events")),
        out,
        SCORE_VERSIONS,
    )


def ledger_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each match's running ledger of manual penalties after every edit."""
    tables = load_tables(
        spark, source, "opening_ledger", "match_changes", "tournament_settings"
    )
    return history.ledger_history(
        tables.opening_ledger, tables.match_changes, tables.tournament_settings
    )


def match_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each match's running balance and margin after every entry, amendment and withdrawal."""
    tables = load_tables(spark, source, "score_events", "tournament_settings")
    return history.match_timeline(tables.score_events, tables.tournament_settings)


def overturned_results(spark: SparkSession, source: Source) -> DataFrame:
    """Find matches whose winner changed because scores were amended or withdrawn."""
    tables = load_tables(spark, source, "score_events", "tournament_settings")
    return feed.find_overturned_matches(tables.score_events, tables.tournament_settings)


def results_as_of(
    spark: SparkSession, source: Source, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return the feed's results as known at ``moment``, alongside the current results."""
    tables = load_tables(
        spark,
        source,
        "team_matches",
        "tournament_settings",
        "opening_ledger",
        "score_events",
        "match_changes",
    )
    return history.results_as_of(
        tables.team_matches,
        tables.tournament_settings,
        tables.opening_ledger,
        tables.score_events,
        tables.match_changes,
        moment,
    )
