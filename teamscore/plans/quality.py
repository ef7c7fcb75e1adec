"""Data quality reports for directors on records that are incomplete, inconsistent or at risk of being lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.operators import feed, history, ledger, quality, sampling
from teamscore.plans.audit import scored_segments
from teamscore.sources.archive import Source, load_table, load_tables
from teamscore.sources.snapshots import publishing

UNPAIRED_BOARDS = "unpaired_boards"
SCORE_QUARANTINE = "score_quarantine"


def pending_rescores(spark: SparkSession, source: Source) -> DataFrame:
    """Find tournaments that need rescoring because scores arrived after their last rescore."""
    tables = load_tables(
        spark, source, "match_changes", "score_events", "score_uploads"
    )
    return quality.pending_rescores(
        tables.match_changes, tables.score_events, tables.score_uploads
    )


def schedule_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find teams that are unregistered or scheduled twice in a round, since their points distort the standings."""
    tables = load_tables(spark, source, "team_matches", "teams")
    return quality.schedule_conflicts(tables.team_matches, tables.teams)


def round_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize score entry progress per round, so that results are published only when final."""
    tables = load_tables(spark, source, "team_matches", "scores", "tournament_settings")
    return quality.round_progress(
        tables.team_matches, tables.scores, tables.tournament_settings
    )


def unpaired_boards(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the boards excluded from rescoring, with the reason, and quarantine their score rows."""
    scores = load_table(spark, source, "scores")
    with publishing(spark, out) as draft:
        unpaired_df = draft.replace(
            UNPAIRED_BOARDS, quality.unpaired_boards(scores)
        ).result()
        draft.replace(
            SCORE_QUARANTINE, quality.select_unpaired_scores(scores, unpaired_df)
        )
    return unpaired_df


def irregular_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Find scores that are not ordinary table results, and flag whether a rescore still counts them."""
    return quality.irregular_scores(load_table(spark, source, "scores"))


def orphan_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find scores, penalties and log rows that are excluded from results because they reference a missing match."""
    tables = load_tables(
        spark,
        source,
        "team_matches",
        "scores",
        "score_events",
        "match_changes",
        "opening_ledger",
    )
    return quality.orphan_matches(
        tables.team_matches,
        tables.scores,
        tables.score_events,
        tables.match_changes,
        tables.opening_ledger,
    )


def reconcile_score_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Find slots where the stored scores differ from the terminal feed."""
    tables = load_tables(spark, source, "scores", "score_events")
    return feed.find_feed_mismatches(tables.scores, tables.score_events)


def uncaptured_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Find corrections missing from the change log, which the next rescore would overwrite."""
    tables = load_tables(
        spark, source, "opening_ledger", "match_changes", "team_matches"
    )
    return history.uncaptured_corrections(
        tables.opening_ledger, tables.match_changes, tables.team_matches
    )


def voided_ledger_sides(spark: SparkSession, source: Source) -> DataFrame:
    """Find penalties that a rescore drops because null propagation left their side of the ledger permanently null."""
    tables = load_tables(
        spark, source, "opening_ledger", "match_changes", "tournament_settings"
    )
    return ledger.find_voided_sides(
        tables.opening_ledger, tables.match_changes, tables.tournament_settings
    )


def ignored_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Find extra segments whose points are computed but not included in the match result."""
    return quality.ignored_segments(scored_segments(spark, source))


def audit_sample(
    spark: SparkSession, source: Source, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each tournament's paired boards, to check against the paper sheets."""
    return sampling.audit_sample(load_table(spark, source, "scores"), one_in, seed)
