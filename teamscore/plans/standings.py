"""Player-facing reports: match sheets, standings and yearly records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.keys import MATCH_KEY
from teamscore.operators import awards, pairings, sheets, standings
from teamscore.operators.amendments import (
    get_feed_amendments,
    get_paper_amendments,
    deduplicate_by_source_priority,
)
from teamscore.plans.ingest import SCORE_SOURCES, get_active_sheets
from teamscore.plans.rescoring import (
    RESULT_TABLES,
    compute_final_results,
    get_effective_ledger,
    get_effective_scores,
)
from teamscore.sources.archive import Source, load_tables
from teamscore.sources.scratch import materialize
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import publish

MATCH_SHEETS = "match_sheets"
STANDINGS = "standings"
PAIRINGS = "pairings"


def match_sheets(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish one sheet per match with a breakdown of its points, in JSON Lines format."""
    tables = load_tables(spark, source, *RESULT_TABLES, "teams")
    scores = get_effective_scores(tables.scores, out)
    ledger = get_effective_ledger(tables, out)
    sheets_df = sheets.match_sheets(
        tables.team_matches, scores, tables.tournament_settings, ledger, tables.teams
    )
    return publish(sheets_df, out, MATCH_SHEETS, "json")


def tournament_standings(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the teams of every tournament, ranked by their final victory points."""
    tables = load_tables(spark, source, *RESULT_TABLES, "teams")
    return publish(
        standings.tournament_standings(
            compute_final_results(tables, out), tables.teams
        ),
        out,
        STANDINGS,
    )


def next_round_pairings(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish Swiss pairings for every tournament's next round, based on the rescored standings."""
    tables = load_tables(spark, source, *RESULT_TABLES)
    return publish(
        pairings.next_round_pairings(
            compute_final_results(tables, out), tables.team_matches
        ),
        out,
        PAIRINGS,
    )


def standings_by_round(
    spark: SparkSession, source: Source, ledger_from: str | None = None
) -> DataFrame:
    """Return the standings after every round, with each team's change in rank."""
    return standings.standings_by_round(
        compute_final_results(load_tables(spark, source, *RESULT_TABLES), ledger_from)
    )


def break_ties(
    spark: SparkSession, source: Source, ledger_from: str | None = None
) -> DataFrame:
    """Rank tied teams by their head-to-head results, for awarding prizes."""
    return standings.break_ties(
        compute_final_results(load_tables(spark, source, *RESULT_TABLES), ledger_from)
    )


def penalty_impact(
    spark: SparkSession, source: Source, ledger_from: str | None = None
) -> DataFrame:
    """Return the effect of manual penalties and awards on team totals and ranks."""
    return standings.penalty_impact(
        compute_final_results(load_tables(spark, source, *RESULT_TABLES), ledger_from)
    )


def team_season_totals(
    spark: SparkSession, source: Source, ledger_from: str | None = None
) -> DataFrame:
    """Return each team's yearly record across all tournaments in the archive."""
    return standings.aggregate_season_totals(
        compute_final_results(load_tables(spark, source, *RESULT_TABLES), ledger_from)
    )


def score_artificial_results(
    spark: SparkSession, source: Source, ledger_from: str | None = None
) -> DataFrame:
    """Rescore the matches in which a director awarded a result such as ``A+`` or ``60%``, in a file or on a sheet.

    Their other boards use the latest paper, terminal or stored scores, and manual penalties are applied.
    """
    tables = load_tables(spark, source, *{*RESULT_TABLES, *SCORE_SOURCES})
    settings = tables.tournament_settings
    active_sheets = get_active_sheets(tables.correction_uploads, ledger_from)
    paper_amendments = materialize(
        get_paper_amendments(tables.score_uploads, active_sheets)
    )
    awarded_boards = materialize(awards.get_awarded_boards(paper_amendments, settings))
    filter_affected = KeySelection.of(awarded_boards, MATCH_KEY, scattered=True).rows_of
    amendments = materialize(
        deduplicate_by_source_priority(
            get_feed_amendments(filter_affected(tables.score_events)),
            filter_affected(paper_amendments),
        )
    )
    ledger = get_effective_ledger(tables, ledger_from)
    return awards.compute_results_with_awards(
        awarded_boards,
        filter_affected(tables.team_matches),
        filter_affected(tables.scores),
        amendments,
        settings,
        ledger,
    )
