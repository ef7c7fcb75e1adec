"""Suggested repairs for an archive. These reports are read-only; a director decides which fixes to apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.operators import repairs
from teamscore.plans.rescoring import RESULT_TABLES, get_effective_ledger
from teamscore.sources.archive import Source, load_tables


def suggest_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the likely match length and scoring mode of each tournament that a rescore rejects for its settings."""
    tables = load_tables(spark, source, "tournament_settings", "team_matches", "scores")
    return repairs.suggest_settings(
        tables.tournament_settings, tables.team_matches, tables.scores
    )


def draw_scale_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find IMP-mode tournaments whose victory-point scale cannot force a draw, and suggest the draw value to load."""
    tables = load_tables(spark, source, "tabvp", "tournament_settings")
    return repairs.draw_scale_faults(tables.tabvp, tables.tournament_settings)


def repaired_results(
    spark: SparkSession, source: Source, ledger_from: str | None = None
) -> DataFrame:
    """Show how results would change if boards dropped for exact duplicate scores were deduplicated and counted."""
    tables = load_tables(spark, source, *RESULT_TABLES)
    ledger = get_effective_ledger(tables, ledger_from)
    return repairs.repaired_results(
        tables.team_matches, tables.scores, tables.tournament_settings, ledger
    )
