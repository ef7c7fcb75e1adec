"""Individual rescoring stages, for inspecting or refreshing one table without running the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.keys import BOARD_KEY
from teamscore.operators import boards, forced_draw, ledger, segments
from teamscore.plans import table_names
from teamscore.plans.rescoring import get_effective_scores
from teamscore.sources.archive import Source, load_table, load_tables
from teamscore.sources.snapshots import publish


def complete_boards(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the audit table of boards that have both scores entered."""
    completed_boards = boards.complete_boards(
        get_effective_scores(load_table(spark, source, "scores"), out)
    )
    return publish(completed_boards, out, table_names.COMPLETE_BOARDS).select(BOARD_KEY)


def pair_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per paired board with its open-room and closed-room scores."""
    return boards.pair_rooms(load_table(spark, source, "scores"))


def board_scores(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the audit table of board points: outcomes in IMP mode, near-tie corrections in BAM mode."""
    tables = load_tables(spark, source, "scores", "tournament_settings")
    scored_boards = boards.board_scores(
        boards.pair_rooms(get_effective_scores(tables.scores, out)),
        tables.tournament_settings,
    )
    return publish(scored_boards, out, table_names.BOARD_SCORES)


def segment_balances(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the audit table of each team's raw points per segment and the resulting balance points."""
    return publish(
        segments.segment_balances(scored_segments(spark, source, out)),
        out,
        table_names.BALANCES,
    )


def segment_adjustments(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the audit table of each segment's computed correction: board points plus balance points."""
    return publish(
        segments.segment_adjustments(scored_segments(spark, source, out)),
        out,
        table_names.ADJUSTMENTS,
    )


def exclude_scores(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the scores table with the scores of IMP-mode tournaments flagged as excluded."""
    tables = load_tables(spark, source, "scores", "tournament_settings")
    scores = get_effective_scores(tables.scores, out)
    return publish(
        forced_draw.exclude_scores(scores, tables.tournament_settings),
        out,
        table_names.SCORES,
    )


def draw_vp_scale(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the victory-point scales with the correct draw value for each IMP-mode tournament."""
    tables = load_tables(spark, source, "tabvp", "tournament_settings")
    return publish(
        forced_draw.apply_draw_to_vp_scale(tables.tabvp, tables.tournament_settings),
        out,
        table_names.SCALES,
    )


def correction_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each manual edit with its ledger delta under BAM rules and under IMP rules."""
    return ledger.correction_deltas(load_table(spark, source, "match_changes"))


def scored_segments(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Return the tally, rules and points of every played segment in tournaments with valid settings."""
    tables = load_tables(spark, source, "scores", "tournament_settings")
    return segments.score_segments(
        boards.pair_rooms(get_effective_scores(tables.scores, out)),
        tables.tournament_settings,
    )
