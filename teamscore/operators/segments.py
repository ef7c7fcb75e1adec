"""Aggregate boards into segments and compute their balances, balance points and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from teamscore.functions.scoring import (
    BAM,
    Tally,
    balance_points,
    max_balance,
    negate_for_visitor,
    rebase_balance_points,
)
from teamscore.keys import SEGMENT_KEY
from teamscore.operators.settings import with_segment_size


def aggregate_segment_tallies(boards: DataFrame) -> DataFrame:
    """Aggregate complete boards into one row per segment with the :class:`Tally` of its paired boards."""
    return boards.groupBy(SEGMENT_KEY).agg(*Tally.of_board().summed())


def with_points(tallies: DataFrame) -> DataFrame:
    """Score rows that contain a tally and their tournament's rules.

    Adds the ``shift``, each side's balance points (``h_points``, ``v_points``) and each side's
    combined balance and board correction (``h_total``, ``v_total``).
    """
    mode = col("scoring_mode")
    boards_per_segment = col("boardspersegment")
    shift = col("shift")
    h_points = rebase_balance_points(shift, mode, boards_per_segment)
    v_points = rebase_balance_points(
        negate_for_visitor(shift), mode, boards_per_segment
    )
    board_points = when(mode == BAM, col("tie_correction")).otherwise(col("board_lead"))
    tallies_with_shift = tallies.withColumn(
        "shift", balance_points(col("h_saldo"), col("v_saldo"), boards_per_segment)
    )
    return tallies_with_shift.withColumns(
        {
            "h_points": h_points,
            "v_points": v_points,
            "h_total": h_points + board_points,
            "v_total": v_points - board_points,
        }
    )


def score_segments(paired_boards: DataFrame, settings: DataFrame) -> DataFrame:
    """Score the segments of usable tournaments from paired boards, returning each one's tally, rules and points."""
    return score_tallies(aggregate_segment_tallies(paired_boards), settings)


def score_tallies(tallies: DataFrame, settings: DataFrame) -> DataFrame:
    """Score the segments of usable tournaments from their tallies, dropping segments with no paired boards."""
    return with_points(
        with_segment_size(tallies.where(col("paired_boards") > 0), settings)
    )


def segment_balances(segments: DataFrame) -> DataFrame:
    """Select the balances and balance points of scored segments."""
    return segments.select(
        *SEGMENT_KEY,
        "scoring_mode",
        "h_saldo",
        "v_saldo",
        max_balance(col("h_saldo"), col("v_saldo")).alias("max_saldo"),
        "shift",
        "h_points",
        "v_points",
    )


def segment_adjustments(segments: DataFrame) -> DataFrame:
    """Select the corrections of scored segments, before manual penalties."""
    return segments.select(
        *SEGMENT_KEY, "scoring_mode", "paired_boards", "h_total", "v_total"
    )
