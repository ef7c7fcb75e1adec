"""Analyze the sensitivity of match results to individual boards, the scoring mode and rule parameters."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, signum, when

from teamscore.functions.scoring import (
    HIGH_DIVISOR,
    LOW_DIVISOR,
    POINTS_PER_BOARD,
    TIE_MARGIN,
    Tally,
    balance_points,
    board_outcome,
    by_balance_tier,
    draw_points,
    max_balance,
)
from teamscore.keys import MATCH_KEY
from teamscore.operators.boards import filter_counted_segment, pair_rooms
from teamscore.operators.settings import with_segment_size
from teamscore.skew.groups import find_large_groups, with_group_totals

RULE_PARAMETER_COLUMNS = ["tie_margin", "low_divisor", "high_divisor"]
TIERS = ["top_tier", "middle_tier", "level_tier"]
OUTCOMES = {"home_wins": 1, "draws": 0, "visitor_wins": -1}


def decisive_boards(scores: DataFrame, settings: DataFrame) -> DataFrame:
    """Find the counted boards whose removal would change the match outcome.

    Each board's tally is subtracted from the match tally to avoid rescoring the match once per board.
    """
    scores = filter_counted_segment(scores)
    board_tally = Tally.of_board()
    match_tally = Tally.from_columns()
    segment_size = col("boardspersegment")
    pairs = with_group_totals(
        pair_rooms(scores),
        MATCH_KEY,
        find_large_groups(scores, MATCH_KEY),
        **board_tally.named(),
    )
    return (
        with_segment_size(pairs, settings)
        .withColumns(
            {
                "margin": match_tally.margin(segment_size),
                "margin_without": match_tally.minus(board_tally).margin(segment_size),
            }
        )
        .where(signum("margin") != signum("margin_without"))
        .select(
            *MATCH_KEY,
            "board",
            "open_score",
            "closed_score",
            "margin",
            "margin_without",
        )
    )


def mode_disagreements(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """Find the matches that score differently in IMP and BAM mode, with counts for the two possible causes.

    A missing board is a tie in IMP mode but earns no points in BAM mode. A nonzero difference
    below the tie margin is a tie in IMP mode but remains a win in BAM mode.
    """
    is_near_tie = F.abs("difference").between(1, TIE_MARGIN - 1)
    matches = (
        filter_counted_segment(pairs)
        .groupBy(MATCH_KEY)
        .agg(
            *Tally.of_board().summed(), count_if(is_near_tie).alias("small_differences")
        )
    )
    match_tally = Tally.from_columns()
    segment_size = col("boardspersegment")
    shift = col("shift")
    margin = match_tally.board_lead + shift
    h_board_points = match_tally.h_shown + match_tally.tie_correction
    v_board_points = match_tally.paired_boards * POINTS_PER_BOARD - h_board_points
    return (
        with_segment_size(matches, settings)
        # The balance points are the same in both modes, so only the board points are compared.
        .where(
            (match_tally.paired_boards != segment_size)
            | (h_board_points != segment_size + match_tally.board_lead)
        )
        .withColumn("shift", match_tally.shift(segment_size))
        .select(
            *MATCH_KEY,
            (draw_points(segment_size) + margin).alias("imp_h"),
            (draw_points(segment_size) - margin).alias("imp_v"),
            (h_board_points + segment_size / 2 + shift).alias("bam_h"),
            (v_board_points + segment_size / 2 - shift).alias("bam_v"),
            (segment_size - match_tally.paired_boards).alias("missing_boards"),
            "small_differences",
        )
    )


def rule_sensitivity(
    pairs: DataFrame,
    settings: DataFrame,
    tie_margins: tuple[int, ...] = (0, 10, 20),
    low_divisors: tuple[int, ...] = (5, 10, 20),
    high_divisors: tuple[int, ...] = (2, 3, 4),
) -> DataFrame:
    """Count tiers, outcomes and changed outcomes for every combination of the given rule parameters.

    Boards are aggregated once, with one lead column per tie margin. Each match is then exploded to one row per
    combination in the same task that aggregates those rows, so the exploded rows are never shuffled.
    """
    lead_aggs = [
        F.sum(board_outcome(col("difference"), margin)).alias(f"lead_{margin}")
        for margin in tie_margins
    ]
    matches = (
        filter_counted_segment(pairs)
        .groupBy(MATCH_KEY)
        .agg(*Tally.of_board().summed(), *lead_aggs)
    )
    rules_sql = ", ".join(
        str(rule) for rule in product(tie_margins, low_divisors, high_divisors)
    )
    exploded_rules = expr(f"inline(array({rules_sql}))").alias(*RULE_PARAMETER_COLUMNS)

    match_tally = Tally.from_columns()
    segment_size = col("boardspersegment")
    divisors = {name: col(name) for name in ("low_divisor", "high_divisor")}
    lead = coalesce(
        *(
            when(col("tie_margin") == margin, col(f"lead_{margin}"))
            for margin in tie_margins
        )
    )
    outcomes = (
        with_segment_size(matches, settings)
        .withColumn("actual", signum(match_tally.margin(segment_size)))
        .select("*", exploded_rules)
        .withColumn("tier", _tier_index(**divisors))
        .withColumn(
            "outcome",
            signum(
                lead
                + balance_points(
                    match_tally.h_saldo, match_tally.v_saldo, segment_size, **divisors
                )
            ),
        )
    )
    # A null placeholder row keeps each rule in the output when there are no matches, without affecting the counts.
    placeholders = pairs.sparkSession.range(1).select(exploded_rules)
    return (
        outcomes.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(RULE_PARAMETER_COLUMNS)
        .agg(
            *_tier_counts(col("tier")),
            *(
                count_if(col("outcome") == sign).alias(name)
                for name, sign in OUTCOMES.items()
            ),
            count_if(col("outcome") != col("actual")).alias("changed"),
        )
    )


def balance_tier_summary(segments: DataFrame) -> DataFrame:
    """Summarize tier counts and the balance shift's effect on the board lead, by scoring mode and segment length."""
    h_saldo, v_saldo, lead, shift = map(
        col, ("h_saldo", "v_saldo", "board_lead", "shift")
    )
    balance_diff = F.abs(h_saldo - v_saldo)
    larger_balance = max_balance(h_saldo, v_saldo)
    on_boundary = (balance_diff > 0) & larger_balance.isin(
        balance_diff * LOW_DIVISOR, balance_diff * HIGH_DIVISOR
    )
    return segments.groupBy("scoring_mode", "boardspersegment").agg(
        count("*").alias("segments"),
        *_tier_counts(_tier_index()),
        count_if(on_boundary).alias("on_boundary"),
        count_if(larger_balance == 0).alias("all_zero"),
        count_if((lead == 0) & (shift != 0)).alias("ties_broken"),
        count_if((lead != 0) & (lead + shift == 0)).alias("leads_cancelled"),
        count_if(lead * (lead + shift) < 0).alias("leads_reversed"),
    )


def _tier_index(**divisors: Column) -> Column:
    """Return the index of a row's balance tier in :data:`TIERS`."""
    return by_balance_tier(
        col("h_saldo"), col("v_saldo"), range(len(TIERS)), **divisors
    )


def _tier_counts(tier: Column) -> list[Column]:
    return [count_if(tier == index).alias(name) for index, name in enumerate(TIERS)]
