"""Suggest repairs for data errors that exclude tournaments and boards from a rescore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    signum,
    struct,
    trim,
    upper,
    when,
)

from teamscore.functions.points import add_points
from teamscore.functions.scoring import BAM, IMP, draw_points
from teamscore.keys import BOARD_KEY, MATCH_KEY, SEGMENT_KEY, SLOT_KEY, TOURNAMENT_KEY
from teamscore.operators.boards import complete_boards
from teamscore.operators.matches import match_result, rescore_boards, join_match_rules
from teamscore.operators.quality import unpaired_boards
from teamscore.operators.settings import (
    restrict_to_mode,
    find_rejected_tournaments,
    count_scale_rows,
    get_usable_settings,
)
from teamscore.skew.groups import join_skewed_lookup
from teamscore.skew.joins import join_lookup, semi_join
from teamscore.sources.scratch import materialize


def suggest_settings(
    settings: DataFrame, matches: DataFrame, scores: DataFrame
) -> DataFrame:
    """Infer each rejected tournament's rules and report their source. Rules that cannot be inferred are null.

    A value shared by all settings rows takes precedence, ignoring case and padding in the mode. Otherwise
    the length is the most common number of boards per segment, and the mode is inferred from the corrections
    of earlier rescores: a match's corrections sum to the length in BAM mode and to zero in IMP mode.
    """
    rejected = materialize(find_rejected_tournaments(settings, matches, scores))
    normalized_mode = upper(trim("scoring_mode"))
    configured_rules = settings.groupBy(TOURNAMENT_KEY).agg(
        _single_distinct_value(col("boardspersegment")).alias("stated_length"),
        _single_distinct_value(
            when(normalized_mode.isin(BAM, IMP), normalized_mode)
        ).alias("stated_mode"),
    )
    segment_lengths = materialize(
        rejected.join(configured_rules, TOURNAMENT_KEY, "left")
        .join(
            _most_common_segment_lengths(
                join_skewed_lookup(scores, rejected, TOURNAMENT_KEY, "left_semi")
            ),
            TOURNAMENT_KEY,
            "left",
        )
        .withColumn("boardspersegment", coalesce("stated_length", "played_length"))
    )

    correction_sum = add_points("corrh", "corrv")
    votes = col("votes")
    bam_vote = when(correction_sum == col("boardspersegment"), 1).when(
        (correction_sum == 0) & (col("corrh") != 0), -1
    )
    corrections = join_lookup(
        matches.select(*TOURNAMENT_KEY, "corrh", "corrv"),
        segment_lengths,
        TOURNAMENT_KEY,
    )
    inferred_mode = when(votes > 0, BAM).when(votes < 0, IMP)
    return segment_lengths.join(
        corrections.groupBy(TOURNAMENT_KEY).agg(F.sum(bam_vote).alias("votes")),
        TOURNAMENT_KEY,
        "left",
    ).select(
        *TOURNAMENT_KEY,
        "reason",
        "boardspersegment",
        _first_non_null_source(
            settings=col("stated_length"), scores=col("played_length")
        ).alias("length_from"),
        coalesce("stated_mode", inferred_mode).alias("scoring_mode"),
        _first_non_null_source(
            settings=col("stated_mode"), corrections=inferred_mode
        ).alias("mode_from"),
    )


def draw_scale_faults(scales: DataFrame, settings: DataFrame) -> DataFrame:
    """Return IMP-mode tournaments whose scale does not have exactly one margin-0 row, as the forced draw requires."""
    draw_rows = col("draw_rows")
    finding = (
        when(col("scale_rows") == 0, "no_scale")
        .when(draw_rows == 0, "no_draw_row")
        .otherwise("repeated_draw_row")
    )
    return (
        get_usable_settings(restrict_to_mode(settings, IMP))
        .join(count_scale_rows(scales), TOURNAMENT_KEY, "left")
        .fillna(0, ["scale_rows", "draw_rows"])
        .where(draw_rows != 1)
        .withColumns(
            {"finding": finding, "draw_vp": draw_points(col("boardspersegment"))}
        )
        .select(*TOURNAMENT_KEY, "finding", "scale_rows", "draw_rows", "draw_vp")
    )


def repaired_results(
    matches: DataFrame, scores: DataFrame, settings: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare results before and after deduplication for matches with boards excluded by duplicate scores."""
    repairable_boards = materialize(
        unpaired_boards(scores).where("repairable").select(BOARD_KEY)
    )
    affected_matches = repairable_boards.groupBy(MATCH_KEY).agg(
        count("*").alias("repaired_boards")
    )
    affected_scores = materialize(
        join_skewed_lookup(
            scores.select(*SLOT_KEY, "score"), affected_matches, MATCH_KEY, "left_semi"
        )
    )
    boards = complete_boards(affected_scores)
    repaired_boards = complete_boards(
        semi_join(affected_scores.distinct(), repairable_boards, BOARD_KEY)
    )

    matches_with_rules = materialize(
        join_match_rules(semi_join(matches, affected_matches, MATCH_KEY), settings)
    )
    current_results = match_result(rescore_boards(matches_with_rules, boards, ledger))
    repaired_results = match_result(
        rescore_boards(matches_with_rules, boards.unionByName(repaired_boards), ledger)
    ).select(
        *MATCH_KEY,
        col("h_vp").alias("h_vp_repaired"),
        col("v_vp").alias("v_vp_repaired"),
    )
    current_winner, repaired_winner = (
        signum(col(f"h_vp{suffix}") - col(f"v_vp{suffix}"))
        for suffix in ("", "_repaired")
    )
    return (
        current_results.join(repaired_results, MATCH_KEY)
        .join(affected_matches, MATCH_KEY)
        .select(
            *MATCH_KEY,
            "repaired_boards",
            "h_vp",
            "v_vp",
            "h_vp_repaired",
            "v_vp_repaired",
        )
        .withColumn("overturned", current_winner != repaired_winner)
    )


def _most_common_segment_lengths(scores: DataFrame) -> DataFrame:
    """Return each tournament's most common number of boards per segment, breaking ties by the larger number."""
    return (
        scores.groupBy(SEGMENT_KEY)
        .agg(count_distinct("board").cast("int").alias("length"))
        .groupBy(*TOURNAMENT_KEY, "length")
        .count()
        .groupBy(TOURNAMENT_KEY)
        .agg(F.max(struct("count", "length"))["length"].alias("played_length"))
    )


def _single_distinct_value(value: Column) -> Column:
    """Return an aggregate expression for the group's distinct non-null value, or null unless there is exactly one."""
    return when(F.min(value) == F.max(value), F.min(value))


def _first_non_null_source(**values: Column) -> Column:
    """Return the name of the first keyword argument whose column is not null."""
    return coalesce(
        *(when(isnotnull(value), source) for source, value in values.items())
    )
