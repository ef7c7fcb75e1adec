"""Build match sheets, which give players a breakdown of their points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from teamscore.functions.points import coalesce_zero
from teamscore.functions.scoring import BAM, POINTS_PER_BOARD, Tally
from teamscore.keys import MATCH_KEY
from teamscore.operators.boards import filter_counted_segment, pair_rooms
from teamscore.operators.settings import with_segment_size
from teamscore.skew.joins import join_lookup


def match_sheets(
    matches: DataFrame,
    scores: DataFrame,
    settings: DataFrame,
    ledger: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Return one row per played match with its counted boards, balances and manual adjustments.

    Each board includes the home team's points both as shown by the tournament program and as awarded. The
    two differ on a near tie, which is the most common source of questions for directors.
    """
    match_tallies = (
        pair_rooms(filter_counted_segment(scores))
        .groupBy(MATCH_KEY)
        .agg(
            collect_list(struct("board", "open_score", "closed_score")).alias("pairs"),
            *Tally.of_board().summed(),
        )
    )
    tally = Tally.from_columns()
    boards_per_segment = col("boardspersegment")
    home_board_points = _awarded_home_points(tally)
    shift = tally.shift(boards_per_segment)
    return (
        with_segment_size(
            matches.select(*MATCH_KEY, "home_team_id", "visitor_team_id"), settings
        )
        .transform(
            join_lookup, _select_team_names(teams, "home"), ["home_team_id"], "left"
        )
        .transform(
            join_lookup,
            _select_team_names(teams, "visitor"),
            ["visitor_team_id"],
            "left",
        )
        .join(match_tallies, MATCH_KEY)
        .join(ledger.select(*MATCH_KEY, "h_adj", "v_adj"), MATCH_KEY, "left")
        .withColumn("boards", transform(sort_array("pairs"), _with_board_points))
        .select(
            *MATCH_KEY,
            "home_name",
            "visitor_name",
            "boards",
            size(F.filter("boards", lambda board: board.shown != board.awarded))
            .cast("long")
            .alias("near_ties"),
            home_board_points.alias("h_boards"),
            (tally.paired_boards * POINTS_PER_BOARD - home_board_points).alias(
                "v_boards"
            ),
            "h_saldo",
            "v_saldo",
            (boards_per_segment / 2 + shift).alias("h_balance"),
            (boards_per_segment / 2 - shift).alias("v_balance"),
            coalesce_zero("h_adj").alias("h_manual"),
            coalesce_zero("v_adj").alias("v_manual"),
        )
    )


def _with_board_points(pair: Column) -> Column:
    tally = Tally.of_scores(pair.open_score, pair.closed_score)
    return pair.withField("shown", tally.h_shown).withField(
        "awarded", _awarded_home_points(tally)
    )


def _awarded_home_points(tally: Tally) -> Column:
    """Return the home team's board points for a tally, using the tie rule of the row's scoring mode."""
    bam_points = tally.h_shown + tally.tie_correction
    return when(col("scoring_mode") == BAM, bam_points).otherwise(
        tally.paired_boards + tally.board_lead
    )


def _select_team_names(teams: DataFrame, side: str) -> DataFrame:
    return teams.select(
        col("team_id").alias(f"{side}_team_id"), col("team_name").alias(f"{side}_name")
    )
