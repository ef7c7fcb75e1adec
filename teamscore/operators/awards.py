"""Artificial results: a share of a board that a director awards in place of a table score.

The scores table cannot represent awards, so they appear only on paper and a regular rescore excludes
their boards. This module scores them as follows.

* An award goes to the team that a positive score in its room would favour: home in the open room and the
  visitors in the closed room. That team gets the awarded share of the board's two points.
* The other team gets the remainder, unless it has its own award in the other room.
* A table score in the other room has no score to compare against, so the board is excluded from the balance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from teamscore.functions.points import add_points, sum_points
from teamscore.functions.scoring import (
    BAM,
    CLOSED_ROOM,
    COUNTED_SEGMENT,
    OPEN_ROOM,
    POINTS_PER_BOARD,
)
from teamscore.keys import BOARD_KEY, MATCH_KEY
from teamscore.operators.amendments import upsert_scores
from teamscore.operators.boards import complete_boards, value_in_room
from teamscore.operators.matches import match_result, rescore_boards, join_match_rules
from teamscore.operators.settings import with_segment_size
from teamscore.skew.joins import anti_join


def get_awarded_boards(amendments: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the boards whose awards count towards a result, with the points awarded to each side.

    As with any board, one outside the counted segment affects the result only in BAM mode.
    """
    home_pct, visitor_pct = (
        F.max(value_in_room(room, "award")) for room in (OPEN_ROOM, CLOSED_ROOM)
    )
    boards = (
        amendments.where(isnotnull("award") & col("room").isin(OPEN_ROOM, CLOSED_ROOM))
        .groupBy(BOARD_KEY)
        .agg(
            (coalesce(home_pct, 100 - visitor_pct) * POINTS_PER_BOARD / 100).alias(
                "h_award"
            ),
            (coalesce(visitor_pct, 100 - home_pct) * POINTS_PER_BOARD / 100).alias(
                "v_award"
            ),
        )
    )
    affects_result = (col("segment") == COUNTED_SEGMENT) | (col("scoring_mode") == BAM)
    return (
        with_segment_size(boards, settings).where(affects_result).select(boards.columns)
    )


def compute_results_with_awards(
    awarded_boards: DataFrame,
    matches: DataFrame,
    scores: DataFrame,
    amendments: DataFrame,
    settings: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Compute final results from amended scores for the matches with boards from :func:`get_awarded_boards`.

    Each awarded board is first scored as flat (0 in both rooms), which ties it without changing the balance.
    The awarded points then replace the points for the tie.
    """
    played_boards = anti_join(
        complete_boards(upsert_scores(scores, amendments)), awarded_boards, BOARD_KEY
    )
    flat_boards = awarded_boards.select(
        *BOARD_KEY, lit(0).alias("open_score"), lit(0).alias("closed_score")
    )
    base_results = match_result(
        rescore_boards(
            join_match_rules(matches, settings),
            played_boards.unionByName(flat_boards),
            ledger,
        )
    )

    sums = [sum_points(name).alias(name) for name in ("h_award", "v_award")]
    awards = awarded_boards.groupBy(MATCH_KEY).agg(
        count("*").alias("awarded_boards"), *sums
    )
    final_vps = (
        add_points(f"{side}_vp", -col("awarded_boards"), f"{side}_award").alias(
            f"{side}_vp"
        )
        for side in "hv"
    )
    return base_results.join(awards, MATCH_KEY).select(
        *MATCH_KEY, "scoring_mode", "awarded_boards", "h_award", "v_award", *final_vps
    )
