"""Force the tournament program to score every IMP-mode match as a draw.

A match with no counted scores has a margin of 0, which the VP scale maps to a draw.
Rows of all other tournaments are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from teamscore.functions.scoring import IMP, draw_points
from teamscore.keys import TOURNAMENT_KEY
from teamscore.operators.settings import get_usable_settings
from teamscore.skew.groups import join_skewed_lookup

_DRAW_POINTS_COLUMN = "_draw_points"


def mark_uncounted(scores: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Set ``mecz`` to 0 where ``condition`` holds, so the tournament program does not count those scores."""
    return scores.withColumn("mecz", when(lit(condition), 0).otherwise(col("mecz")))


def exclude_scores(
    scores: DataFrame, settings: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Set ``mecz`` to 0 on every score row of an IMP-mode tournament, entered or not.

    Pass ``sizes``, a materialized ``count`` of scores per tournament, to avoid a scan.
    """
    return mark_uncounted(
        _with_draw_points(scores, settings, sizes), isnotnull(_DRAW_POINTS_COLUMN)
    ).drop(_DRAW_POINTS_COLUMN)


def apply_draw_to_vp_scale(scales: DataFrame, settings: DataFrame) -> DataFrame:
    """Map a margin of 0 to the draw points for both sides in the VP scale of every IMP-mode tournament."""
    draw_vp = when(col("dimp") == 0, col(_DRAW_POINTS_COLUMN))
    vp_columns = {name: coalesce(draw_vp, name) for name in ("vpns", "vpew")}
    return (
        _with_draw_points(scales, settings)
        .withColumns(vp_columns)
        .drop(_DRAW_POINTS_COLUMN)
    )


def _with_draw_points(
    df: DataFrame, settings: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    draw_lookup = (
        get_usable_settings(settings)
        .where(col("scoring_mode") == IMP)
        .select(
            *TOURNAMENT_KEY,
            draw_points(col("boardspersegment")).alias(_DRAW_POINTS_COLUMN)
        )
    )
    return join_skewed_lookup(df, draw_lookup, TOURNAMENT_KEY, "left", sizes=sizes)
