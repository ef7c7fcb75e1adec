"""Compare each score with the field: all other scores on the same deal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from teamscore.functions.points import coalesce_zero
from teamscore.functions.scoring import CLOSED_ROOM, OPEN_ROOM, TIE_MARGIN
from teamscore.keys import BOARD_KEY, DEAL_KEY, SLOT_KEY
from teamscore.operators.boards import pair_rooms
from teamscore.skew.groups import LargeGroups, find_large_groups
from teamscore.skew.joins import join_lookup

# Minimum number of opposite-sign scores needed to reliably flag a sign error.
MIN_FIELD_SIZE = 3


def with_field_stats(scores: DataFrame, large_deals: LargeGroups | None) -> DataFrame:
    """Add statistics comparing each entered score with the other scores on its deal.

    ``field_size`` counts the other scores. Of those, ``beaten`` counts the ones lower by more than the
    tie margin, ``tied`` the ones within it, ``equal`` the ones with the same value, ``mirrored`` the ones
    with the negated value, and ``opposed`` the ones with the strictly opposite sign.

    Uses cumulative counts ordered by value to avoid a self-join. Large deals are pre-aggregated into
    a histogram, whose size is bounded by the number of possible scores, however many tables play the deal.
    """
    if large_deals is None:
        return _with_weighted_field_stats(scores.withColumn("count", lit(1)))
    skewed_scores = large_deals.inside(scores)
    histogram = _with_weighted_field_stats(
        skewed_scores.groupBy(*DEAL_KEY, "score").count()
    )
    non_skewed_stats = with_field_stats(large_deals.outside(scores), None)
    return non_skewed_stats.unionByName(
        join_lookup(skewed_scores, histogram, [*DEAL_KEY, "score"], "left")
    )


def field_comparison(scores: DataFrame) -> DataFrame:
    """Compute the share of the field that each paired score beats (ties count half) and flag likely sign errors."""
    stacked_rooms = stack(
        lit(2), lit(OPEN_ROOM), "open_score", lit(CLOSED_ROOM), "closed_score"
    )
    paired_scores = pair_rooms(scores).select(
        *BOARD_KEY, stacked_rooms.alias("room", "score")
    )
    field_size = col("field_size")
    share = (2 * col("beaten") + col("tied")) / (2 * field_size)
    is_suspect = (
        (field_size >= MIN_FIELD_SIZE)
        & (col("opposed") == field_size)
        & (col("mirrored") > 0)
    )
    return with_field_stats(paired_scores, find_large_groups(scores, DEAL_KEY)).select(
        *SLOT_KEY,
        "score",
        "field_size",
        "beaten",
        "tied",
        share.alias("share"),
        is_suspect.alias("suspect_sign")
    )


def _with_weighted_field_stats(df: DataFrame) -> DataFrame:
    """Add the :func:`with_field_stats` columns to rows that each represent ``count`` equal scores."""
    value, count = col("value"), col("count")
    value_window = Window.partitionBy(DEAL_KEY).orderBy(value)
    deal_window = value_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_up_to(offset: int) -> Column:
        return coalesce_zero(
            F.sum(count).over(
                value_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0)).over(deal_window)

    beaten_count = count_up_to(-TIE_MARGIN - 1)
    equal_count = count_up_to(0) - count_up_to(-1)
    field_stats = {
        "field_size": F.sum(count).over(deal_window) - 1,
        "beaten": beaten_count,
        "tied": count_up_to(TIE_MARGIN) - beaten_count - 1,
        "equal": equal_count - 1,
        "opposed": when(value > 0, count_where(value < 0))
        .when(value < 0, count_where(value > 0))
        .otherwise(0),
        "mirrored": F.sum(count).over(Window.partitionBy(*DEAL_KEY, F.abs(value)))
        - equal_count,
    }
    return (
        df.withColumn("value", col("score").cast("long"))
        .withColumns(field_stats)
        .drop("value", "count")
    )
