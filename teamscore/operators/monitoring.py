"""Monitor score entry: activity metrics and overdue rooms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    when,
    window,
)

from teamscore.functions.scoring import CLOSED_ROOM, OPEN_ROOM
from teamscore.keys import BOARD_KEY, MATCH_KEY, TOURNAMENT_KEY
from teamscore.operators.boards import value_in_room, filter_entered_scores

# Grace period for the second room to enter its score after the first.
ROOM_GRACE = "30 minutes"

ACTIVITY_WINDOW = "15 minutes"
# Events with a delivery latency above this threshold are flagged as delayed.
DELIVERY_GRACE = "10 minutes"

ACTIVITY_KEY = [*TOURNAMENT_KEY, "window_start"]


def select_room_entries(events: DataFrame) -> DataFrame:
    """Select the entry time of each timestamped score in either room as ``last_at`` and ``open_at`` or ``closed_at``."""
    return (
        filter_entered_scores(events)
        .where(col("room").isin(OPEN_ROOM, CLOSED_ROOM) & isnotnull("entered_at"))
        .select(
            *BOARD_KEY,
            value_in_room(OPEN_ROOM, "entered_at").alias("open_at"),
            value_in_room(CLOSED_ROOM, "entered_at").alias("closed_at"),
            col("entered_at").alias("last_at"),
        )
    )


def aggregate_room_times(entries: DataFrame) -> DataFrame:
    """Return each board's first entry time per room and its latest entry time. The result can be re-aggregated."""
    return entries.groupBy(BOARD_KEY).agg(
        F.min("open_at").alias("open_at"),
        F.min("closed_at").alias("closed_at"),
        F.max("last_at").alias("last_at"),
    )


def overdue_rooms(boards: DataFrame, now: Column) -> DataFrame:
    """Return the boards whose second room was ``late``, or is still ``missing`` after its deadline."""
    first_at = least("open_at", "closed_at")
    open_was_first = col("open_at").eqNullSafe(first_at)
    second_at = when(open_was_first, col("closed_at")).otherwise(col("open_at"))
    return boards.where(coalesce(second_at, now) > _deadline()).select(
        *BOARD_KEY,
        when(open_was_first, CLOSED_ROOM).otherwise(OPEN_ROOM).alias("overdue_room"),
        when(isnull(second_at), "missing").otherwise("late").alias("status"),
        first_at.alias("first_at"),
        second_at.alias("second_at"),
    )


def find_pending_rooms(boards: DataFrame, now: Column) -> DataFrame:
    """Return the boards missing a room but still within the grace period. They can become overdue without a new event."""
    return boards.where(
        (isnull("open_at") | isnull("closed_at")) & (now <= _deadline())
    )


def select_timed_events(events: DataFrame) -> DataFrame:
    """Select the events that have an entry time, with their window start and ``withdrawn`` and ``delayed`` flags."""
    return events.where(isnotnull("entered_at")).select(
        "seq",
        *MATCH_KEY,
        window("entered_at", ACTIVITY_WINDOW).start.alias("window_start"),
        isnull("score").alias("withdrawn"),
        (col("received_at") > col("entered_at") + _interval(DELIVERY_GRACE)).alias(
            "delayed"
        ),
    )


def entry_activity(timed: DataFrame) -> DataFrame:
    """Count events, active matches, withdrawals and delays per tournament and window. Input must be deduplicated."""
    return timed.groupBy(ACTIVITY_KEY).agg(
        count("*").alias("event_count"),
        count_distinct("rnd", "tabl").alias("active_matches"),
        count_if("withdrawn").alias("withdrawals"),
        count_if("delayed").alias("delayed_events"),
    )


def _deadline() -> Column:
    return least("open_at", "closed_at") + _interval(ROOM_GRACE)


def _interval(length: str) -> Column:
    return expr(f"INTERVAL {length}")
