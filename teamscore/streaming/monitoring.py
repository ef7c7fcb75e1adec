"""Streaming jobs that compute alerts and activity metrics from the score feed for the tournament director."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros

from teamscore.keys import BOARD_KEY, ROUND_KEY
from teamscore.operators import monitoring
from teamscore.operators.monitoring import ACTIVITY_KEY
from teamscore.skew.groups import aggregate_in_bounded_tasks
from teamscore.skew.joins import semi_join
from teamscore.sources.archive import Source, stream_table
from teamscore.sources.pruning import KeyRanges
from teamscore.sources.snapshots import SnapshotTransaction
from teamscore.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

OVERDUE_ROOMS = "overdue_rooms"
ENTRY_ACTIVITY = "entry_activity"

# Events already included in the activity table.
COUNTED_EVENTS = "counted_events"

# Boards evaluated in the previous batch, and the maximum entry time seen in the feed.
WATCHED_BOARDS = "watched_boards"
FEED_CLOCK_KEY = "feed_clock_micros"


def overdue_rooms_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of alerts for boards that are scored in one room and overdue in the other.

    Spark's state store holds the room entry times for every board. Each batch evaluates updated
    and pending boards against the feed's latest event time. A late event updates or deletes
    the alert for its board.
    """
    events = stream_table(spark, source, "score_events", pace.files_per_batch)
    boards = monitoring.aggregate_room_times(monitoring.select_room_entries(events))
    return run_stream(OVERDUE_ROOMS, boards, _update_alerts, out, pace).read(
        OVERDUE_ROOMS
    )


def entry_activity_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain score entry metrics per tournament and 15-minute window. Late events are always counted.

    Events are deduplicated against a table of those already counted. Streaming ``dropDuplicates`` would send
    all copies of an event to one task, whereas batch deduplication partially aggregates them before the shuffle.
    A large backlog increases the number of tasks rather than their size.
    """
    events = monitoring.select_timed_events(
        stream_table(spark, source, "score_events", pace.files_per_batch)
    )
    return run_stream(ENTRY_ACTIVITY, events, _update_activity, out, pace).read(
        ENTRY_ACTIVITY
    )


def _update_activity(draft: SnapshotTransaction, batch: DataFrame) -> None:
    events = aggregate_in_bounded_tasks(
        batch, ["seq"], lambda df: df.dropDuplicates(["seq"])
    )
    counted_events = (
        draft.read(COUNTED_EVENTS, KeyRanges(batch, ACTIVITY_KEY))
        if draft.has(COUNTED_EVENTS)
        else None
    )
    if counted_events is not None:
        events = events.join(counted_events, "seq", "left_anti")
    events = draft.append(
        COUNTED_EVENTS, events.sortWithinPartitions(ACTIVITY_KEY)
    ).result()
    if counted_events is not None:
        events = events.unionByName(
            semi_join(
                counted_events, events.select(ACTIVITY_KEY).distinct(), ACTIVITY_KEY
            )
        )
    draft.upsert(
        ENTRY_ACTIVITY,
        aggregate_in_bounded_tasks(events, ACTIVITY_KEY, monitoring.entry_activity),
        ACTIVITY_KEY,
    )


def _update_alerts(draft: SnapshotTransaction, boards: DataFrame) -> None:
    if draft.has(WATCHED_BOARDS):
        pending_boards = monitoring.find_pending_rooms(
            draft.read(WATCHED_BOARDS), _get_feed_clock(draft)
        )
        boards = monitoring.aggregate_room_times(pending_boards.unionByName(boards))
    watched_boards = draft.replace(WATCHED_BOARDS, boards).result()
    draft.marks[FEED_CLOCK_KEY] = watched_boards.agg(
        unix_micros(greatest(F.max("last_at"), _get_feed_clock(draft)))
    ).first()[0]

    stale_alerts = None
    if draft.has(OVERDUE_ROOMS):
        stale_alerts = draft.read(
            OVERDUE_ROOMS, KeyRanges(watched_boards, ROUND_KEY)
        ).join(watched_boards, BOARD_KEY, "left_semi")
    draft.upsert(
        OVERDUE_ROOMS,
        monitoring.overdue_rooms(watched_boards, _get_feed_clock(draft)),
        BOARD_KEY,
        replacing=stale_alerts,
    )


def _get_feed_clock(draft: SnapshotTransaction) -> Column:
    return timestamp_micros(lit(draft.marks.get(FEED_CLOCK_KEY)).cast("long"))
