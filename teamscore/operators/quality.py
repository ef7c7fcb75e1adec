"""Data quality checks for records that a rescore silently drops, counts despite anomalies, or has yet to process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from teamscore.functions.points import coalesce_zero
from teamscore.functions.scoring import CLOSED_ROOM, COUNTED_SEGMENT, OPEN_ROOM
from teamscore.keys import BOARD_KEY, MATCH_KEY, ROUND_KEY, SLOT_KEY, TOURNAMENT_KEY
from teamscore.operators.boards import (
    aggregate_boards,
    filter_counted_segment,
    value_in_room,
    pair_rooms,
    filter_entered_scores,
)
from teamscore.operators.settings import with_segment_size
from teamscore.skew.groups import join_skewed_lookup
from teamscore.skew.joins import anti_join, join_lookup
from teamscore.sources.scratch import materialize

# Table results are multiples of 10, and none is larger than 13 redoubled vulnerable undertricks.
SCORE_STEP = 10
MAX_SCORE = 7600


def unpaired_boards(scores: DataFrame) -> DataFrame:
    """Return boards whose score rows cannot be paired, with the reason and whether deduplication would fix them."""
    score = col("score")
    entered_count = col("entered")
    boards = aggregate_boards(
        scores,
        BOARD_KEY,
        score_rows=(count, col("room")),
        entered=(count, score),
        in_rooms=(count, when(col("room").isin(OPEN_ROOM, CLOSED_ROOM), score)),
        open_agrees=(_has_one_distinct_value, value_in_room(OPEN_ROOM)),
        closed_agrees=(_has_one_distinct_value, value_in_room(CLOSED_ROOM)),
    )
    has_unknown_room = col("in_rooms") < entered_count
    reason = (
        when(entered_count == 0, "not_entered")
        .when(entered_count == 1, "one_score")
        .when(entered_count > 2, "too_many")
        .when(has_unknown_room, "unknown_room")
        .otherwise("same_room")
    )
    is_repairable = ~has_unknown_room & col("open_agrees") & col("closed_agrees")
    return boards.where(~(is_repairable & (entered_count == 2))).select(
        *BOARD_KEY,
        "score_rows",
        "entered",
        reason.alias("reason"),
        is_repairable.alias("repairable"),
    )


def select_unpaired_scores(scores: DataFrame, unpaired_boards: DataFrame) -> DataFrame:
    """Return the score rows of unpaired boards, each with its board's ``reason``."""
    return join_skewed_lookup(
        scores.drop("reason"), unpaired_boards.select(*BOARD_KEY, "reason"), BOARD_KEY
    )


def irregular_scores(scores: DataFrame) -> DataFrame:
    """Return entered scores that are not regular table results, flagging whether they are still ``counted``."""
    score = col("score")
    flags = {
        "not_in_tens": score % SCORE_STEP != 0,
        "out_of_range": ~score.between(-MAX_SCORE, MAX_SCORE),
        "not_for_match": ~col("mecz").eqNullSafe(1),
    }
    flagged = (
        filter_entered_scores(scores)
        .select(*SLOT_KEY, "score", "mecz")
        .withColumns(flags)
        .where(greatest(*flags))
    )
    excluded_boards = unpaired_boards(filter_entered_scores(scores)).select(
        *BOARD_KEY, lit(False).alias("counted")
    )
    return join_skewed_lookup(flagged, excluded_boards, BOARD_KEY, "left").fillna(
        {"counted": True}
    )


def orphan_matches(
    matches: DataFrame,
    scores: DataFrame,
    events: DataFrame,
    changes: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return match keys referenced by other tables but missing from ``matches``, with a summary of the references."""
    log_entries = events.select(*MATCH_KEY, col("seq").alias("event_seq")).unionByName(
        changes.select(*MATCH_KEY, col("seq").alias("change_seq")),
        allowMissingColumns=True,
    )
    referenced_matches = (
        scores.select(*MATCH_KEY, lit(True).alias("in_scores"))
        .unionByName(
            ledger.select(*MATCH_KEY, lit(True).alias("in_ledger")),
            allowMissingColumns=True,
        )
        .unionByName(log_entries.select(MATCH_KEY), allowMissingColumns=True)
        .groupBy(MATCH_KEY)
        .agg(
            count("in_scores").alias("score_rows"),
            (count("in_ledger") > 0).alias("in_ledger"),
        )
    )
    orphans = materialize(anti_join(referenced_matches, matches, MATCH_KEY))
    log_counts = (
        join_skewed_lookup(log_entries, orphans, MATCH_KEY, "left_semi")
        .distinct()
        .groupBy(MATCH_KEY)
        .agg(
            count("event_seq").alias("event_count"),
            count("change_seq").alias("change_count"),
        )
    )
    known_tournaments = matches.select(
        *TOURNAMENT_KEY, lit(True).alias("tournament_known")
    ).distinct()
    return (
        join_lookup(
            orphans.join(log_counts, MATCH_KEY, "left"),
            known_tournaments,
            TOURNAMENT_KEY,
            "left",
        )
        .fillna({"event_count": 0, "change_count": 0, "tournament_known": False})
        .select(
            *MATCH_KEY,
            "score_rows",
            "event_count",
            "change_count",
            "in_ledger",
            "tournament_known",
        )
    )


def schedule_conflicts(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return scheduled teams that are unregistered or appear more than once in a round. Standings still count them."""
    seat_count = col("seats")
    is_self_match = col("home_team_id").eqNullSafe(col("visitor_team_id"))
    scheduled_teams = (
        matches.select(*MATCH_KEY, "home_team_id", "visitor_team_id")
        .withColumn("team_id", explode(array("home_team_id", "visitor_team_id")))
        .where(isnotnull("team_id"))
        .groupBy(*ROUND_KEY, "team_id")
        .agg(
            count("*").alias("seats"),
            (F.min("tabl") < F.max("tabl")).alias("at_several_tables"),
            bool_or(is_self_match).alias("meets_itself"),
        )
    )
    registered_teams = teams.select("team_id", lit(False).alias("unregistered"))
    return (
        join_lookup(scheduled_teams, registered_teams, ["team_id"], "left")
        .fillna({"unregistered": True})
        .where((seat_count > 1) | col("unregistered"))
        .select(*scheduled_teams.columns, "unregistered")
    )


def round_progress(
    matches: DataFrame, scores: DataFrame, settings: DataFrame
) -> DataFrame:
    """Count unstarted, in-progress and finished matches per round. Byes do not prevent a round from being final."""
    board_counts = pair_rooms(filter_counted_segment(scores)).groupBy(MATCH_KEY).count()
    fixtures = matches.select(
        *MATCH_KEY, (isnull("home_team_id") | isnull("visitor_team_id")).alias("bye")
    )
    played_boards = when(~col("bye"), coalesce_zero("count"))
    missing_boards = col("boardspersegment") - played_boards
    return (
        with_segment_size(fixtures, settings)
        .join(board_counts, MATCH_KEY, "left")
        .groupBy(ROUND_KEY)
        .agg(
            count_if("bye").alias("byes"),
            count_if(played_boards == 0).alias("unstarted"),
            count_if((played_boards > 0) & (missing_boards > 0)).alias("in_progress"),
            count_if((played_boards > 0) & (missing_boards <= 0)).alias("finished"),
            F.sum(greatest(missing_boards, lit(0))).alias("missing_boards"),
        )
        .withColumn("is_final", col("unstarted") + col("in_progress") == 0)
    )


def pending_rescores(
    changes: DataFrame, events: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return tournaments with events or uploads that arrived after the last rescore write."""
    last_rescores = (
        changes.where(col("suppressed") == 1)
        .groupBy(TOURNAMENT_KEY)
        .agg(F.max("changed_at").alias("last_rescore_at"))
    )
    arrivals = events.select(
        *MATCH_KEY, "seq", col("received_at").alias("arrived_at")
    ).unionByName(
        uploads.select(
            *TOURNAMENT_KEY, "upload_id", col("uploaded_at").alias("arrived_at")
        ),
        allowMissingColumns=True,
    )
    return (
        join_skewed_lookup(arrivals, last_rescores, TOURNAMENT_KEY, "left")
        .where(isnull("last_rescore_at") | (col("arrived_at") > col("last_rescore_at")))
        .distinct()
        .groupBy(*TOURNAMENT_KEY, "last_rescore_at")
        .agg(
            count("seq").alias("pending_events"),
            count_distinct("rnd", "tabl").alias("pending_matches"),
            count("upload_id").alias("pending_uploads"),
            F.min("arrived_at").alias("waiting_since"),
        )
    )


def ignored_segments(adjustments: DataFrame) -> DataFrame:
    """Return matches whose corrections exclude scored segments, with the ignored and applied points."""
    ignored = (
        adjustments.where(col("segment") != COUNTED_SEGMENT)
        .groupBy(MATCH_KEY)
        .agg(
            sort_array(collect_list("segment")).alias("segments"),
            F.sum("paired_boards").alias("ignored_boards"),
            F.sum("h_total").alias("h_ignored"),
            F.sum("v_total").alias("v_ignored"),
        )
    )
    applied = filter_counted_segment(adjustments).select(
        *MATCH_KEY,
        col("h_total").alias("h_applied"),
        col("v_total").alias("v_applied"),
        lit(True).alias("has_first_segment"),
    )
    return ignored.join(applied, MATCH_KEY, "left").fillna(
        {"h_applied": 0, "v_applied": 0, "has_first_segment": False}
    )


def _has_one_distinct_value(score: Column) -> Column:
    """Return an aggregate expression that is true if the group has exactly one distinct non-null score."""
    return coalesce(F.min(score) == F.max(score), lit(False))
