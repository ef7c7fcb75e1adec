"""Process the table terminal feed, where a higher ``seq`` amends a slot and a null score withdraws it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    flatten,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    signum,
    sort_array,
    when,
)

from teamscore.functions.scoring import Tally
from teamscore.keys import BOARD_KEY, MATCH_KEY, SLOT_KEY
from teamscore.operators.boards import (
    Measure,
    aggregate_boards,
    aggregate_board_versions,
    filter_counted_segment,
    paired_score_columns,
    filter_entered_scores,
    build_room_measures,
)
from teamscore.operators.settings import with_segment_size
from teamscore.skew.groups import find_large_groups, join_skewed_lookup
from teamscore.skew.joins import anti_join, semi_join
from teamscore.sources.scratch import materialize

EVENT_COLUMNS = [*SLOT_KEY, "score", "mecz", "seq"]

# Column prefixes for the two versions of a board: as stored, and with the feed merged in.
STORED, MERGED = "stored_", "merged_"


def get_latest_scores(events: DataFrame, **extra_measures: Measure) -> DataFrame:
    """Return the highest-``seq`` event for each slot. The result can be re-aggregated with additional events."""
    seq = col("seq")
    latest_measures = {
        "score": (max_by, col("score"), seq),
        "mecz": (max_by, col("mecz"), seq),
        "seq": (F.max, seq),
    }
    return aggregate_boards(
        events, SLOT_KEY, **latest_measures, **extra_measures
    ).select(*EVENT_COLUMNS, *extra_measures)


def merge_events(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert the feed into the scores. ``origin`` records whether a row was kept, updated or inserted.

    Both tables share a single shuffle. Only slots with too many rows to sort fall back to aggregation.
    """
    combined = events.select(EVENT_COLUMNS).unionByName(
        scores.drop("seq", "origin"), allowMissingColumns=True
    )
    large_slots = find_large_groups(combined, SLOT_KEY)
    if large_slots is None:
        return _merge_sorted(combined)
    latest_scores = get_latest_scores(
        large_slots.inside(combined), was_stored=(bool_or, isnull("seq"))
    )
    upserts = latest_scores.where(isnotnull("seq")).select(
        *EVENT_COLUMNS, _origin_column(col("was_stored"))
    )
    unchanged = anti_join(
        large_slots.inside(combined), large_slots.to_every_task(upserts), SLOT_KEY
    ).select("*", _origin_column(lit(True)))
    return (
        _merge_sorted(large_slots.outside(combined))
        .unionByName(unchanged)
        .unionByName(upserts, allowMissingColumns=True)
    )


def compare_slots(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Return each slot's latest event, if any, with its count of entered ``stored_rows`` and maximum ``stored`` score."""
    stored_score = col("stored")
    df = scores.select(*SLOT_KEY, col("score").alias("stored"))
    df = df.unionByName(events.select(EVENT_COLUMNS), allowMissingColumns=True)
    return get_latest_scores(
        df, stored_rows=(count, stored_score), stored=(F.max, stored_score)
    ).drop("mecz")


def aggregate_stored_and_merged_boards(
    scores: DataFrame, events: DataFrame
) -> DataFrame:
    """Build both versions of every board with :func:`aggregate_board_versions`, using only aggregations."""
    is_replaced = isnotnull("seq")
    stored_score = col("stored")
    stored_count = col("stored_rows")
    score_columns = {
        f"{STORED}score": stored_score,
        f"{MERGED}score": when(is_replaced, col("score")).otherwise(stored_score),
    }
    row_counts = {
        STORED: stored_count,
        MERGED: when(is_replaced, 1).otherwise(stored_count),
    }
    return aggregate_board_versions(
        compare_slots(scores, events).withColumns(score_columns), row_counts
    )


def find_feed_mismatches(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Return the slots whose stored scores differ from the feed, in matches that use terminals.

    Mismatches are detected from counts. Stored scores are collected only for the reported slots.
    """
    scores = filter_entered_scores(scores)
    stored_score = col("stored")
    stored_count = col("stored_rows")
    slots = compare_slots(scores, events)
    mismatch_type = (
        when(stored_count == 0, "not_stored")
        .when(isnull("seq"), "not_in_feed")
        .when(isnull("score"), "withdrawn")
        .when(stored_count > 1, "repeated")
        .otherwise("different")
    )
    mismatches = slots.where(
        (stored_count > 1) | ~stored_score.eqNullSafe(col("score"))
    ).select(
        *SLOT_KEY, col("score").alias("feed_score"), mismatch_type.alias("finding")
    )
    findings = materialize(
        semi_join(mismatches, events.select(MATCH_KEY).distinct(), MATCH_KEY)
    )
    collected_scores = collect_slot_scores(
        join_skewed_lookup(scores, findings, SLOT_KEY, "left_semi")
    )
    stored_scores = coalesce("listed", array().cast("array<int>"))
    return findings.join(collected_scores, SLOT_KEY, "left").select(
        *SLOT_KEY, "feed_score", stored_scores.alias("stored_scores"), "finding"
    )


def collect_slot_scores(scores: DataFrame) -> DataFrame:
    """Collect each slot's entered scores into ``listed``, in ascending order. Duplicates are shuffled as a count."""
    return (
        filter_entered_scores(scores)
        .groupBy(*SLOT_KEY, "score")
        .agg(array_repeat("score", count("*").cast("int")).alias("copies"))
        .groupBy(SLOT_KEY)
        .agg(flatten(sort_array(collect_list("copies"))).alias("listed"))
    )


def find_overturned_matches(events: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the matches whose winner differs between the first and the final score entries."""
    score, seq = col("score"), col("seq")
    slots = aggregate_boards(
        filter_counted_segment(events),
        SLOT_KEY,
        first_score=(min_by, score, seq),
        final_score=(max_by, score, seq),
    )
    amended_count = (count_if, ~col("first_score").eqNullSafe(col("final_score")))
    boards = aggregate_boards(
        slots,
        BOARD_KEY,
        amended=amended_count,
        **build_room_measures("first_"),
        **build_room_measures("final_"),
    )

    prefixes = ("first_", "final_")
    segment_size = col("boardspersegment")
    aggregates = [
        expr
        for prefix in prefixes
        for expr in Tally.of_scores(*paired_score_columns(prefix)).summed(prefix)
    ]
    margins = {
        f"{prefix}margin": Tally.from_columns(prefix).margin(segment_size)
        for prefix in prefixes
    }
    matches = boards.groupBy(MATCH_KEY).agg(
        *aggregates, F.sum("amended").alias("amended_slots")
    )
    return (
        with_segment_size(matches.where(col("amended_slots") > 0), settings)
        .withColumns(margins)
        .where(signum("first_margin") != signum("final_margin"))
        .select(*MATCH_KEY, *margins, "amended_slots")
    )


def _merge_sorted(df: DataFrame) -> DataFrame:
    """Keep each slot's latest event, or all of its stored rows (null ``seq``) if it has no events."""
    latest_first = Window.partitionBy(SLOT_KEY).orderBy(desc_nulls_last("seq"))
    slot_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_keep = (row_number().over(latest_first) == 1) | isnull(
        F.max("seq").over(slot_window)
    )
    origin = _origin_column(was_stored=bool_or(isnull("seq")).over(slot_window))
    return (
        df.select("*", origin, should_keep.alias("_stays"))
        .where("_stays")
        .drop("_stays")
    )


def _origin_column(was_stored: Column) -> Column:
    return (
        when(isnull("seq"), "kept")
        .when(was_stored, "updated")
        .otherwise("inserted")
        .alias("origin")
    )
