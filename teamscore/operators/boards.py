"""Aggregate room scores into boards.

A board's rooms are combined in a single aggregation rather than with self-joins. This shuffles the
scores once, and map-side partial aggregation collapses any number of duplicate rows before the shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, pmod, struct, when

from teamscore.functions.scoring import (
    BAM,
    CLOSED_ROOM,
    COUNTED_SEGMENT,
    OPEN_ROOM,
    board_outcome,
    board_tie_correction,
    negate_for_visitor,
    score_difference,
)
from teamscore.keys import BOARD_KEY
from teamscore.operators.settings import with_segment_size

# Number of consecutive boards aggregated into one row. Most segments are no longer than this.
BOARDS_PER_RUN = 4

# An aggregate function and its arguments.
Measure = tuple[Callable[..., Column], *tuple[Column, ...]]


def filter_entered_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null score. Zero is a valid score."""
    return scores.where(isnotnull("score"))


def filter_counted_segment(rows: DataFrame) -> DataFrame:
    """Keep rows from the one segment that determines a match's corrections."""
    return rows.where(col("segment") == COUNTED_SEGMENT)


def value_in_room(room: int, column: str = "score") -> Column:
    """Return the column's value for rows in the given room, and null otherwise."""
    return when(col("room") == room, col(column))


def aggregate_boards(rows: DataFrame, key: list[str], **measures: Measure) -> DataFrame:
    """Group by a key that includes ``board``, with one column per measure.

    Equivalent to ``groupBy(key)`` for aggregate functions that ignore nulls, but each run of consecutive
    boards is packed into one row, with a set of measures per board. This shuffles a quarter of the rows
    and keeps a segment's boards co-located for the next aggregation to combine.
    """
    other_keys = [name for name in key if name != "board"]
    run_offset = col("_place")

    def build_board_struct(offset: int) -> Column:
        is_at_offset = run_offset == offset
        aggregations = [
            agg_func(*(when(is_at_offset, arg) for arg in args)).alias(name)
            for name, (agg_func, *args) in measures.items()
        ]
        return struct(
            F.max(when(is_at_offset, col("board"))).alias("board"), *aggregations
        )

    board_index = col("board").cast("long") - 1
    return (
        rows.withColumn("_place", pmod(board_index, BOARDS_PER_RUN))
        .groupBy(*other_keys, board_index - run_offset)
        .agg(array(*map(build_board_struct, range(BOARDS_PER_RUN))).alias("_boards"))
        .select(*other_keys, inline("_boards"))
        .where(isnotnull("board"))
    )


def build_room_measures(
    prefix: str = "", copies: Column | int = 1
) -> dict[str, Measure]:
    """Build the measures that :func:`aggregate_boards` needs to pair the scores in the ``<prefix>score`` column."""
    score_column = f"{prefix}score"
    return {
        f"{prefix}entered": (F.sum, when(isnotnull(score_column), copies)),
        f"{prefix}open_score": (F.max, value_in_room(OPEN_ROOM, score_column)),
        f"{prefix}closed_score": (F.max, value_in_room(CLOSED_ROOM, score_column)),
    }


def paired_score_columns(prefix: str = "") -> list[Column]:
    """Return the open and closed scores from :func:`build_room_measures`, or two nulls for an unpaired board."""
    room_scores = [col(f"{prefix}open_score"), col(f"{prefix}closed_score")]
    is_paired = (
        (col(f"{prefix}entered") == 2)
        & room_scores[0].isNotNull()
        & room_scores[1].isNotNull()
    )
    return [when(is_paired, score) for score in room_scores]


def complete_boards(scores: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Return the boards with exactly two entered scores, with ``open_score`` and ``closed_score`` if paired.

    Rows are counted, not rooms, so duplicates count too. A complete board is paired if it has one score
    in each room; otherwise both columns are null. ``copies`` is the number of rows each input row represents.
    """
    open_score, closed_score = paired_score_columns()
    return (
        aggregate_boards(
            filter_entered_scores(scores),
            BOARD_KEY,
            **build_room_measures(copies=copies),
        )
        .where(col("entered") == 2)
        .select(
            *BOARD_KEY,
            open_score.alias("open_score"),
            closed_score.alias("closed_score"),
        )
    )


def aggregate_board_versions(
    slots: DataFrame, copies: Mapping[str, Column | int], **extra_measures: Measure
) -> DataFrame:
    """Build boards for several versions of their scores in a single aggregation.

    Each key of ``copies`` is the prefix of a version, whose scores are in ``<prefix>score``; its value is as in
    :func:`complete_boards`. Each version gets prefixed ``complete``, ``open_score`` and ``closed_score`` columns.
    """
    measures = dict(extra_measures)
    columns = list(extra_measures)
    for prefix, version_copies in copies.items():
        measures |= build_room_measures(prefix, version_copies)
        open_score, closed_score = paired_score_columns(prefix)
        values = {
            "complete": col(f"{prefix}entered") == 2,
            "open_score": open_score,
            "closed_score": closed_score,
        }
        columns += [value.alias(prefix + name) for name, value in values.items()]
    return aggregate_boards(slots, BOARD_KEY, **measures).select(*BOARD_KEY, *columns)


def select_complete_boards(versions: DataFrame, prefix: str) -> DataFrame:
    """Select one version's complete boards from the output of :func:`aggregate_board_versions`."""
    room_scores = (
        col(prefix + name).alias(name) for name in ("open_score", "closed_score")
    )
    return versions.where(col(f"{prefix}complete")).select(*BOARD_KEY, *room_scores)


def filter_paired_boards(boards: DataFrame) -> DataFrame:
    """Keep the complete boards that are paired and add the score ``difference`` in the home team's favour."""
    difference = score_difference(col("open_score"), col("closed_score"))
    return boards.where(isnotnull("open_score")).withColumn("difference", difference)


def pair_rooms(scores: DataFrame) -> DataFrame:
    """Return one row per paired board with both room scores and their difference."""
    return filter_paired_boards(complete_boards(scores))


def board_scores(
    pairs: DataFrame, settings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute each paired board's share of the correction: a tie correction in BAM mode, its outcome in IMP mode."""
    difference = col("difference")
    home_correction = (
        when(col("scoring_mode") == BAM, board_tie_correction(difference))
        .otherwise(board_outcome(difference))
        .cast("double")
    )
    return with_segment_size(pairs, settings).select(
        *BOARD_KEY,
        "scoring_mode",
        "open_score",
        "closed_score",
        home_correction.alias("h_bam"),
        negate_for_visitor(home_correction).alias("v_bam"),
        *extra_columns,
    )
