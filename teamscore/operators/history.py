"""Replay the score feed and the change log in ``seq`` order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from teamscore.functions.clock import timestamp_literal
from teamscore.functions.points import (
    from_decimal_points,
    to_decimal_points,
    coalesce_zero,
    overflow_points,
    subtract_points,
)
from teamscore.functions.scoring import CLOSED_ROOM, OPEN_ROOM, Tally
from teamscore.keys import BOARD_KEY, MATCH_KEY, SLOT_KEY
from teamscore.operators.boards import (
    aggregate_boards,
    aggregate_board_versions,
    filter_counted_segment,
)
from teamscore.operators.ledger import (
    entries_to_ledger_rows,
    build_ledger_entries,
    ledger_sum,
    opening_to_ledger_rows,
)
from teamscore.operators.matches import (
    final_points_columns,
    match_tally_aggregates,
    join_match_rules,
    score_tallied,
)
from teamscore.operators.settings import with_segment_size
from teamscore.skew.histories import (
    transform_ordered_log,
    with_next,
    with_previous,
    with_running_sums,
)
from teamscore.sources.scratch import materialize


def score_versions(events: DataFrame) -> DataFrame:
    """Build each slot's score history (SCD Type 2), with every version valid from ``from_seq`` until ``to_seq``."""

    def compute_versions(df: DataFrame) -> DataFrame:
        df = with_next(df, SLOT_KEY, next_seq="seq")
        df = with_previous(df, SLOT_KEY, old_seq="seq", old_score="score")
        is_new_version = isnull("old_seq") | ~col("score").eqNullSafe(col("old_score"))
        return (
            with_running_sums(df, SLOT_KEY, version=is_new_version.cast("int"))
            .groupBy(*SLOT_KEY, col("version").cast("int").alias("version"), "score")
            .agg(
                F.min("seq").alias("from_seq"),
                max_by("next_seq", "seq").alias("to_seq"),
                min_by("entered_at", "seq").alias("entered_at"),
                count("*").alias("event_count"),
            )
        )

    return transform_ordered_log(
        events.select(*SLOT_KEY, "seq", "score", "entered_at"),
        SLOT_KEY,
        compute_versions,
    )


def match_timeline(events: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the balance and margin of each match after every event in its counted segment.

    State is computed incrementally. Each event updates its slot, which yields a delta to the board
    tally. The running sum of those deltas is the match tally.
    """

    def compute_timeline(df: DataFrame) -> DataFrame:
        df = with_previous(df, SLOT_KEY, old_score="score")
        deltas = _board_delta_columns()
        df = df.withColumns({f"{name}_change": delta for name, delta in deltas.items()})
        df = with_running_sums(
            df, BOARD_KEY, **{name: col(f"{name}_change") for name in deltas}
        )
        new_state = {name: col(name) for name in deltas}
        old_state = {name: col(name) - col(f"{name}_change") for name in deltas}
        df = df.withColumns(
            {
                **_room_score_columns("new_", **new_state),
                **_room_score_columns("old_", **old_state),
            }
        )
        df = with_running_sums(
            df,
            MATCH_KEY,
            **Tally.of_board("new_").minus(Tally.of_board("old_")).named(),
        )
        margin = Tally.from_columns().margin(col("boardspersegment"))
        return df.select(
            "seq",
            *MATCH_KEY,
            "paired_boards",
            "h_saldo",
            "v_saldo",
            margin.alias("margin"),
        )

    event_log = filter_counted_segment(events).select(*SLOT_KEY, "seq", "score")
    return transform_ordered_log(
        event_log,
        MATCH_KEY,
        compute_timeline,
        prepare=lambda df: with_segment_size(df, settings).drop("scoring_mode"),
    )


def ledger_history(
    opening: DataFrame, changes: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return each manual edit with the running ledger balance of its match after that edit."""
    opening_balances = opening.select(
        *MATCH_KEY, struct("h_adj", "v_adj").alias("opening")
    )

    def balance_column(side: str) -> Column:
        opening_amount = when(isnull("opening"), 0).otherwise(
            to_decimal_points(f"opening.{side}_adj")
        )
        overflow_amount = overflow_points(f"opening.{side}_adj") + col(
            f"{side}_oversized"
        )
        amount = (
            from_decimal_points(opening_amount + col(f"{side}_amount"))
            + overflow_amount
        )
        return when(col(f"{side}_nulls") == 0, amount).alias(f"{side}_adj")

    def compute_running_balances(df: DataFrame) -> DataFrame:
        df = with_running_sums(
            df,
            MATCH_KEY,
            edit_no=lit(1),
            **{
                f"{side}_amount": coalesce_zero(to_decimal_points(f"{side}_delta"))
                for side in "hv"
            },
            **{f"{side}_oversized": overflow_points(f"{side}_delta") for side in "hv"},
            **{f"{side}_nulls": isnull(f"{side}_delta").cast("int") for side in "hv"},
        )
        return df.join(opening_balances, MATCH_KEY, "left").select(
            "seq",
            *MATCH_KEY,
            col("edit_no").cast("int"),
            "changed_at",
            "h_delta",
            "v_delta",
            balance_column("h"),
            balance_column("v"),
        )

    return transform_ordered_log(
        materialize(build_ledger_entries(changes, settings)),
        MATCH_KEY,
        compute_running_balances,
        unique=True,
    )


def uncaptured_corrections(
    opening: DataFrame, changes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Find gaps in each match's correction history, where an edit must have bypassed the change log.

    The history runs from the opening ledger through every logged change to the stored row. Each record's
    old values should equal the previous record's new values.
    """
    opening_balances = opening.select(*MATCH_KEY, "h_adj", "v_adj")
    logged_changes = changes.select(
        *MATCH_KEY, "seq", "old_corrh", "old_corrv", "new_corrh", "new_corrv"
    )
    stored_corrections = matches.select(
        *MATCH_KEY, col("corrh").alias("old_corrh"), col("corrv").alias("old_corrv")
    )
    is_first = col("link") == 1
    stage = (
        when(is_first, "before_log")
        .when(isnull("seq"), "after_log")
        .otherwise("inside_log")
    )

    def gap_column(side: str) -> Column:
        expected = when(is_first, col(f"{side}_adj")).otherwise(col(f"{side}_left"))
        return subtract_points(
            coalesce_zero(f"old_corr{side}"), coalesce_zero(expected)
        ).alias(f"{side}_gap")

    def find_gaps(df: DataFrame) -> DataFrame:
        df = with_previous(df, MATCH_KEY, h_left="new_corrh", v_left="new_corrv")
        return (
            with_running_sums(df, MATCH_KEY, link=lit(1))
            .join(opening_balances, MATCH_KEY, "left")
            .select(
                *MATCH_KEY,
                col("link").cast("int"),
                "seq",
                stage.alias("stage"),
                gap_column("h"),
                gap_column("v"),
            )
            .where((col("h_gap") != 0) | (col("v_gap") != 0))
        )

    return transform_ordered_log(
        logged_changes.unionByName(stored_corrections, allowMissingColumns=True),
        MATCH_KEY,
        find_gaps,
    )


def results_as_of(
    matches: DataFrame,
    settings: DataFrame,
    opening: DataFrame,
    events: DataFrame,
    changes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the point-in-time and current results of each match that had received an event by ``as_of``.

    Each log is aggregated once, with one set of measures per version.
    """
    received_by_cutoff = col("received_at") <= timestamp_literal(as_of)
    # Opening amounts have no arrival timestamp, so they are included in both versions.
    version_filters = {
        "then_": coalesce(received_by_cutoff, lit(True)),
        "now_": lit(True),
    }

    latest_measures = {
        f"{version}score": (max_by, col("score"), when(is_included, col("seq")))
        for version, is_included in version_filters.items()
    }
    slots = aggregate_boards(
        events, SLOT_KEY, **latest_measures, begun=(bool_or, received_by_cutoff)
    )
    boards = aggregate_board_versions(
        slots, dict.fromkeys(version_filters, 1), begun=(bool_or, col("begun"))
    )
    aggregates = [
        expr
        for version in version_filters
        for expr in match_tally_aggregates(
            Tally.of_board(version).where(col(f"{version}complete")), version
        )
    ]
    tallies = (
        boards.groupBy(MATCH_KEY)
        .agg(*aggregates, bool_or("begun").alias("begun"))
        .where("begun")
    )

    entries = entries_to_ledger_rows(build_ledger_entries(changes, settings))
    amounts = opening_to_ledger_rows(opening).unionByName(
        entries, allowMissingColumns=True
    )
    ledgers = amounts.groupBy(MATCH_KEY).agg(
        *(
            ledger_sum(when(is_included, col(name)).otherwise(0.0)).alias(
                version + name
            )
            for version, is_included in version_filters.items()
            for name in ("h_adj", "v_adj")
        )
    )

    results = (
        join_match_rules(matches, settings)
        .join(tallies, MATCH_KEY)
        .join(ledgers, MATCH_KEY, "left")
    )
    output_columns = []
    for version in ("then", "now"):
        version_columns = [f"boards_{version}", f"h_vp_{version}", f"v_vp_{version}"]
        results = results.withColumns(
            {name: col(f"{version}_{name}") for name in ("h_adj", "v_adj")}
        )
        results = score_tallied(results, f"{version}_").withColumns(
            dict(zip(version_columns, final_points_columns().values(), strict=True))
        )
        output_columns += version_columns
    return results.select(*MATCH_KEY, *output_columns)


def _board_delta_columns() -> dict[str, Column]:
    """Return an event's board deltas: entered score counts in valid and invalid rooms, and each room's score."""
    room = col("room")
    is_valid_room = room.isin(OPEN_ROOM, CLOSED_ROOM)
    count_delta = isnotnull("score").cast("int") - isnotnull("old_score").cast("int")
    score_delta = coalesce_zero("score").cast("long") - coalesce_zero("old_score")
    return {
        "rooms": when(is_valid_room, count_delta).otherwise(0),
        "strays": when(is_valid_room, 0).otherwise(count_delta),
        "open_points": when(room == OPEN_ROOM, score_delta).otherwise(0),
        "closed_points": when(room == CLOSED_ROOM, score_delta).otherwise(0),
    }


def _room_score_columns(
    prefix: str,
    rooms: Column,
    strays: Column,
    open_points: Column,
    closed_points: Column,
) -> dict[str, Column]:
    is_paired = (rooms == 2) & (strays == 0)
    return {
        f"{prefix}open_score": when(is_paired, open_points),
        f"{prefix}closed_score": when(is_paired, closed_points),
    }
