"""Roll segments up to matches: stored victory points, corrections and final results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from teamscore.functions.points import (
    add_points,
    points_comparison_key,
    coalesce_zero,
    subtract_points,
)
from teamscore.functions.scoring import (
    COUNTED_SEGMENT,
    IMP,
    POINTS_PER_BOARD,
    Tally,
    draw_points,
)
from teamscore.keys import MATCH_KEY
from teamscore.operators.boards import complete_boards, filter_counted_segment
from teamscore.operators.feed import MERGED, STORED
from teamscore.operators.segments import with_points
from teamscore.operators.settings import with_segment_size
from teamscore.skew.joins import force_shuffle_join

# The team_matches columns that a rescore overwrites, and the fixture columns (teams and start time).
STORED_VALUE_COLUMNS = ["vph", "vpv", "corrh", "corrv"]
FIXTURE_COLUMNS = ["home_team_id", "visitor_team_id", "starts_at"]


def join_match_rules(
    matches: DataFrame, settings: DataFrame, keep_rejected: bool = False
) -> DataFrame:
    """Join matches to their tournament's rules, producing the ``matches`` input of the rescoring steps below.

    The original row is preserved in the ``stored`` struct, so columns unknown to this library
    cannot collide with intermediate columns. Matches of rejected tournaments, if kept,
    have null rules and pass through the steps below unchanged.
    """
    projected = matches.select(
        *MATCH_KEY, *STORED_VALUE_COLUMNS, *FIXTURE_COLUMNS, struct("*").alias("stored")
    )
    return with_segment_size(projected, settings, keep_rejected)


def apply_draw_to_matches(matches: DataFrame, is_played: Column) -> DataFrame:
    """Assign draw points to IMP-mode matches where ``is_played`` holds: those with a complete board in any segment."""
    draw_vp = when(
        is_played & (col("scoring_mode") == IMP), draw_points(col("boardspersegment"))
    )
    return matches.withColumns(
        {name: coalesce(draw_vp, name) for name in ("vph", "vpv")}
    )


def apply_corrections(
    matches: DataFrame, adjustments: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Overwrite the corrections of matches that have rules with their counted adjustment plus their ledger amounts."""
    totals = filter_counted_segment(adjustments).select(
        *MATCH_KEY, "h_total", "v_total"
    )
    joined = with_ledger(
        matches.join(force_shuffle_join(totals), MATCH_KEY, "left"),
        force_shuffle_join(ledger),
    )
    return _with_corrections(joined, isnotnull("h_total")).drop("h_adj", "v_adj")


def rescore(matches: DataFrame, scores: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rescore the output of :func:`join_match_rules` from room scores."""
    return rescore_boards(matches, complete_boards(scores), ledger)


def rescore_boards(
    matches: DataFrame, boards: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Rescore matches from complete boards. Both joins reuse the partitioning of the aggregation's shuffle."""
    tallies = boards.groupBy(MATCH_KEY).agg(*match_tally_aggregates(Tally.of_board()))
    return score_tallied(with_ledger(matches.join(tallies, MATCH_KEY, "left"), ledger))


def rescore_segments(
    matches: DataFrame, segments: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Rescore matches from the tallies of all segments that have a complete board."""
    tallies = segments.groupBy(MATCH_KEY).agg(
        *match_tally_aggregates(Tally.from_columns())
    )
    return score_tallied(
        with_ledger(
            matches.join(force_shuffle_join(tallies), MATCH_KEY, "left"),
            force_shuffle_join(ledger),
        )
    )


def rescore_with_feed(
    matches: DataFrame, board_versions: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Rescore matches from their stored and merged boards, and flag whether the feed ``changed`` any value."""
    aggregates = [
        expr
        for prefix in (STORED, MERGED)
        for expr in match_tally_aggregates(
            Tally.of_board(prefix).where(col(f"{prefix}complete")), prefix
        )
    ]
    tallied = with_ledger(
        matches.join(
            board_versions.groupBy(MATCH_KEY).agg(*aggregates), MATCH_KEY, "left"
        ),
        ledger,
    )
    values = struct(*STORED_VALUE_COLUMNS)
    rescored = score_tallied(
        score_tallied(tallied, STORED).withColumn("without_feed", values), MERGED
    )
    is_changed = ~values.eqNullSafe(col("without_feed"))
    return rescored.select(
        *MATCH_KEY,
        "stored",
        "scoring_mode",
        *STORED_VALUE_COLUMNS,
        is_changed.alias("changed"),
    )


def match_tally_aggregates(tally: Tally, prefix: str = "") -> list[Column]:
    """Return aggregate expressions that roll up the tallies of complete boards, or of their segments, per match."""
    return [
        *tally.where(col("segment") == COUNTED_SEGMENT).summed(prefix),
        F.sum(tally.paired_boards).alias(f"{prefix}all_paired_boards"),
        F.sum(tally.h_shown).alias(f"{prefix}all_h_shown"),
    ]


def with_ledger(matches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each match's ``h_adj`` and ``v_adj``, which are null if it has no ledger row."""
    return matches.join(ledger.select(*MATCH_KEY, "h_adj", "v_adj"), MATCH_KEY, "left")


def score_tallied(matches: DataFrame, prefix: str = "") -> DataFrame:
    """Rescore matches already joined to their rules, ledger amounts and :func:`match_tally_aggregates` columns.

    Each call starts from the stored values, so one row can be scored for several tallies in turn.
    """
    if prefix:
        tally_columns = {
            name: col(prefix + name)
            for name in (*Tally._fields, "all_paired_boards", "all_h_shown")
        }
        matches = matches.withColumns(
            tally_columns | {name: col("stored")[name] for name in STORED_VALUE_COLUMNS}
        )
    matches_with_draws = apply_draw_to_matches(
        with_points(matches), isnotnull("all_paired_boards")
    )
    return _with_corrections(matches_with_draws, col("paired_boards") > 0)


def final_points_columns() -> dict[str, Column]:
    """Return columns for a rescored match's paired board count and final victory points (base plus corrections).

    The base points come from the tournament program. In IMP mode they are the stored values. In BAM mode
    they are the points it displays for the paired boards of all segments.
    """
    is_imp = col("scoring_mode") == IMP
    board_count = coalesce_zero("all_paired_boards")
    h_shown = coalesce_zero("all_h_shown")
    home_points = when(is_imp, coalesce_zero("vph")).otherwise(h_shown)
    visitor_points = when(is_imp, coalesce_zero("vpv")).otherwise(
        board_count * POINTS_PER_BOARD - h_shown
    )
    return {
        "paired_boards": board_count,
        "h_vp": add_points(home_points, "corrh"),
        "v_vp": add_points(visitor_points, "corrv"),
    }


def match_result(rescored: DataFrame) -> DataFrame:
    """Select the :func:`final_points_columns` of rescored matches, with their teams and manual amounts."""
    points = (value.alias(name) for name, value in final_points_columns().items())
    return rescored.select(
        *MATCH_KEY, *FIXTURE_COLUMNS, "scoring_mode", *points, "h_manual", "v_manual"
    )


def build_updated_matches(rescored: DataFrame) -> DataFrame:
    """Return the original rows with their new values and ``rescored_as``: the scoring mode, or null if rejected."""
    row = col("stored")
    for name in STORED_VALUE_COLUMNS:
        row = row.withField(name, col(name))
    return rescored.select(
        row.withField("rescored_as", col("scoring_mode")).alias("row")
    ).select("row.*")


def find_overwritten_values(rescored: DataFrame) -> DataFrame:
    """Return one row per stored value that the rescore changes, using a null-safe comparison."""
    fields = [
        struct(
            lit(name).alias("field"),
            col(f"stored.{name}").alias("stored_value"),
            col(name).alias("new_value"),
        )
        for name in STORED_VALUE_COLUMNS
    ]
    return (
        rescored.select(*MATCH_KEY, inline(array(*fields)))
        .where(
            points_comparison_key("stored_value") != points_comparison_key("new_value")
        )
        .withColumn(
            "difference", subtract_points("new_value", coalesce_zero("stored_value"))
        )
    )


def _with_corrections(matches: DataFrame, has_totals: Column) -> DataFrame:
    """Set each correction to the computed total plus the manual amount, and keep both terms."""
    terms, corrections = {}, {}
    for side in "hv":
        total_column = f"{side}_total"
        manual_column = f"{side}_manual"
        correction_column = f"corr{side}"
        terms[total_column] = when(has_totals, col(total_column)).otherwise(0.0)
        terms[manual_column] = coalesce_zero(f"{side}_adj")
        original_if_rejected = when(isnull("scoring_mode"), col(correction_column))
        corrections[correction_column] = original_if_rejected.otherwise(
            add_points(total_column, manual_column)
        )
    return matches.withColumns(terms).withColumns(corrections)
