"""Checks to run before releasing results: reconcile a snapshot with its own scores, and diff it against another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from teamscore.functions.points import points_comparison_key
from teamscore.keys import MATCH_KEY
from teamscore.operators.boards import (
    board_scores,
    complete_boards,
    filter_paired_boards,
)
from teamscore.operators.differences import (
    changed_slots,
    find_differing_keys,
    diff_match_results,
    find_unbalanced_keys,
    with_terms,
)
from teamscore.operators.ledger import resolve_ledger_mode
from teamscore.operators.matches import (
    STORED_VALUE_COLUMNS,
    rescore_segments,
    join_match_rules,
)
from teamscore.operators.segments import (
    score_tallies,
    segment_adjustments,
    segment_balances,
    aggregate_segment_tallies,
)
from teamscore.operators.settings import with_segment_size
from teamscore.plans.shared_archive import ensure_results_folder
from teamscore.plans.table_names import (
    ADJUSTMENTS,
    BALANCES,
    BOARD_SCORES,
    COMPLETE_BOARDS,
    LEDGER,
    SCORES,
    TEAM_MATCHES,
)
from teamscore.sources.archive import Source, load_table
from teamscore.sources.scratch import materialize, materialize_measuring
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import Snapshot

SETTINGS_TABLE = "tournament_settings"


def verify_snapshot(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    snapshot: int | None = None,
) -> DataFrame:
    """Recompute results from a snapshot's own scores and ledger, and flag matches whose published rows differ.

    Returns every rescored match with its published and ``expected_`` corrections. ``unexplained`` is null if all
    its rows reconcile. Otherwise it names the first mismatched table: ``tournament_settings`` if the archive's mode
    has changed or is missing, an audit table, or ``team_matches`` (e.g. a penalty applied only to the ledger).
    A folder without results is populated first, as in ``inspect_snapshot``. Otherwise the job is read-only.
    """
    published = Snapshot(spark, ensure_results_folder(spark, source, out), snapshot)
    settings = load_table(spark, source, SETTINGS_TABLE)
    boards = materialize(complete_boards(published.read(SCORES)))
    tallies = materialize(aggregate_segment_tallies(boards))
    mismatches = _find_first_mismatches(
        published, boards, score_tallies(tallies, settings), settings
    )

    matches_with_rules = join_match_rules(
        published.read(TEAM_MATCHES).where(isnotnull("rescored_as")),
        settings,
        keep_rejected=True,
    )
    rescored = rescore_segments(
        matches_with_rules,
        tallies,
        resolve_ledger_mode(published.read(LEDGER), settings),
    )
    stored, expected = (
        array(*(points_comparison_key(prefix + name) for name in STORED_VALUE_COLUMNS))
        for prefix in ("stored.", "")
    )
    mismatched_table = coalesce(
        when(
            ~col("scoring_mode").eqNullSafe(col("stored.rescored_as")), SETTINGS_TABLE
        ),
        "departing",
        when(stored != expected, TEAM_MATCHES),
    )
    return rescored.join(mismatches, MATCH_KEY, "left").select(
        *MATCH_KEY,
        mismatched_table.alias("unexplained"),
        "stored.corrh",
        "stored.corrv",
        *(col(name).alias(f"expected_{name}") for name in ("corrh", "corrv")),
    )


def compare_snapshots(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    snapshot: int | None = None,
    against: int | None = None,
) -> DataFrame:
    """Diff the match results of two snapshots, attributing each change to scores and to penalties.

    ``snapshot`` defaults to the latest version, and the baseline ``against`` to the version before ``snapshot``.
    If the baseline has no matches yet, all are ``added``. Returns the output of :func:`diff_match_results` with
    each match's ``changed_slots`` count; only the scores of changed matches are read. A folder without results
    is populated first, as in ``inspect_snapshot``.
    """
    target = Snapshot(spark, ensure_results_folder(spark, source, out), snapshot)
    baseline = Snapshot(
        spark, target.out, target.version - 1 if against is None else against
    )

    def read_both_versions(name: str) -> tuple[DataFrame, DataFrame]:
        return (
            baseline.read(name)
            if baseline.has(TEAM_MATCHES)
            else target.read(name).limit(0)
        ), target.read(name)

    results = map(
        with_terms, read_both_versions(TEAM_MATCHES), read_both_versions(ADJUSTMENTS)
    )
    changes, metrics = materialize_measuring(
        diff_match_results(*results), matches=count("*")
    )
    changed_keys = KeySelection(changes.select(MATCH_KEY), metrics["matches"])
    return changes.join(
        changed_slots(*map(changed_keys.rows_of, read_both_versions(SCORES))),
        MATCH_KEY,
        "left",
    ).fillna(0, "changed_slots")


def _find_first_mismatches(
    published: Snapshot, boards: DataFrame, segments: DataFrame, settings: DataFrame
) -> DataFrame:
    """Find matches whose published and recomputed rows differ, with the first mismatched table as ``departing``."""
    mismatches = _find_board_mismatches(published, boards, settings)
    for name, expected in (
        (BALANCES, segment_balances(segments)),
        (ADJUSTMENTS, segment_adjustments(segments)),
    ):
        mismatches = mismatches.union(
            find_differing_keys(expected, published.read(name), MATCH_KEY).withColumn(
                "name", lit(name)
            )
        )
    stage_order = array_position(
        lit([COMPLETE_BOARDS, BOARD_SCORES, BALANCES, ADJUSTMENTS]), col("name")
    )
    return mismatches.groupBy(MATCH_KEY).agg(
        min_by("name", stage_order).alias("departing")
    )


def _find_board_mismatches(
    published: Snapshot, boards: DataFrame, settings: DataFrame
) -> DataFrame:
    """Find matches with a mismatch in either board-level table, along with that table's ``name``.

    A single shuffle checks that both tables contain the expected boards and scores. Each board's points
    are validated against the scores in the same row.
    """
    stored_points = published.read(BOARD_SCORES)
    table_names = [COMPLETE_BOARDS, BOARD_SCORES]

    def with_signs(df: DataFrame, *signs: Column | int) -> DataFrame:
        return df.select(
            *boards.columns,
            *(lit(sign).alias(name) for name, sign in zip(table_names, signs)),
        )

    is_scorable = isnotnull("open_score") & isnotnull("scoring_mode")
    expected = with_signs(
        with_segment_size(boards, settings, keep_rejected=True),
        1,
        is_scorable.cast("int"),
    )
    actual = with_signs(published.read(COMPLETE_BOARDS), -1, 0).union(
        with_signs(stored_points, 0, -1)
    )
    mismatched_table = when(col(COMPLETE_BOARDS), COMPLETE_BOARDS).otherwise(
        BOARD_SCORES
    )
    row_mismatches = find_unbalanced_keys(
        expected.union(actual), MATCH_KEY, table_names
    ).select(*MATCH_KEY, mismatched_table.alias("name"))

    points_struct = struct("scoring_mode", "h_bam", "v_bam")
    recomputed = board_scores(
        filter_paired_boards(
            stored_points.select(*boards.columns, points_struct.alias("stored"))
        ),
        settings,
        "stored",
    )
    return row_mismatches.union(
        recomputed.where(~points_struct.eqNullSafe(col("stored"))).select(
            *MATCH_KEY, lit(BOARD_SCORES)
        )
    )
