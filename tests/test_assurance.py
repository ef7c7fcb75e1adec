"""Tests for detecting snapshots inconsistent with their scores and attributing result changes to their cause."""

from pyspark.sql.functions import col, when

from teamscore.plans import rescoring, table_names
from teamscore.plans.appeals import overrule_edits
from teamscore.plans.assurance import compare_snapshots, verify_snapshot
from teamscore.sources.snapshots import Snapshot, publishing
from tests.support.compare import values
from tests.support.rows import (
    append_rows,
    change,
    match,
    make_board_scores,
    score,
    make_settings,
    write_archive,
)


def test_reports_first_inconsistent_table_per_match(spark, root, out):
    keys = [*(dict(tabl=tabl) for tabl in range(1, 8)), dict(tournament_id=2, tabl=8)]
    archive = write_archive(
        root,
        tournament_settings=[make_settings(), make_settings("BAM", tournament_id=2)],
        team_matches=[match(**key, unexplained="an extra column") for key in keys],
        scores=[row for key in keys for row in make_board_scores((500, 100), **key)],
    )
    rescoring.rescore_archive(spark, archive, out)

    # Simulate corruption: drop, duplicate or null out one match's data in each table.
    with publishing(spark, out) as draft:
        for tabl, name in enumerate(
            [table_names.SCORES, table_names.BOARD_SCORES, table_names.BALANCES], 1
        ):
            draft.replace(name, draft.read(name).where(col("tabl") != tabl))
        draft.append(
            table_names.ADJUSTMENTS,
            draft.read(table_names.ADJUSTMENTS).where("tabl = 4"),
        )
        matches_df = draft.read(table_names.TEAM_MATCHES)
        draft.replace(
            table_names.TEAM_MATCHES,
            matches_df.withColumn("vph", when(col("tabl") != 5, col("vph"))),
        )
    append_rows(
        root,
        match_changes=[change(1, 3, 2.5, tabl=6)],
        tournament_settings=[make_settings(tournament_id=2)],
    )
    rescoring.accumulate_ledger(spark, archive, out)

    snapshot_before_verify = Snapshot(spark, out)
    assert values(
        verify_snapshot(spark, archive, out),
        "tabl",
        "unexplained",
        "corrh",
        "expected_corrh",
    ) == [
        (1, "complete_boards", 3, 0),
        (2, "board_scores", 3, 3),
        (3, "balances", 3, 3),
        (4, "adjustments", 3, 3),
        (5, "team_matches", 3, 3),
        (6, "team_matches", 3, 2.5),
        (7, None, 3, 3),
        (8, "tournament_settings", 4, 4),
    ]
    assert values(
        verify_snapshot(spark, archive, out, snapshot=1).dropna(subset="unexplained"),
        "tabl",
    ) == [(8,)]
    assert snapshot_before_verify.is_latest()


def test_snapshot_is_consistent_after_partial_rescores_and_rulings(
    spark, messy_archive, out
):
    for job in (rescoring.rescore_incremental, rescoring.rescore_bam, overrule_edits):
        job(spark, messy_archive, out)
    assert set(values(verify_snapshot(spark, messy_archive, out), "unexplained")) == {
        (None,)
    }


def test_compare_snapshots_separates_score_and_penalty_changes(spark, tmp_path, out):
    def write_and_rescore(dir_name, table_numbers, scores, **extra_tables):
        matches = [match(tabl=tabl) for tabl in table_numbers]
        tables = dict(
            tournament_settings=[make_settings()],
            team_matches=matches,
            scores=scores,
            **extra_tables
        )
        archive = write_archive(tmp_path / dir_name, **tables)
        rescoring.rescore_archive(spark, archive, out)
        return archive

    write_and_rescore(
        "earlier",
        [1, 2, 3, 4],
        [
            row
            for tabl in (1, 2, 3, 4)
            for row in make_board_scores((500, 100), tabl=tabl)
        ],
    )
    # At table 2 a duplicate score excludes the board. At table 3 a score changes without affecting the result.
    scores_with_duplicate = [
        *make_board_scores((500, 100), tabl=2),
        score(1, 2, 100, tabl=2),
    ]
    scores = [
        *make_board_scores((-500, 100), (None, None)),
        *scores_with_duplicate,
        *make_board_scores((600, 100), tabl=3),
    ]
    archive = write_and_rescore(
        "later", [1, 2, 3, 5], scores, match_changes=[change(1, 3, 2.9)]
    )

    columns = (
        "tabl",
        "kind",
        "old_corrh",
        "new_corrh",
        "h_total_change",
        "h_manual_change",
        "changed_slots",
    )
    assert values(compare_snapshots(spark, archive, out), *columns) == [
        (1, "changed", 3, -3.1, -6, -0.1, 1),
        (2, "changed", 3, 0, -3, 0, 1),
        (4, "removed", 3, None, None, None, 2),
        (5, "added", None, 0, None, None, 0),
    ]
    assert (
        values(
            compare_snapshots(spark, archive, out, snapshot=1), "kind", "changed_slots"
        )
        == [("added", 2)] * 4
    )
    assert compare_snapshots(spark, archive, out, against=2).isEmpty()
