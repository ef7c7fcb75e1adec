"""Tests that edits captured between exports reach the ledger exactly once and rescore writes are excluded."""

from pathlib import Path
from unittest.mock import patch

import pytest

from teamscore.plans import exports, rescoring
from teamscore.plans.exports import capture_export_edits, penalty_round_trip
from teamscore.plans.rescoring import rescore_archive
from teamscore.plans.table_names import CAPTURED_CHANGES, EXPORT_BASE, TEAM_MATCHES
from teamscore.sources.archive import Archive
from teamscore.sources.snapshots import Snapshot
from tests.support.compare import values
from tests.support.faults import stopped_before_publishing
from tests.support.rows import (
    append_rows,
    change,
    make_score_event,
    frame,
    match,
    make_board_scores,
    make_settings,
    write_archive,
)


def make_export(spark, **corrections):
    """Build an export where ``t1`` sets the home correction for table 1, ``t2`` for table 2, and so on."""
    return frame(
        spark,
        "team_matches",
        [match(tabl=int(name[1:]), corrh=value) for name, value in corrections.items()],
    )


def read_captured_changes(spark, out):
    return [
        row[1:]
        for row in values(
            Snapshot(spark, out).read(CAPTURED_CHANGES), "seq", "old_corrh", "new_corrh"
        )
    ]


def test_differences_are_classified_and_logged_once(spark, out):
    previous_export = make_export(
        spark, t1=0.1 + 0.2, t2=None, t3=None, t4=1.0, t5=0.1, t6=5.0
    )
    current_export = make_export(
        spark, t1=0.3, t2=None, t3=0.0, t4=None, t5=0.3, t7=2.0
    )
    with stopped_before_publishing():
        capture_export_edits(spark, current_export, out, previous_export)
    for _ in range(2):
        differences = capture_export_edits(spark, current_export, out, previous_export)
        assert values(differences, "tabl", "kind", "bam_h_delta", "imp_h_delta") == [
            (3, "edited", 0, 0),
            (4, "edited", None, 0),
            (5, "edited", 0.2, 0.2),
            (6, "removed", 0, 0),
            (7, "added", 0, 0),
        ]
        assert len(read_captured_changes(spark, out)) == 3


def test_reverted_and_reapplied_edit_is_logged_each_time(spark, out):
    for correction in (0.0, -1.0, -1.0, 0.0, -1.0):
        capture_export_edits(spark, make_export(spark, t1=correction), out)
    assert read_captured_changes(spark, out) == [(0, -1), (-1, 0), (0, -1)]


def test_rescoring_preserves_captured_penalties(spark, root, out):
    def run_rescore():
        [corrections] = values(rescore_archive(spark, archive, out), "corrh", "corrv")
        return corrections

    def capture(home_correction):
        capture_export_edits(
            spark,
            frame(spark, "team_matches", [match(corrh=home_correction, corrv=-2.0)]),
            out,
        )

    write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match()],
        scores=make_board_scores((500, 450)),
    )
    archive = Archive(str(root), changes_from=f"{out}/{CAPTURED_CHANGES}")
    capture_export_edits(spark, archive, out)
    assert run_rescore() == (2, -2)

    capture_export_edits(spark, archive, out)
    capture(2.0)
    assert read_captured_changes(spark, out) == []

    capture(1.5)
    assert run_rescore() == run_rescore() == (1.5, -2)


@pytest.mark.parametrize(
    "job",
    [
        "rescore_archive",
        "rescore_tournaments",
        "rescore_imp",
        "rescore_incremental",
        "reapply_ledger",
    ],
)
def test_rescore_jobs_preserve_captured_penalty_by_default(spark, root, out, job):
    tables = dict(
        scores=make_board_scores((500, 450)),
        score_events=[make_score_event(1, 1, 1, 500)],
    )
    archive = write_archive(
        root, tournament_settings=[make_settings()], team_matches=[match()], **tables
    )
    capture_export_edits(
        spark, make_export(spark, t1=1.5), out, earlier=make_export(spark, t1=2.0)
    )
    assert values(getattr(rescoring, job)(spark, archive, out), "corrh", "corrv") == [
        (1.5, -2)
    ]
    assert capture_export_edits(
        spark, Snapshot(spark, out).read(TEAM_MATCHES), out
    ).isEmpty()


def test_edits_with_same_seq_in_different_logs_each_count_once(spark, root, out):
    def run_round_trip(export):
        return values(
            penalty_round_trip(spark, archive, out, export),
            "logged_edits",
            "captured_edits",
            "corrh",
        )

    write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match()],
        scores=make_board_scores((500, 450)),
    )
    club_dir = f"{out}-club"
    edited_export = frame(spark, "team_matches", [match(corrh=1.5, corrv=-2.0)])
    archive = str(root)
    assert run_round_trip(None) == [(0, 0, 2)]

    # Simulate an interruption between capture and rescore, during which two other logs use the same seq.
    capture_export_edits(spark, edited_export, out)
    capture_export_edits(
        spark,
        make_export(spark, t1=-0.25),
        club_dir,
        earlier=make_export(spark, t1=0.0),
    )
    [(seq,)] = {
        Snapshot(spark, folder).read(CAPTURED_CHANGES).select("seq").first()
        for folder in (out, club_dir)
    }
    append_rows(root, match_changes=[change(seq, 0, -1)] * 2)
    archive = Archive(
        archive,
        changes_from=[f"{folder}/{CAPTURED_CHANGES}" for folder in (out, club_dir)],
    )
    assert (
        run_round_trip(edited_export)
        == run_round_trip(Snapshot(spark, out).read(TEAM_MATCHES))
        == [(1, 2, 0.25)]
    )


def test_edit_in_both_change_log_and_export_counts_once(spark, root, out):
    archive = write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match(), match(tabl=2)],
    )
    rescore_archive(spark, archive, out)
    append_rows(root, match_changes=[change(1, 0, -1), change(2, -1, -1.5)])
    export = frame(
        spark,
        "team_matches",
        [match(tabl=table, corrh=-1.5, corrv=0.0) for table in (1, 2)],
    )
    result = penalty_round_trip(spark, archive, out, export)
    assert values(result, "tabl", "logged_edits", "captured_edits", "corrh") == [
        (1, 2, 0, -1.5),
        (2, 0, 1, -1.5),
    ]


def test_edit_between_extreme_values_is_captured_unchanged(spark):
    differences = capture_export_edits(
        spark, make_export(spark, t1=2e30), earlier=make_export(spark, t1=1e30)
    )
    assert values(differences, "imp_h_delta") == [(1e30,)]


def test_full_rescore_writes_baseline_once_and_preserves_export_only_matches(
    spark, root, out
):
    archive = write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match()],
        scores=make_board_scores((500, 450)),
    )
    capture_export_edits(spark, make_export(spark, t1=0.0, t2=7.0), out)
    existing_paths = set(Path(out, EXPORT_BASE).iterdir())
    rescore_archive(spark, archive, out)
    assert len(set(Path(out, EXPORT_BASE).iterdir()) - existing_paths) == 1
    assert values(Snapshot(spark, out).read(EXPORT_BASE), "tabl", "corrh") == [
        (1, 2),
        (2, 7),
    ]


def test_baseline_is_hashed_only_when_comparison_logs_edits(spark, out):
    with patch.object(exports, "_digest", wraps=exports._digest) as digest_spy:
        capture_export_edits(spark, make_export(spark, t1=0.0), out)
    assert digest_spy.call_count == 1

    capture_export_edits(spark, make_export(spark, t1=-1.0), out)
    capture_export_edits(
        spark, make_export(spark, t1=-1.0), out, earlier=make_export(spark, t1=0.0)
    )
    assert read_captured_changes(spark, out) == [(0, -1)]
