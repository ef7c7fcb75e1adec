"""Tests that a ruling overrides an edit's amounts for all jobs sharing an output directory until it is lifted."""

import pytest

from teamscore.plans import rescoring, table_names
from teamscore.plans.appeals import lift_rulings, overrule_edits
from teamscore.plans.exports import capture_export_edits
from teamscore.sources.columns import ArchiveError
from teamscore.sources.snapshots import Snapshot
from teamscore.streaming.ledger import ledger_stream
from teamscore.streaming.results import (
    live_results_stream,
    live_standings_stream,
    rescore_stream,
)
from tests.support.compare import values
from tests.support.faults import stopped_before_publishing
from tests.support.rows import (
    append_rows,
    change,
    make_score_event,
    match,
    make_opening_ledger_row,
    make_board_scores,
    make_settings,
    write_archive,
)
from tests.support.shared import assert_snapshot_consistent, write_single_match_archive

REPORTED_COLUMNS = ("ruled_edits", "previous_h_adj", "h_adj", "corrh")
HOME_WIN_EVENTS = [make_score_event(1, 1, 1, 500), make_score_event(2, 1, 2, 100)]


def test_ruling_restores_voided_adjustment_until_lifted(spark, root, out):
    # The director clears the correction of 1 and then enters 0.5, a net penalty of 0.5.
    archive = write_archive(
        root,
        tournament_settings=[make_settings("BAM")],
        team_matches=[match()],
        scores=make_board_scores((100, 100)),
        opening_ledger=[make_opening_ledger_row(-1)],
        match_changes=[*[change(1, 1, None, new_corrv=-2)] * 2, change(2, None, 0.5)],
    )
    assert values(overrule_edits(spark, archive, out), *REPORTED_COLUMNS, "v_adj") == [
        (1, None, -1.5, 0.5, -2)
    ]
    assert_snapshot_consistent(Snapshot(spark, out), archive)
    assert values(rescoring.rescore_archive(spark, archive, out), "corrh") == [(0.5,)]

    assert values(lift_rulings(spark, archive, out), *REPORTED_COLUMNS) == [
        (1, -1.5, None, 2)
    ]
    snapshot = Snapshot(spark, out)
    assert snapshot.read(table_names.RULINGS).isEmpty()
    assert values(
        snapshot.read(table_names.RULING_HISTORY), "ruled_in", "seq", "h_ruled"
    ) == [(1, 1, -1), (3, 1, None)]


def test_ruling_applies_to_late_edit_and_persists_without_change_log(
    spark, tmp_path, root, out
):
    archive = write_single_match_archive(root, match_changes=[change(1, 0, -1)])
    assert overrule_edits(spark, archive, out, [2, 2], h_ruled=-0.25).isEmpty()

    append_rows(root, match_changes=[change(2, -1, -4)])
    assert values(rescoring.match_result(spark, archive, out), "h_vp") == [(4.75,)]
    assert values(ledger_stream(spark, archive, out), "h_adj", "manual_changes") == [
        (-1.25, 2)
    ]

    archive_without_log = write_single_match_archive(tmp_path / "later")
    with stopped_before_publishing():
        overrule_edits(spark, archive_without_log, out, [1])
    assert values(
        overrule_edits(spark, archive_without_log, out, [2]), *REPORTED_COLUMNS
    ) == [(1, -1.25, -1, -1)]


def test_overruling_captured_edit_does_not_affect_logged_edit_with_same_seq(
    spark, tmp_path, root, out
):
    archive = write_single_match_archive(root)
    rescoring.rescore_imp(spark, archive, out)
    capture_export_edits(
        spark,
        write_archive(tmp_path / "export", team_matches=[match(corrh=-3, corrv=0)]),
        out,
    )
    captured_df = Snapshot(spark, out).read(table_names.CAPTURED_CHANGES)
    append_rows(root, match_changes=[change(captured_df.first().seq, -3, -3.5)])
    assert values(
        overrule_edits(spark, archive, out, captured_df), *REPORTED_COLUMNS
    ) == [(1, -3.5, -0.5, -0.5)]


def test_conflicting_rulings_raise_without_publishing(spark, root, out):
    rulings_df = spark.createDataFrame(
        [(1, -1.0), (1, -2.0)], "seq int, h_ruled double"
    )
    with pytest.raises(ArchiveError, match="different rulings"):
        overrule_edits(
            spark,
            write_single_match_archive(root, match_changes=[change(1, 0, -3)]),
            out,
            rulings_df,
        )
    assert Snapshot(spark, out).version == 0


@pytest.mark.parametrize("own_folder", [False, True])
def test_rescore_stream_applies_penalty_and_ruling_without_new_events(
    spark, root, out, own_folder
):
    path_kwargs = (
        dict(out=f"{out}-live", ledger_from=out) if own_folder else dict(out=out)
    )
    archive = write_single_match_archive(
        root, score_events=HOME_WIN_EVENTS, match_changes=[change(1, 3, 1)]
    )
    assert values(rescore_stream(spark, archive, **path_kwargs), "corrh") == [(3,)]
    rescoring.accumulate_ledger(spark, archive, out)
    assert values(rescore_stream(spark, archive, **path_kwargs), "corrh") == [(1,)]
    overrule_edits(spark, archive, out, [1], h_ruled=-0.5)
    assert values(rescore_stream(spark, archive, **path_kwargs), "corrh") == [(2.5,)]

    snapshot_before_rerun = Snapshot(spark, path_kwargs["out"])
    rescore_stream(spark, archive, **path_kwargs)
    assert snapshot_before_rerun.is_latest()


def test_live_results_and_standings_apply_ruling_without_new_events(spark, root, out):
    archive = write_single_match_archive(
        root, score_events=HOME_WIN_EVENTS, match_changes=[change(1, 3, -4)]
    )
    assert values(
        live_standings_stream(spark, archive, out), "team_id", "total_vp"
    ) == [(1, 9), (2, 3)]
    assert values(live_results_stream(spark, archive, out), "h_vp") == [(2,)]
    overrule_edits(spark, archive, out, [1], h_ruled=-1)
    assert values(
        live_standings_stream(spark, archive, out), "team_id", "total_vp"
    ) == [(1, 8), (2, 3)]
    assert values(live_results_stream(spark, archive, out), "h_vp") == [(8,)]
