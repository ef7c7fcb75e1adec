"""A withdrawn correction sheet is excluded from all results in its output directory until it is reinstated."""

import pytest

from teamscore.plans import ingest, rescoring, standings, table_names
from teamscore.plans.shared_archive import read_published_slots
from teamscore.plans.withdrawals import reinstate_paper_sheets, withdraw_paper_sheets
from teamscore.sources.snapshots import Snapshot
from teamscore.streaming.results import rescore_stream
from tests.support.compare import values
from tests.support.faults import stopped_before_publishing
from tests.support.rows import (
    append_rows,
    minutes_after_start,
    change,
    make_score_event,
    upload,
)
from tests.support.shared import assert_snapshot_consistent, write_single_match_archive

REPORTED_COLUMNS = ("sheet_lines", "paper_slots", "feed_slots", "stored_slots", "corrh")


def test_withdrawal_falls_back_to_next_source_and_persists_across_rescores(
    spark, root, out
):
    # The score upload has the same ID as the correction sheet but is not withdrawn. Only the sheet has board 3.
    incorrect_sheet = (
        "1,1,1,1,1,-500,1\n1,1,1,2,1,-500,1\n1,1,1,2,2,500,1\n1,1,1,3,1,A+,1"
    )
    archive = write_single_match_archive(
        root,
        score_events=[make_score_event(1, 2, 2, 50)],
        score_uploads=[
            upload(7, "1,1,1,2,1,420,1", uploaded_at=minutes_after_start(-5))
        ],
        correction_uploads=[upload(7, incorrect_sheet)],
        match_changes=[change(1, 0, -0.5)],
    )
    assert values(rescoring.rescore_tournaments(spark, archive, out), "corrh") == [
        (-4.5,)
    ]

    assert values(
        withdraw_paper_sheets(spark, archive, out, [7]), *REPORTED_COLUMNS
    ) == [(4, 1, 1, 2, 2.5)]
    assert_snapshot_consistent(Snapshot(spark, out), archive)
    assert values(rescoring.rescore_tournaments(spark, archive, out, [1]), "corrh") == [
        (2.5,)
    ]
    slots = values(
        read_published_slots(Snapshot(spark, out)), "board", "room", "source"
    )
    assert slots == [
        (1, 1, "stored"),
        (1, 2, "stored"),
        (2, 1, "paper"),
        (2, 2, "feed"),
    ]
    assert (
        values(
            ingest.consolidate_scores(spark, archive, out), "board", "room", "source"
        )
        == slots
    )
    assert standings.score_artificial_results(spark, archive, out).isEmpty()

    assert values(reinstate_paper_sheets(spark, archive, out), *REPORTED_COLUMNS) == [
        (4, 4, 0, 1, -4.5)
    ]
    assert Snapshot(spark, out).read(table_names.WITHDRAWN_SHEETS).isEmpty()


def test_withdraws_persisted_lines_after_uploads_are_removed_from_archive(
    spark, tmp_path, out
):
    sheets = [
        upload(1, "1,1,1,1,1,500,1", uploaded_at=minutes_after_start(-5)),
        upload(2, "1,1,1,1,1,-500,1"),
    ]
    ingest.apply_paper_sheets(
        spark,
        write_single_match_archive(tmp_path / "earlier", correction_uploads=sheets),
        out,
    )
    archive = write_single_match_archive(tmp_path / "later")
    with stopped_before_publishing():
        withdraw_paper_sheets(spark, archive, out, [1])
    assert values(
        withdraw_paper_sheets(spark, archive, out, [2, 2]), *REPORTED_COLUMNS
    ) == [(1, 1, 0, 1, 3)]

    snapshot = Snapshot(spark, out)
    assert values(snapshot.read(table_names.WITHDRAWN_SHEETS)) == [(2,)]
    assert values(snapshot.read(ingest.PAPER_LINE_STATUS), "upload_id", "status") == [
        (1, "applied"),
        (2, "withdrawn"),
    ]
    assert values(snapshot.read(ingest.CURRENT_SCORES), "room", "score") == [
        (1, 500),
        (2, 100),
    ]


@pytest.mark.parametrize("own_folder", [False, True])
def test_rescore_stream_reflects_sheet_and_withdrawal_without_new_events(
    spark, root, out, own_folder
):
    def run_stream_and_get_corrh():
        path_kwargs = (
            dict(out=f"{out}-live", ledger_from=out) if own_folder else dict(out=out)
        )
        return values(rescore_stream(spark, archive, **path_kwargs), "corrh")

    archive = write_single_match_archive(
        root,
        score_events=[make_score_event(1, 1, 1, 500), make_score_event(2, 1, 2, 100)],
    )
    assert run_stream_and_get_corrh() == [(3,)]

    append_rows(root, correction_uploads=[upload(1, "1,1,1,1,1,-500,1")])
    rescoring.rescore_tournaments(spark, archive, out)
    assert run_stream_and_get_corrh() == [(-3,)]

    for _ in range(2):
        assert values(
            withdraw_paper_sheets(spark, archive, out, [1]), *REPORTED_COLUMNS
        ) == [(1, 0, 2, 0, 3)]
    assert run_stream_and_get_corrh() == [(3,)]
