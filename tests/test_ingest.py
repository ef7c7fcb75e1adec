"""Tests for score ingestion from paper sheets and the event feed."""

from teamscore.operators.uploads import HEADER, parse_uploads
from teamscore.plans import ingest, quality, rescoring
from teamscore.sources.archive import Archive
from teamscore.sources.schemas import SCHEMAS
from teamscore.sources.snapshots import Snapshot
from tests.support.compare import values
from tests.support.faults import stopped_before_publishing
from tests.support.rows import (
    INT_MIN,
    append_rows,
    minutes_after_start,
    make_score_event,
    frame,
    match,
    make_board_scores,
    score,
    make_settings,
    upload,
    write_archive,
)


def test_each_line_gets_first_matching_status(spark):
    # The malformed lines are synthetic test data.
    cases = {
        "1,1,1,1,1,420,1": ("ok", 420),
        " 1, +1,1 ,01,1, -50 ,1\r": ("ok", -50),
        r"1,1,1,1,1,\N,": ("ok", None),
        "1,1,1,1,1,-2147483648,1": ("ok", INT_MIN),
        f"1,1,1,1,1,{'0' * 50}7,1": ("ok", 7),
        "1,1,1,1,1,2147483648,1": ("bad_value", None),
        "1,1,1,1,1,140.0,1": ("bad_value", None),
        "1,1,1,1,1,\t140,1": ("bad_value", None),
        "1,1,1,1,1,５０,1": ("bad_value", None),
        "1,1,1,1,1,50,1\r\r": ("bad_value", None),
        ",1,1,1,1,x,1": ("bad_key", None),
        f" {HEADER}": ("bad_key", None),
        "1,1,1,1,1,420,1,": ("field_count", None),
        " ": ("field_count", None),
    }
    uploads = [
        upload(1, f"\ufeff{HEADER}\r\n\r\n" + "\n".join(cases)),
        upload(2, None),
        upload(3, ""),
    ]
    parsed = parse_uploads(frame(spark, "score_uploads", uploads))
    assert values(parsed, "line_no", "status", "score") == [
        (line_no, *expected) for line_no, expected in enumerate(cases.values(), 3)
    ]


def test_upload_is_imported_once_and_malformed_lines_are_quarantined(spark, root, out):
    archive = write_archive(root, score_uploads=[upload(1, "1,1,1,1,1,420,1\n1,1,1")])
    ingest.import_score_uploads(spark, archive, out)
    append_rows(root, score_uploads=[upload(2, "1,1,1,1,2,400,1")])
    lines = ingest.import_score_uploads(spark, archive, out)

    assert values(lines, "upload_id", "line_no") == [(1, 1), (1, 2), (2, 1)]
    snapshot = Snapshot(spark, out)
    assert snapshot.read(ingest.UPLOADED_SCORES).schema == SCHEMAS["scores"]
    assert values(snapshot.read(ingest.UPLOADED_SCORES), "room", "score") == [
        (1, 420),
        (2, 400),
    ]
    assert values(snapshot.read(ingest.UPLOAD_QUARANTINE)) == [
        (1, 2, 1, "field_count", "1,1,1")
    ]


def test_late_arriving_event_does_not_overwrite_newer_score(spark, tmp_path, out):
    scores = [
        *make_board_scores((100, 110), contract="2S"),
        score(1, 1, 120),
        score(1, 2, 110),
    ]
    first_archive = write_archive(
        tmp_path / "first",
        scores=scores,
        score_events=[make_score_event(5, 1, 1, None)],
    )
    second_archive = write_archive(
        tmp_path / "second",
        scores=scores,
        score_events=[make_score_event(4, 1, 1, 50), make_score_event(6, 2, 1, 0)],
    )
    ingest.merge_score_events(spark, first_archive, out)
    with stopped_before_publishing():
        ingest.merge_score_events(spark, second_archive, out)
    assert Snapshot(spark, out).read(ingest.MERGED_SCORES_TABLE).count() == 3

    assert values(
        ingest.merge_score_events(spark, second_archive, out),
        "board",
        "room",
        "score",
        "origin",
        "contract",
    ) == [
        (1, 1, None, "updated", None),
        (1, 2, 110, "kept", None),
        (1, 2, 110, "kept", "2S"),
        (2, 1, 0, "inserted", None),
    ]


def test_match_results_can_be_computed_from_consolidated_scores(spark, root, out):
    archive = write_archive(
        root,
        tournament_settings=[make_settings("BAM", 2)],
        team_matches=[match()],
        scores=make_board_scores((100, 500)),
        score_events=[make_score_event(1, 1, 2, 100), make_score_event(2, 2, 1, 40)],
        score_uploads=[
            upload(
                1,
                "1,1,1,2,1,420,1\n1,1,1,2,2,170,1\n1,1,1,1,1,,1",
                uploaded_at=minutes_after_start(5),
            ),
            upload(2, "1,1,1,2,2,999,1", uploaded_at=minutes_after_start(0)),
        ],
    )
    assert values(
        ingest.consolidate_scores(spark, archive, out),
        "board",
        "room",
        "score",
        "source",
    ) == [
        (1, 1, 100, "stored"),
        (1, 2, 100, "feed"),
        (2, 1, 420, "paper"),
        (2, 2, 170, "paper"),
    ]
    consolidated_archive = Archive(
        archive, scores_from=f"{out}/{ingest.CONSOLIDATED_SCORES}"
    )
    assert values(
        rescoring.match_result(spark, consolidated_archive), "h_vp", "v_vp"
    ) == [(5, 1)]


def test_every_paper_line_gets_status_regardless_of_file_arrival_order(
    spark, tmp_path, out
):
    # The malformed lines are synthetic test data.
    sheet = "1,1,1,1,1,420,1\n1,1,1,1,2, A+ ,0\n1,1,1,2,1,,1\n1,1,1,2,2,a+,1\n1,1,1,3,1,40%,x\n1,1,1,4,1,7,\n1,1"
    tables = dict(
        scores=[
            *make_board_scores((100, 110), (50, 60)),
            *make_board_scores((100, None), (None, None)),
            score(1, 1, -90),
        ]
    )
    tables["score_events"] = [
        make_score_event(1, 1, 2, 120, received_at=minutes_after_start(99))
    ]
    newer_archive = write_archive(
        tmp_path / "newer", **tables, correction_uploads=[upload(1, sheet)]
    )
    older_archive = write_archive(
        tmp_path / "older", **tables, score_uploads=[upload(1, "1,1,1,1,1,-420,1")]
    )

    ingest.apply_paper_sheets(spark, newer_archive, out)
    with stopped_before_publishing():
        ingest.apply_paper_sheets(spark, older_archive, out)
    ingest.apply_paper_sheets(spark, older_archive, out)
    line_statuses = ingest.apply_paper_sheets(spark, older_archive, out)

    assert values(
        line_statuses, "line_no", "status", "score", "award", "previous_scores"
    ) == [
        (1, "applied", 420, None, [-90, 100, 100]),
        (1, "superseded", -420, None, None),
        (2, "applied", None, 60, [120]),
        (3, "blank", None, None, None),
        (4, "bad_value", None, None, None),
        (5, "bad_value", None, None, None),
        (6, "applied", 7, None, []),
        (7, "field_count", None, None, None),
    ]
    snapshot = Snapshot(spark, out)
    current_scores = snapshot.read(ingest.CURRENT_SCORES).where("board <> 2")
    assert values(current_scores, "board", "room", "score", "mecz") == [
        (1, 1, 420, 1),
        (1, 2, None, 0),
        (4, 1, 7, None),
    ]
    assert values(
        snapshot.read(ingest.APPLIED_AWARDS), "board", "room", "award", "line_no"
    ) == [(1, 2, 60, 2)]
    unapplied_lines = values(
        snapshot.read(ingest.UNAPPLIED_LINES),
        "source",
        "upload_id",
        "line_no",
        "reason",
    )
    assert unapplied_lines == values(
        line_statuses.where("status <> 'applied'"),
        "source",
        "upload_id",
        "line_no",
        "status",
    )


def test_unpaired_board_rows_are_quarantined_with_reason(spark, root, out):
    archive = write_archive(
        root,
        scores=[*make_board_scores((100, 50), (None, 50), (90, 80)), score(3, 2, 80)],
    )
    assert values(
        quality.unpaired_boards(spark, archive, out), "board", "repairable"
    ) == [(2, False), (3, True)]
    quarantine = Snapshot(spark, out).read(quality.SCORE_QUARANTINE)
    assert (
        values(quarantine, "board", "reason")
        == [(2, "one_score")] * 2 + [(3, "too_many")] * 3
    )
