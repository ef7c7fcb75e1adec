"""Rescoring jobs that share a folder score the same slots, in any order, and their snapshots explain themselves."""

from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import pytest

from teamscore.plans import audit, ingest, rescoring, table_names
from teamscore.plans.shared_archive import summarize_match_sources, read_published_slots
from teamscore.sources.snapshots import Snapshot
from teamscore.streaming.results import rescore_stream
from tests.support.compare import values
from tests.support.faults import stopped_before_publishing
from tests.support.rows import (
    append_rows,
    minutes_after_start,
    change,
    make_score_event,
    match,
    make_opening_ledger_row,
    make_board_scores,
    make_settings,
    upload,
    write_archive,
)
from tests.support.shared import assert_snapshot_consistent, write_single_match_archive

JOBS = (
    rescoring.rescore_tournaments,
    rescoring.rescore_archive,
    rescoring.rescore_incremental,
)
LONG_AGO = minutes_after_start(-200_000)


@pytest.mark.parametrize("first", JOBS, ids=lambda job: job.__name__)
def test_every_order_of_the_jobs_gives_the_same_archive(spark, root, out, first):
    # Only the first tournament is pending. The second has a recent event at table 1 and an old one at table 2.
    keys = [dict(tournament_id=1), dict(tournament_id=2), dict(tournament_id=2, tabl=2)]
    archive = write_archive(
        root,
        tournament_settings=[make_settings(), make_settings("BAM", tournament_id=2)],
        team_matches=[match(**key) for key in keys],
        scores=[
            row for key in keys for row in make_board_scores((100, 100), (0, 0), **key)
        ],
        score_events=[
            *(make_score_event(seq, 1, seq, 500) for seq in (1, 2)),
            make_score_event(3, 1, 1, 500, **keys[1]),
            make_score_event(4, 1, 1, 500, **keys[2], received_at=LONG_AGO),
        ],
        correction_uploads=[
            upload(number, "1,1,1,1,1,-500,1", tournament_id=number)
            for number in (1, 2)
        ],
        opening_ledger=[make_opening_ledger_row(-0.5)],
        match_changes=[
            change(1, 0, -1),
            change(2, 0, -2, **keys[1]),
            change(3, 0, 9, **keys[1], suppressed=1),
        ],
    )

    def run(order):
        folder = f"{out}/{order[0].__name__}"
        for job in (first, *order):
            job(spark, archive, folder)
            assert_snapshot_consistent(Snapshot(spark, folder), archive)
        return values(summarize_match_sources(Snapshot(spark, folder)))

    with ThreadPoolExecutor() as pool:
        for result in pool.map(
            run, permutations(job for job in JOBS if job is not first)
        ):
            assert result == [
                (1, 1, 1, 1, 1, 2, 6, 6, -4.5, 3),
                (2, 1, 1, 0, 1, 3, None, None, 2, 0),
                (2, 1, 2, 0, 0, 4, None, None, 2, 2),
            ]


def test_no_job_undoes_a_paper_correction(spark, root, out):
    def corrh(job):
        [(value,)] = values(job(spark, archive, out), "corrh")
        return value

    archive = write_single_match_archive(
        root,
        score_events=[make_score_event(1, 1, 1, 500), make_score_event(2, 1, 2, 100)],
    )
    assert corrh(rescoring.rescore_incremental) == 3
    append_rows(root, correction_uploads=[upload(1, "1,1,1,1,1,-500,1")])
    assert (
        corrh(rescoring.rescore_tournaments)
        == corrh(rescoring.rescore_incremental)
        == -3
    )

    append_rows(
        root,
        score_events=[
            make_score_event(3, 1, 1, 980, received_at=minutes_after_start(60))
        ],
    )
    assert corrh(rescoring.rescore_imp) == corrh(rescore_stream) == -3
    assert values(rescoring.match_result(spark, archive, out), "h_vp") == [(3,)]
    audit.exclude_scores(spark, archive, out)
    audit.segment_adjustments(spark, archive, out)
    assert_snapshot_consistent(Snapshot(spark, out), archive)


@pytest.mark.parametrize("job", [rescoring.rescore_imp, rescoring.rescore_incremental])
def test_a_rescore_starts_from_the_paper_that_was_applied_in_its_folder(
    spark, root, out, job
):
    archive = write_single_match_archive(
        root,
        score_events=[make_score_event(1, 1, 1, 500)],
        correction_uploads=[upload(1, "1,1,1,1,1,-500,1")],
    )
    ingest.apply_paper_sheets(spark, archive, out)
    assert values(job(spark, archive, out), "corrh") == [(-3,)]
    assert_snapshot_consistent(Snapshot(spark, out), archive)


def test_an_older_version_that_comes_later_replaces_nothing(spark, tmp_path, out):
    award = upload(1, "1,1,1,1,1,A+,1")
    sheet = upload(
        9, "1,1,1,1,1,90,1\n1,1,1,2,1,20,1", uploaded_at=minutes_after_start(-1)
    )
    newer = write_single_match_archive(
        tmp_path / "newer",
        score_events=[make_score_event(7, 1, 2, 70)],
        score_uploads=[award],
    )
    older = write_single_match_archive(
        tmp_path / "older",
        score_events=[make_score_event(6, 1, 2, 60)],
        correction_uploads=[sheet],
    )
    rescoring.rescore_tournaments(spark, newer, out)
    with stopped_before_publishing():
        rescoring.rescore_tournaments(spark, older, out)
    rescoring.rescore_tournaments(spark, older, out)

    snapshot = Snapshot(spark, out)
    assert values(snapshot.read(table_names.SCORES), "board", "room", "score") == [
        (1, 1, None),
        (1, 2, 70),
        (2, 1, 20),
    ]
    assert values(
        read_published_slots(snapshot),
        "board",
        "room",
        "source",
        "seq",
        "upload_id",
        "line_no",
    ) == [
        (1, 1, "paper", None, 1, 1),
        (1, 2, "feed", 7, None, None),
        (2, 1, "paper", None, 9, 2),
    ]
