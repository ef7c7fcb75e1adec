"""Tests for exports taken during live rescoring and the streams that consume the captured edits."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from teamscore.plans.exports import capture_export_edits
from teamscore.plans.rescoring import rescore_archive
from teamscore.plans.table_names import CAPTURED_CHANGES, LEDGER
from teamscore.sources import snapshots
from teamscore.sources.archive import Archive
from teamscore.sources.snapshots import Snapshot, SnapshotError
from teamscore.streaming.ledger import (
    export_penalties_stream,
    hold_penalties_stream,
    ledger_stream,
)
from teamscore.streaming.results import live_results_stream, rescore_stream
from teamscore.streaming.runner import TriggerConfig
from tests.support.compare import values
from tests.support.faults import stopped_after_publishing, stopped_before_publishing
from tests.support.rows import (
    append_rows,
    change,
    make_score_event,
    frame,
    match,
    make_opening_ledger_row,
    make_board_scores,
    make_settings,
    write_archive,
)


@pytest.fixture
def archive(root):
    """Write a match whose home correction is 2 from the feed alone, or 3 including the stored-only second board."""
    tables = dict(
        scores=make_board_scores((0, 500), (20, 0)),
        score_events=[make_score_event(1, 1, 1, 500), make_score_event(2, 1, 2, 450)],
    )
    return write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match(corrh=0.0, corrv=0.0)],
        **tables,
    )


@pytest.fixture
def capture(spark, out):
    """Return a function that captures a single-match export and returns the home team's ledger deltas."""

    def capture_export(home_correction, visitor_correction=0.0, **options):
        export = frame(
            spark,
            "team_matches",
            [match(corrh=home_correction, corrv=visitor_correction)],
        )
        return [
            row.imp_h_delta
            for row in capture_export_edits(spark, export, out, **options).collect()
        ]

    return capture_export


def test_live_writes_to_separate_directory_are_not_captured_and_preserve_penalties(
    spark, archive, root, out, capture
):
    def run_stream():
        return values(
            rescore_stream(spark, archive, live_dir, ledger_from=out), "corrh"
        )

    live_dir = f"{out}-live"
    capture(0.0)
    with pytest.raises(SnapshotError, match="no live rescore"):
        capture(2.0, -2.0, live_from=live_dir)
    with stopped_after_publishing():
        run_stream()
    assert capture(2.0, -2.0, live_from=live_dir) == []
    assert capture(1.5, -2.0, live_from=f"file:{live_dir}/") == [-0.5]

    # The replayed batch applies the penalty. This write and the next come from the stream, so neither is a manual edit.
    assert run_stream() == [(1.5,)]
    exported_version = Snapshot(spark, live_dir).version
    append_rows(root, score_events=[make_score_event(3, 1, 2, 0)])
    assert run_stream() == [(2.5,)]
    assert capture(0.5, -2.0, live_snapshot=exported_version) == [-1]
    assert capture(2.5, -3.0) == []


def test_live_and_batch_rescores_in_same_directory_share_scores_and_writes(
    spark, archive, root, out, capture
):
    assert values(rescore_stream(spark, archive, out), "corrh") == [(2,)]
    assert values(rescore_archive(spark, archive, out), "corrh") == [(3,)]
    assert capture(3.0, -3.0) == []

    append_rows(root, score_events=[make_score_event(3, 1, 2, 450)])
    assert values(rescore_stream(spark, archive, out), "corrh") == [(2,)]
    assert capture(2.0, -2.0) == []
    assert values(rescore_archive(spark, archive, out), "corrh", "corrv") == [(3, -3)]


@pytest.mark.parametrize(
    ("job", "elsewhere", "logged"),
    [
        (ledger_stream, False, -10),
        (hold_penalties_stream, True, -10),
        (export_penalties_stream, False, 0),
    ],
)
def test_stream_consumes_committed_appends_across_restarts(
    spark, archive, root, out, capture, job, elsewhere, logged
):
    def run_stream():
        source = (
            Archive(archive, changes_from=f"{out}/{CAPTURED_CHANGES}")
            if elsewhere
            else archive
        )
        return values(
            job(spark, source, f"{out}-ledger" if elsewhere else out), "h_adj"
        )

    append_rows(
        root,
        opening_ledger=[make_opening_ledger_row(-100.0)],
        match_changes=[change(1, 0, -10)],
    )
    capture(0.0)
    capture(-1.0)
    with stopped_before_publishing():
        capture(-7.0)
    with stopped_after_publishing():
        run_stream()
    assert run_stream() == [(-101 + logged,)]

    # Compact the new appends with the one the stream has already read.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(snapshots, "MERGE_EVERY", 2)
        capture(-1.25)
    assert run_stream() == [(-101.25 + logged,)]
    snapshot_before_rerun = Snapshot(spark, out)
    assert run_stream() == [(-101.25 + logged,)] and snapshot_before_rerun.is_latest()


def test_live_results_include_captured_penalty(spark, archive, out, capture):
    capture(2.0)
    capture(1.5)
    assert values(live_results_stream(spark, archive, out), "h_vp", "h_manual") == [
        (7.5, -0.5)
    ]


def test_running_stream_consumes_captured_edits_without_source_change_log(
    spark, root, out, capture
):
    def wait_for_ledger(expected):
        deadline = time.monotonic() + 120
        while not (
            (snapshot := Snapshot(spark, out)).has(LEDGER)
            and values(snapshot.read(LEDGER), "h_adj") == expected
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.5)

    archive = append_rows(root, tournament_settings=[make_settings()])
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            ledger_stream,
            spark,
            archive,
            out,
            TriggerConfig(every="200 milliseconds", idle_seconds=1),
        )
        try:
            wait_for_ledger([])
            capture(0.0)
            capture(-2.0)
            wait_for_ledger([(-2,)])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(stream_future.result(), "h_adj", "manual_changes") == [(-2, 1)]
