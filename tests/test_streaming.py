"""Tests that streams match batch results regardless of micro-batch boundaries and recover from interruptions."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from teamscore.jobs import JOBS
from teamscore.plans import rescoring
from teamscore.sources.schemas import SCHEMAS
from teamscore.sources.snapshots import Snapshot
from teamscore.streaming.ledger import hold_penalties_stream, ledger_stream
from teamscore.streaming.monitoring import overdue_rooms_stream
from teamscore.streaming.results import live_results_stream, live_standings_stream
from teamscore.streaming.runner import TriggerConfig
from tests.support.compare import (
    STREAM_STATEMENTS,
    assert_same_rows,
    get_expected_rows,
    values,
)
from tests.support.faults import stopped_after_publishing, stopped_before_publishing
from tests.support.rows import (
    append_rows,
    minutes_after_start,
    change,
    make_score_event,
    match,
    make_opening_ledger_row,
    make_settings,
    write_archive,
)

LOG_TABLES = ("score_events", "match_changes")
STREAMS_WITHOUT_STATIC_TABLES = ("overdue_rooms_stream", "entry_activity_stream")


@pytest.mark.parametrize("name", STREAM_STATEMENTS)
def test_results_are_unaffected_by_batching_restarts_and_replays(
    spark, messy_archive, root, out, name
):
    tables = {
        table: pq.read_table(f"{messy_archive}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }

    def slice_logs(offset):
        return {log: tables[log][offset::3] for log in LOG_TABLES}

    def run_stream():
        return JOBS[name](spark, str(root), out, TriggerConfig(files_per_batch=1))

    write_archive(root, **{**tables, **slice_logs(0)})
    with stopped_before_publishing():
        run_stream()
    assert_same_rows(run_stream(), get_expected_rows(str(root), name))

    append_rows(root, **slice_logs(1))
    append_rows(root, **slice_logs(2))
    with stopped_after_publishing():
        run_stream()
    assert_same_rows(run_stream(), get_expected_rows(messy_archive, name))
    assert Snapshot(spark, out).version == 4, "three batches and one replay"


@pytest.mark.parametrize(
    "name",
    [name for name in STREAM_STATEMENTS if name not in STREAMS_WITHOUT_STATIC_TABLES],
)
def test_picks_up_match_and_settings_changes_after_last_event(
    spark, messy_archive, root, out, name
):
    tables = {
        table: pq.read_table(f"{messy_archive}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    matches = tables["team_matches"]
    # Later, the first row changes mode, the second segment length, and the third becomes invalid. The rest arrive late.
    initial_settings = [
        make_settings("BAM"),
        make_settings("IMP", 8, tournament_id=3),
        make_settings(tournament_id=11),
    ]

    def assert_matches_full_recompute():
        assert_same_rows(
            JOBS[name](spark, str(root), out), get_expected_rows(str(root), name)
        )

    write_archive(
        root,
        **{
            **tables,
            "tournament_settings": initial_settings,
            "team_matches": matches[::2],
        },
    )
    assert_matches_full_recompute()
    shutil.copy(
        f"{messy_archive}/tournament_settings.parquet/0001.parquet",
        root / "tournament_settings.parquet",
    )
    assert_matches_full_recompute()
    append_rows(root, team_matches=matches[1::2])
    assert_matches_full_recompute()

    last_version = Snapshot(spark, out).version
    assert_matches_full_recompute()
    assert Snapshot(spark, out).version == last_version


def test_penalty_is_held_until_settings_arrive(spark, root, out):
    archive = write_archive(root, match_changes=[change(1, None, -1)])
    columns = ["status", "bam_h_adj", "imp_h_adj", "h_adj"]
    assert values(hold_penalties_stream(spark, archive, out), *columns) == [
        ("held", -1, 0, None)
    ]

    append_rows(
        root,
        tournament_settings=[make_settings("BAM")],
        match_changes=[change(2, 0, -2)],
    )
    assert values(hold_penalties_stream(spark, archive, out), *columns) == [
        ("released", -3, -2, -3)
    ]


def test_penalty_updates_live_results_without_new_score_event(spark, root, out):
    events = [make_score_event(1, 1, 1, 420), make_score_event(2, 1, 2, 420)]
    archive = write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match()],
        score_events=events,
    )
    assert values(live_results_stream(spark, archive, out), "h_vp", "h_manual") == [
        (6, 0)
    ]

    append_rows(root, match_changes=[change(1, 0, -0.5)])
    assert values(live_results_stream(spark, archive, out), "h_vp", "h_manual") == [
        (5.5, -0.5)
    ]


def test_standings_retract_points_until_leaderboard_is_empty(spark, root, out):
    def process_events(*events):
        append_rows(root, score_events=events)
        return values(
            live_standings_stream(spark, str(root), out), "team_id", "total_vp", "place"
        )

    write_archive(
        root, tournament_settings=[make_settings("BAM", 1)], team_matches=[match()]
    )
    assert process_events(
        make_score_event(1, 1, 1, 420), make_score_event(2, 1, 2, 50)
    ) == [(1, 3, 1), (2, 0, 2)]
    assert process_events(make_score_event(4, 1, 1, -420)) == [(1, 0, 2), (2, 3, 1)]
    assert (
        process_events(make_score_event(5, 1, 2, None), make_score_event(3, 1, 2, 100))
        == []
    )


def test_alert_is_raised_by_event_time_then_updated_and_retracted_by_late_events(
    spark, root, out
):
    def process_event(seq, board, room, minute):
        append_rows(
            root,
            score_events=[
                make_score_event(
                    seq, board, room, 100, entered_at=minutes_after_start(minute)
                )
            ],
        )
        return values(
            overdue_rooms_stream(spark, str(root), out),
            "board",
            "overdue_room",
            "status",
        )

    write_archive(root)
    assert process_event(seq=1, board=1, room=1, minute=0) == []
    assert process_event(seq=2, board=2, room=1, minute=30) == []
    assert process_event(seq=3, board=2, room=2, minute=31) == [(1, 2, "missing")]
    assert process_event(seq=5, board=1, room=2, minute=40) == [(1, 2, "late")]
    assert process_event(seq=4, board=1, room=2, minute=30) == []


def test_late_arriving_file_with_old_mtime_is_processed(spark, root, out):
    archive = write_archive(
        root, tournament_settings=[make_settings()], match_changes=[change(2, 0, -1)]
    )
    ledger_stream(spark, archive, out)

    append_rows(root, match_changes=[change(1, 0, -2)])
    old_timestamp = time.time() - timedelta(days=400).total_seconds()
    os.utime(
        max((root / "match_changes.parquet").iterdir()), (old_timestamp, old_timestamp)
    )
    assert values(ledger_stream(spark, archive, out), "h_adj") == [(-3,)]


def test_streaming_and_batch_jobs_share_one_ledger(spark, root, out):
    archive = write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match()],
        opening_ledger=[make_opening_ledger_row(-0.5)],
        match_changes=[change(1, 0, -1)],
    )
    rescoring.accumulate_ledger(spark, archive, out)
    append_rows(root, match_changes=[change(2, 0, -2)])
    assert values(ledger_stream(spark, archive, out), "h_adj", "manual_changes") == [
        (-3.5, 2)
    ]
    assert values(rescoring.rescore_imp(spark, archive, out), "corrh") == [(-3.5,)]


def test_stream_starts_without_files_and_picks_up_changes_and_new_tournaments_while_running(
    spark, root, out
):
    archive = append_rows(
        root,
        tournament_settings=[make_settings()],
        opening_ledger=[make_opening_ledger_row(-0.5)],
    )
    (root / "match_changes.parquet").mkdir()
    assert values(ledger_stream(spark, archive, out), "h_adj") == [(-0.5,)]

    def wait_until(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            ledger_stream,
            spark,
            archive,
            out,
            TriggerConfig(every="200 milliseconds", idle_seconds=1),
        )
        try:
            wait_until(lambda: spark.streams.active)
            append_rows(root, tournament_settings=[make_settings(tournament_id=2)])
            append_rows(
                root,
                match_changes=[
                    change(1, 0, -1),
                    *(change(seq, 0, 3, tournament_id=seq) for seq in (2, 3)),
                ],
            )
            wait_until(
                lambda: Snapshot(spark, out).version == 2
                and spark.streams.active[0].lastProgress.numInputRows
            )
            append_rows(root, tournament_settings=[make_settings(tournament_id=3)])
            wait_until(lambda: Snapshot(spark, out).version == 3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(stream_future.result(), "h_adj") == [(-1.5,), (3,), (3,)]
