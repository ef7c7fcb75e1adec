"""Tests for how many times jobs scan their large tables and which scratch files they retain."""

import re
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from teamscore.jobs import JOBS
from teamscore.plans import published, rescoring
from teamscore.sources.scratch import get_shared_folder
from teamscore.sources.snapshots import Snapshot
from tests.support.faults import session_settings
from tests.support.rows import (
    append_rows,
    change,
    match,
    make_board_scores,
    make_settings,
    write_archive,
)


@pytest.fixture
def plans(spark):
    """Capture the physical plan of every subsequent ``save``, ``parquet`` or ``isEmpty`` action."""
    captured_plans = []

    def with_plan_capture(action, get_df):
        def wrapper(target, *args, **kwargs):
            captured_plans.append(
                get_df(target)._jdf.queryExecution().executedPlan().toString()
            )
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with ExitStack() as stack, session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        stack.enter_context(
            patch.object(
                df_class, "isEmpty", with_plan_capture(df_class.isEmpty, lambda df: df)
            )
        )
        for name in ("save", "parquet"):
            action = with_plan_capture(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            stack.enter_context(patch.object(DataFrameWriter, name, action))
        yield captured_plans


def find_file_scans(plans, table):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}" in line
    ]


@pytest.mark.parametrize("job", ["rescore_archive", "rescore_imp"])
def test_rescore_scans_scores_three_times_and_aggregates_boards_once(
    spark, messy_archive, plans, job
):
    JOBS[job](spark, messy_archive)
    assert len(find_file_scans(plans, "scores.parquet")) == 3
    assert sum("sum(" in plan for plan in plans if "/complete_boards" in plan) == 1


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("job", ["rescore_archive", "rescore_imp"])
def test_skewed_tournament_adds_one_scan(spark, messy_archive, plans, job):
    JOBS[job](spark, messy_archive)
    assert len(find_file_scans(plans, "scores.parquet")) == 4


@pytest.mark.parametrize("many_tournaments", [False, True])
def test_scoring_mode_is_filtered_before_any_shuffle(
    spark, messy_archive, plans, request, many_tournaments
):
    if many_tournaments:
        request.getfixturevalue("tiny_tasks")
    rescoring.rescore_bam(spark, messy_archive)
    [pairing_plan] = [
        plan for plan in plans if "/scores.parquet" in plan and "open_score" in plan
    ]
    operators_above_scan = re.findall(
        "Exchange|BroadcastHashJoin", pairing_plan.partition("/scores.parquet")[0]
    )
    assert operators_above_scan[-1] == "BroadcastHashJoin"


def test_tournament_filter_is_pushed_down_to_every_large_table_scan(
    spark, messy_archive, out, plans
):
    rescoring.rescore_archive(spark, messy_archive, out)
    plans.clear()
    rescoring.rescore_tournaments(spark, messy_archive, out, [3])
    for table in (
        "scores",
        "score_events",
        "match_changes",
        "team_matches",
        "correction_uploads",
    ):
        assert find_file_scans(plans, f"{table}.parquet")
        for scan in find_file_scans(plans, f"{table}.parquet"):
            assert (
                "GreaterThanOrEqual(tournament_id,3)" in scan
                and "LessThanOrEqual(tournament_id,3)" in scan
            )


def test_one_new_penalty_rewrites_one_match_without_reading_boards(
    spark, root, out, plans
):
    tables = range(20)
    archive = write_archive(
        root,
        tournament_settings=[make_settings()],
        team_matches=[match(tabl=table) for table in tables],
        scores=[
            row for table in tables for row in make_board_scores((100, 0), tabl=table)
        ],
        match_changes=[change(table, 0, -1, tabl=table) for table in tables],
    )
    rescoring.rescore_archive(spark, archive, out)
    append_rows(root, match_changes=[change(99, 0, -1)])
    plans.clear()

    assert rescoring.reapply_ledger(spark, archive, out).count() == 20
    assert not find_file_scans(plans, "scores") and not find_file_scans(
        plans, published.COMPLETE_BOARDS
    )
    assert [
        spark.read.parquet(part).count()
        for part in Snapshot(spark, out).folders()["team_matches"]
    ] == [20, 1]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("results_as_of", "score_events"),
        ("results_as_of", "match_changes"),
        ("decisive_boards", "scores"),
    ],
)
def test_report_scans_source_table_once(spark, messy_archive, plans, job, table):
    JOBS[job](spark, messy_archive).write.save(format="noop", mode="append")
    assert len(find_file_scans(plans[-1:], f"{table}.parquet")) == 1


def test_team_ratings_cleans_up_intermediate_scratch_tables(spark, sample_archive):
    existing_paths = set(Path(get_shared_folder(spark)).iterdir())
    JOBS["team_ratings"](spark, sample_archive)
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - existing_paths) == 1
