"""Tests that scores bucketed by match are paired and aggregated without a shuffle."""

import re

import pytest

from teamscore.operators.boards import complete_boards, pair_rooms
from teamscore.operators.segments import aggregate_segment_tallies
from teamscore.plans.ingest import bucket_scores
from teamscore.sources.archive import Archive, load_table, save_table
from teamscore.sources.columns import TYPED_FORMATS, ArchiveError
from tests.support.compare import assert_same_rows, values
from tests.support.rows import append_rows, frame, make_board_scores, score


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


@pytest.mark.parametrize("format", TYPED_FORMATS)
def test_bucketed_scores_are_paired_and_aggregated_without_shuffle(
    spark, messy_archive, tmp_path, format
):
    archive = Archive(str(tmp_path / "club's archive"), format)
    unbucketed_df = load_table(spark, messy_archive, "scores")
    save_table(unbucketed_df, archive, "scores", buckets=3)
    bucketed_df = load_table(spark.newSession(), archive, "scores")
    for transform in (
        pair_rooms,
        lambda df: aggregate_segment_tallies(complete_boards(df)),
    ):
        assert (
            count_shuffles(transform(bucketed_df))
            == 0
            < count_shuffles(transform(unbucketed_df))
        )
        assert_same_rows(transform(bucketed_df), transform(unbucketed_df))
    assert len(bucketed_df.inputFiles()) == 3
    assert not spark.catalog.listTables(pattern="teamscore_*")


def test_balance_points_plan_shuffles_only_settings(spark, messy_archive, out):
    plan = (
        bucket_scores(spark, messy_archive, out, buckets=2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scores_side, settings_side = plan.split("BroadcastExchange")
    assert "Bucketed: true" in scores_side and "Exchange" not in scores_side
    assert not re.search(r"\bscore#", settings_side)


def test_appended_file_is_included_by_falling_back_to_unbucketed_read(spark, root):
    save_table(
        frame(spark, "scores", [score(1, 1, 420)]), str(root), "scores", buckets=4
    )
    append_rows(root, scores=[score(1, 2, 400)])
    assert values(pair_rooms(load_table(spark, str(root), "scores")), "difference") == [
        (20,)
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_skips_bucketing_when_match_is_too_large_for_one_task(spark, root):
    save_table(
        frame(spark, "scores", make_board_scores(*[(0, 0)] * 10)),
        str(root),
        "scores",
        buckets=4,
    )
    pairs_df = pair_rooms(load_table(spark, str(root), "scores"))
    assert count_shuffles(pairs_df) > 0 and pairs_df.count() == 10


def test_rejects_bucketing_for_text_formats(spark, root):
    with pytest.raises(ArchiveError, match="cannot have buckets"):
        save_table(
            frame(spark, "scores"), Archive(str(root), "csv"), "scores", buckets=4
        )
