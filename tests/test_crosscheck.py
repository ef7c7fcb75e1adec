"""Tests that jobs with exact results match their reference SQL."""

import pytest

from teamscore.jobs import JOBS
from tests.support.compare import assert_same_rows, get_expected_rows
from tests.support.faults import losing_shuffle_output

# These jobs use approximation, sampling, model training or custom logic, and are tested separately.
JOBS_WITHOUT_SQL = {
    "active_team_counts",
    "amendment_risk",
    "audit_sample",
    "balance_ratio_quantiles",
    "capture_export_edits",
    "export_penalties_stream",
    "feed_delay_quantiles",
    "lift_rulings",
    "live_win_probability",
    "match_forecast",
    "penalty_round_trip",
    "reinstate_paper_sheets",
    "salvage_text_export",
    "team_ratings",
    "unusual_corrections",
}

# These jobs use a separate code path for groups that are too large for one task.
GROUP_SPLITTING_JOBS = [
    "apply_paper_sheets",
    "break_ties",
    "bucket_scores",
    "compare_snapshots",
    "consolidate_scores",
    "decisive_boards",
    "exclude_scores",
    "field_comparison",
    "irregular_scores",
    "ledger_history",
    "match_timeline",
    "merge_score_events",
    "next_round_pairings",
    "orphan_matches",
    "overrule_edits",
    "penalty_impact",
    "pending_rescores",
    "reapply_ledger",
    "reconcile_score_feed",
    "rescore_archive",
    "rescore_imp",
    "rescore_incremental",
    "rescore_shared_archive",
    "rescore_tournaments",
    "score_artificial_results",
    "score_versions",
    "standings_by_round",
    "team_season_totals",
    "uncaptured_corrections",
    "unpaired_boards",
    "withdraw_paper_sheets",
]


@pytest.mark.parametrize(
    "name", ["rescore_archive", "team_pools", "live_standings_stream"]
)
def test_executor_loss_does_not_change_results(spark, sample_archive, name):
    with losing_shuffle_output(spark, times=20, every_seconds=0.3):
        result = JOBS[name](spark, sample_archive).toArrow()
    assert_same_rows(result, get_expected_rows(sample_archive, name))


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL - {"salvage_text_export"}))
def test_job_without_reference_sql_returns_no_rows_for_empty_archive(
    spark, empty_archive, name
):
    assert JOBS[name](spark, empty_archive).collect() == []
