"""All jobs by name. Each takes a session and an archive, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from teamscore.plans import (
    analysis,
    appeals,
    assurance,
    audit,
    exports,
    history,
    ingest,
    predictions,
    quality,
    repairs,
    rescoring,
    shared_archive,
    standings,
    withdrawals,
)
from teamscore.streaming import ledger, monitoring, results

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        rescoring.rescore_bam,
        rescoring.rescore_imp,
        rescoring.accumulate_ledger,
        rescoring.rescore_archive,
        rescoring.rescore_tournaments,
        rescoring.match_result,
        rescoring.rescore_incremental,
        rescoring.reapply_ledger,
        rescoring.rescore_preview,
        shared_archive.rescore_shared_archive,
        shared_archive.inspect_snapshot,
        assurance.verify_snapshot,
        assurance.compare_snapshots,
        appeals.overrule_edits,
        appeals.lift_rulings,
        exports.capture_export_edits,
        exports.penalty_round_trip,
        ingest.archive_inventory,
        ingest.import_score_uploads,
        ingest.merge_score_events,
        ingest.consolidate_scores,
        ingest.apply_paper_sheets,
        withdrawals.withdraw_paper_sheets,
        withdrawals.reinstate_paper_sheets,
        ingest.salvage_text_export,
        ingest.bucket_scores,
        audit.complete_boards,
        audit.pair_rooms,
        audit.board_scores,
        audit.segment_balances,
        audit.segment_adjustments,
        audit.exclude_scores,
        audit.draw_vp_scale,
        audit.correction_deltas,
        quality.pending_rescores,
        quality.schedule_conflicts,
        quality.round_progress,
        quality.unpaired_boards,
        quality.irregular_scores,
        quality.orphan_matches,
        quality.reconcile_score_feed,
        quality.uncaptured_corrections,
        quality.voided_ledger_sides,
        quality.ignored_segments,
        quality.audit_sample,
        repairs.suggest_settings,
        repairs.draw_scale_faults,
        repairs.repaired_results,
        standings.match_sheets,
        standings.tournament_standings,
        standings.standings_by_round,
        standings.next_round_pairings,
        standings.break_ties,
        standings.penalty_impact,
        standings.team_season_totals,
        standings.score_artificial_results,
        history.score_versions,
        history.ledger_history,
        history.match_timeline,
        history.results_as_of,
        history.overturned_results,
        analysis.field_comparison,
        analysis.decisive_boards,
        analysis.mode_disagreements,
        analysis.rule_sensitivity,
        analysis.balance_tier_summary,
        analysis.team_pools,
        analysis.balance_ratio_quantiles,
        analysis.feed_delay_quantiles,
        analysis.active_team_counts,
        predictions.team_ratings,
        predictions.amendment_risk,
        predictions.live_win_probability,
        predictions.match_forecast,
        predictions.unusual_corrections,
        ledger.ledger_stream,
        ledger.hold_penalties_stream,
        ledger.export_penalties_stream,
        results.rescore_stream,
        results.live_results_stream,
        results.live_standings_stream,
        monitoring.overdue_rooms_stream,
        monitoring.entry_activity_stream,
    )
}
