"""Rescoring jobs that compute stored match values and final results from room scores and the change log."""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import Future
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from teamscore.functions.clock import timestamp_literal
from teamscore.functions.points import add_points, coalesce_zero
from teamscore.functions.scoring import BAM, IMP
from teamscore.keys import MATCH_KEY, TOURNAMENT_KEY
from teamscore.operators import feed, matches
from teamscore.operators.amendments import get_feed_amendments, get_paper_amendments
from teamscore.operators.boards import complete_boards, select_complete_boards
from teamscore.operators.forced_draw import apply_draw_to_vp_scale, mark_uncounted
from teamscore.operators.ledger import build_full_ledger, filter_usable_ledger
from teamscore.operators.matches import STORED_VALUE_COLUMNS, join_match_rules
from teamscore.operators.quality import pending_rescores
from teamscore.operators.settings import (
    restrict_to_mode,
    find_rejected_tournaments,
    get_usable_settings,
)
from teamscore.plans import published
from teamscore.plans.ingest import SCORE_SOURCES
from teamscore.plans.published import (
    PendingMatches,
    amend_slots,
    open_ledger,
    publish_audit,
    publish_boards,
    publish_results,
    publish_scores,
    exclude_withdrawn_sheets,
    update_ledger,
    upsert_results,
    union_captured_changes,
)
from teamscore.plans.table_names import (
    ADJUSTMENTS,
    AMENDED_SLOTS,
    REJECTED_TOURNAMENTS,
    SCALES,
    SCORES,
    TEAM_MATCHES,
)
from teamscore.skew.groups import join_skewed_lookup
from teamscore.skew.joins import force_shuffle_join, semi_join
from teamscore.sources.archive import Source, Tables, load_table, load_tables
from teamscore.sources.scratch import (
    materialize,
    materialize_measuring,
    short_lived_scratch,
)
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import (
    SnapshotTransaction,
    Snapshot,
    publish,
    publishing,
)

SCORING_TABLES = ("scores", "team_matches", "tournament_settings", "opening_ledger")
RESULT_TABLES = (*SCORING_TABLES, "match_changes")

MATCH_RESULTS = "match_results"

# The feed start time for the first incremental run, and the key of the watermark that later runs resume from.
FEED_START = datetime(2025, 7, 1, tzinfo=UTC)
FEED_MARK = "feed_read_to_micros"

# The matches rescored by the last incremental run.
LAST_INCREMENT = "last_increment"


def rescore_archive(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Update the ledger, rescore every tournament in its scoring mode and publish one snapshot.

    The snapshot contains the rescored matches, scores and scales, the ledger, the audit tables and the
    rejected tournaments. Matches of a rejected tournament keep their stored values. Paper and feed
    amendments published by other jobs are preserved, and edits captured from exports are applied.
    """
    tables = load_tables(spark, source, *RESULT_TABLES, "tabvp")
    settings = tables.tournament_settings
    with short_lived_scratch(spark), publishing(spark, out) as draft:
        ledger_future = draft.alongside(
            update_ledger,
            draft,
            tables,
            union_captured_changes(draft, tables.match_changes),
        )
        sizes_future = _count_scores_and_report_rejected(draft, tables)
        amend_slots(draft)
        scores_future = draft.alongside(
            lambda: publish_scores(
                draft, tables.scores, settings, sizes=sizes_future.result()
            )
        )
        draft.alongside(
            lambda: draft.replace(
                SCALES, apply_draw_to_vp_scale(tables.tabvp, settings)
            )
        )
        scores = scores_future.result() if draft.has(AMENDED_SLOTS) else tables.scores
        segments = publish_audit(
            draft, publish_boards(draft, complete_boards(scores)), settings
        )
        matches_with_rules = join_match_rules(
            tables.team_matches, settings, keep_rejected=True
        )
        results = publish_results(
            draft,
            matches.rescore_segments(
                matches_with_rules, segments, ledger_future.result()
            ),
        )

    mode = col("rescored_as")
    status = when(isnull(mode), "rejected").otherwise("rescored")
    return results.select(
        *MATCH_KEY,
        status.alias("status"),
        mode.alias("scoring_mode"),
        *STORED_VALUE_COLUMNS,
    )


def rescore_tournaments(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    tournaments: DataFrame | Collection[int] | None = None,
) -> DataFrame:
    """Rescore only the selected tournaments from their latest paper, terminal and stored scores.

    ``tournaments`` holds the ``tournament_id`` values and defaults to tournaments that have received scores or
    correction sheets since their last rescore. Only their rows are read and replaced in each table, including
    the ledger. Returns every match with a status of ``rescored``, ``rejected`` or ``untouched``.
    """
    tables = load_tables(spark, source, *{*RESULT_TABLES, *SCORE_SOURCES, "tabvp"})
    requested = KeySelection.of(
        _build_tournament_ids_df(tables, tournaments), TOURNAMENT_KEY
    )
    settings = requested.rows_of(tables.tournament_settings)
    chosen = KeySelection.of(get_usable_settings(settings), TOURNAMENT_KEY)

    with short_lived_scratch(spark), publishing(spark, out) as draft:
        # Seed a new folder with the unselected tournaments so that its snapshots cover the whole archive.
        unrescored = tables.team_matches.withColumn(
            "rescored_as", lit(None).cast("string")
        )
        seed_tables = {
            TEAM_MATCHES: unrescored,
            SCORES: tables.scores,
            SCALES: tables.tabvp,
        }
        for name, df in seed_tables.items():
            if not draft.has(name):
                draft.replace(name, chosen.rest_of(df))

        changes = chosen.rows_of(union_captured_changes(draft, tables.match_changes))
        ledger_future = draft.alongside(update_ledger, draft, tables, changes)
        rejected = find_rejected_tournaments(
            settings, *map(requested.rows_of, (tables.team_matches, tables.scores))
        )
        published.store(draft, REJECTED_TOURNAMENTS, rejected, requested)
        draft.alongside(_publish_scales, draft, tables.tabvp, settings, chosen)

        stored, events, score_uploads, sheets = (
            chosen.rows_of(getattr(tables, name)) for name in SCORE_SOURCES
        )
        paper_amendments = get_paper_amendments(
            score_uploads, exclude_withdrawn_sheets(draft, sheets)
        )
        amend_slots(
            draft,
            chosen,
            get_feed_amendments(events),
            paper_amendments,
            about_offered=events.count(),
        )
        scores = publish_scores(draft, stored, settings, chosen)
        segments = publish_audit(
            draft,
            publish_boards(draft, complete_boards(scores), chosen),
            settings,
            chosen,
        )
        matches_with_rules = join_match_rules(
            chosen.narrow(tables.team_matches), settings
        )
        publish_results(
            draft,
            matches.rescore_segments(
                matches_with_rules, segments, chosen.narrow(ledger_future.result())
            ),
            chosen,
        )

    return _with_status(
        tables.team_matches, draft.read(TEAM_MATCHES), requested, settings
    )


def rescore_bam(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Rescore the board-a-match tournaments using the existing ledger. Other published results are unchanged."""
    return _rescore_mode(spark, source, out, BAM)


def rescore_imp(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Rescore the IMP-mode tournaments using the existing ledger. Other published results are unchanged.

    Also publishes their scores and scales, modified so that the tournament program scores a draw.
    """
    return _rescore_mode(spark, source, out, IMP)


def accumulate_ledger(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Merge the directors' manual edits into the stored ledger and return its rows for usable tournaments."""
    tables = load_tables(
        spark, source, "opening_ledger", "match_changes", "tournament_settings"
    )
    with short_lived_scratch(spark), publishing(spark, out) as draft:
        ledger = update_ledger(draft, tables, tables.match_changes)
    return filter_usable_ledger(ledger)


def rescore_incremental(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    since: datetime = FEED_START,
) -> DataFrame:
    """Rescore only the matches with new score events, and upsert their results, scores and audit rows.

    The first run reads the feed from ``since``. Later runs resume from the latest arrival time seen, inclusive,
    because rescoring a match twice is harmless but missing one is not. An event never overwrites a published
    paper score, and a match that cannot be scored yet stays pending. Returns the rescored matches, with a
    ``changed`` flag for results that differ from those of the stored scores alone. Reruns return the same
    matches until a later event arrives.
    """
    tables = load_tables(spark, source, *SCORING_TABLES, "score_events")
    with short_lived_scratch(spark), publishing(spark, out) as draft:
        pending = PendingMatches(draft, LAST_INCREMENT)
        previous_watermark = draft.marks.get(FEED_MARK)
        affected = _select_incremental_matches(
            draft, tables.score_events, since, pending.ready(tables)
        )
        events = affected.rows_of(tables.score_events.select(feed.EVENT_COLUMNS))
        amendments_future = draft.alongside(
            amend_slots,
            draft,
            affected,
            get_feed_amendments(events),
            about_offered=events.count(),
        )
        ledger = open_ledger(draft, tables, affected)
        settings = affected.narrow(tables.tournament_settings)
        matches_with_rules = join_match_rules(
            affected.rows_of(tables.team_matches), settings
        )
        pending.update(affected.keys, scored=matches_with_rules)

        scores = affected.rows_of(tables.scores)
        amendment_events = amendments_future.result().withColumn("seq", lit(0))
        draft.alongside(publish_scores, draft, scores, settings, affected)
        board_versions = materialize(
            feed.aggregate_stored_and_merged_boards(scores, amendment_events)
        )
        boards = select_complete_boards(board_versions, feed.MERGED)
        draft.alongside(publish_boards, draft, boards, affected)
        draft.alongside(publish_audit, draft, boards, settings, affected)

        rescored = materialize(
            matches.rescore_with_feed(
                matches_with_rules, board_versions, affected.narrow(ledger)
            )
        )
        is_rerun = (
            previous_watermark is not None
            and previous_watermark == draft.marks[FEED_MARK]
        )
        increment = rescored.select(*MATCH_KEY, *STORED_VALUE_COLUMNS, "changed")
        published.store(
            draft, LAST_INCREMENT, increment, affected if is_rerun else None
        )
        upsert_results(draft, rescored)
    return draft.read(LAST_INCREMENT)


def reapply_ledger(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Apply manual edits to the published corrections, reusing the stored adjustments.

    Boards are read only for edited matches that no rescore has published yet, and a match is written
    only if its corrections change. Returns the edited matches with their corrections under both the
    opening ledger and the current one.
    """
    tables = load_tables(spark, source, *RESULT_TABLES)
    with publishing(spark, out) as draft:
        ledger = update_ledger(
            draft, tables, union_captured_changes(draft, tables.match_changes)
        )
        rescored = publish_corrections(
            draft, tables, ledger.where(col("manual_changes") > 0)
        )

    previous_cols = [
        add_points(f"{side}_total", coalesce_zero(f"{side}_adj")).alias(
            f"previous_corr{side}"
        )
        for side in "hv"
    ]
    opening_ledger = force_shuffle_join(
        tables.opening_ledger.select(*MATCH_KEY, "h_adj", "v_adj")
    )
    return rescored.join(opening_ledger, MATCH_KEY, "left").select(
        *MATCH_KEY, "h_total", "v_total", *previous_cols, "corrh", "corrv"
    )


def publish_corrections(
    draft: SnapshotTransaction, tables: Tables, ledger: DataFrame
) -> DataFrame:
    """Apply ledger rows to the published corrections, and return their matches with the computed and manual amounts."""
    settings = tables.tournament_settings
    edited = semi_join(tables.team_matches, force_shuffle_join(ledger), MATCH_KEY)
    _rescore_unscored(draft, tables, join_match_rules(edited, settings), ledger)
    current = join_match_rules(
        draft.read(TEAM_MATCHES).join(
            force_shuffle_join(edited), MATCH_KEY, "left_semi"
        ),
        settings,
    )
    rescored = materialize(
        matches.apply_corrections(current, draft.read(ADJUSTMENTS), ledger)
    )
    is_unchanged = struct("corrh", "corrv").eqNullSafe(
        struct("stored.corrh", "stored.corrv")
    )
    upsert_results(draft, rescored.where(~is_unchanged))
    return rescored


def match_result(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Publish the final victory points of every match in a usable tournament."""
    results = compute_final_results(load_tables(spark, source, *RESULT_TABLES), out)
    return publish(
        results.select(*MATCH_KEY, "scoring_mode", "paired_boards", "h_vp", "v_vp"),
        out,
        MATCH_RESULTS,
    )


def rescore_preview(
    spark: SparkSession, source: Source, ledger_from: str | None = None
) -> DataFrame:
    """Dry-run a rescore and return every stored match value that it would change."""
    return matches.find_overwritten_values(
        _rescore_matches(load_tables(spark, source, *RESULT_TABLES), ledger_from)
    )


def compute_final_results(tables: Tables, ledger_from: str | None = None) -> DataFrame:
    """Compute the final result of every match in a usable tournament, with its teams and manual amounts."""
    return matches.match_result(_rescore_matches(tables, ledger_from))


def get_effective_ledger(tables: Tables, ledger_from: str | None = None) -> DataFrame:
    """Return the output folder's ledger, falling back to the opening ledger, with all outstanding edits applied."""
    if ledger_from is None:
        return build_full_ledger(
            tables.opening_ledger, tables.match_changes, tables.tournament_settings
        )
    snapshot = Snapshot(tables.match_changes.sparkSession, ledger_from)
    return published.compute_current_ledger(snapshot, tables, tables.match_changes)


def get_effective_scores(stored: DataFrame, out: str | None) -> DataFrame:
    """Return the stored scores, applying the amendments published to ``out`` if it is given."""
    return (
        stored
        if out is None
        else published.get_current_scores(Snapshot(stored.sparkSession, out), stored)
    )


def _rescore_matches(tables: Tables, ledger_from: str | None) -> DataFrame:
    matches_with_rules = join_match_rules(
        tables.team_matches, tables.tournament_settings
    )
    return matches.rescore(
        matches_with_rules,
        get_effective_scores(tables.scores, ledger_from),
        get_effective_ledger(tables, ledger_from),
    )


def _count_scores_and_report_rejected(
    draft: SnapshotTransaction, tables: Tables
) -> Future[DataFrame]:
    """Report the rejected tournaments, and count scores per tournament so that joins can handle skew."""

    def count_and_report() -> DataFrame:
        sizes = materialize(tables.scores.groupBy(TOURNAMENT_KEY).count())
        rejected = find_rejected_tournaments(
            tables.tournament_settings, tables.team_matches, sizes
        )
        draft.replace(REJECTED_TOURNAMENTS, rejected)
        return sizes

    return draft.alongside(count_and_report)


def _rescore_mode(
    spark: SparkSession, source: Source, out: str | None, mode: str
) -> DataFrame:
    tables = load_tables(spark, source, *SCORING_TABLES)
    settings = restrict_to_mode(tables.tournament_settings, mode)
    with short_lived_scratch(spark), publishing(spark, out) as draft:
        sizes_future = _count_scores_and_report_rejected(draft, tables)
        chosen = KeySelection.of(
            get_usable_settings(settings), TOURNAMENT_KEY, scattered=True
        )
        ledger_future = draft.alongside(open_ledger, draft, tables, chosen)
        amend_slots(draft, chosen)

        def publish_mode_scores() -> DataFrame:
            scores = published.get_current_scores(
                draft, chosen.rows_of(tables.scores, sizes_future.result()), chosen
            )
            return published.store(
                draft, SCORES, mark_uncounted(scores) if mode == IMP else scores, chosen
            ).result()

        scores_future = draft.alongside(publish_mode_scores)
        # BAM mode does not modify the scales, but a previously published scale must stop forcing a draw.
        if mode == IMP or draft.has(SCALES):
            draft.alongside(
                lambda: _publish_scales(
                    draft, load_table(spark, source, "tabvp"), settings, chosen
                )
            )
        has_amendments = draft.has(AMENDED_SLOTS)
        boards = (
            complete_boards(scores_future.result())
            if has_amendments
            else chosen.reduce(tables.scores, complete_boards)
        )
        segments = publish_audit(
            draft, publish_boards(draft, boards, chosen), settings, chosen
        )
        matches_with_rules = join_match_rules(tables.team_matches, settings)
        results = publish_results(
            draft,
            matches.rescore_segments(
                matches_with_rules, segments, ledger_future.result()
            ),
            chosen,
        )
    return results.select(*MATCH_KEY, *STORED_VALUE_COLUMNS)


def _publish_scales(
    draft: SnapshotTransaction,
    scales: DataFrame,
    settings: DataFrame,
    chosen: KeySelection,
) -> None:
    published.store(
        draft, SCALES, apply_draw_to_vp_scale(chosen.rows_of(scales), settings), chosen
    )


def _build_tournament_ids_df(
    tables: Tables, tournaments: DataFrame | Collection[int] | None
) -> DataFrame:
    if tournaments is None:
        columns = ["upload_id", *TOURNAMENT_KEY, "uploaded_at"]
        uploads = tables.score_uploads.select(columns).union(
            tables.correction_uploads.select(columns)
        )
        return pending_rescores(tables.match_changes, tables.score_events, uploads)
    if isinstance(tournaments, DataFrame):
        return tournaments.select(col("tournament_id").cast("long"))
    return tables.scores.sparkSession.createDataFrame(
        list(zip(tournaments)), "tournament_id long"
    )


def _with_status(
    stored: DataFrame, current: DataFrame, requested: KeySelection, settings: DataFrame
) -> DataFrame:
    """Return every stored match with its rescore status and published values, falling back to its stored values."""
    mode = col("scoring_mode")
    statuses = requested.keys.join(
        get_usable_settings(settings), TOURNAMENT_KEY, "left"
    ).select(
        *TOURNAMENT_KEY,
        when(isnull(mode), "rejected").otherwise("rescored").alias("status"),
        mode,
    )
    match_values = stored.select(
        *MATCH_KEY, struct(*STORED_VALUE_COLUMNS).alias("stored")
    ).join(
        current.select(*MATCH_KEY, struct(*STORED_VALUE_COLUMNS).alias("current")),
        MATCH_KEY,
        "left",
    )
    return (
        join_skewed_lookup(
            match_values, statuses, TOURNAMENT_KEY, "left", requested.count
        )
        .withColumns(
            {
                "status": coalesce("status", lit("untouched")),
                "current": coalesce("current", "stored"),
            }
        )
        .select(*MATCH_KEY, "status", mode, "current.*")
    )


def _select_incremental_matches(
    draft: SnapshotTransaction,
    events: DataFrame,
    since: datetime,
    pending: DataFrame | None,
) -> KeySelection:
    """Select pending matches and those with events at or after the watermark, then advance it to the latest event."""
    watermark = draft.marks.get(FEED_MARK)
    start = (
        timestamp_literal(since)
        if watermark is None
        else timestamp_micros(lit(watermark))
    )
    arrivals = events.where(col("received_at") >= start).select(
        *MATCH_KEY, "received_at"
    )
    if pending is not None:
        arrivals = arrivals.unionByName(pending, allowMissingColumns=True)
    affected, metrics = materialize_measuring(
        arrivals.groupBy(MATCH_KEY).agg(F.max("received_at").alias("last")),
        matches=count("*"),
        read_to=unix_micros(F.max("last")),
    )
    if metrics["read_to"] is not None:
        draft.marks[FEED_MARK] = metrics["read_to"]
    return KeySelection(affected.select(MATCH_KEY), metrics["matches"])


def _rescore_unscored(
    draft: SnapshotTransaction,
    tables: Tables,
    matches_with_rules: DataFrame,
    ledger: DataFrame,
) -> None:
    """Score and publish any of the given matches that have not been rescored in their current scoring mode."""
    is_first_run = not draft.has(TEAM_MATCHES)
    candidates = matches_with_rules.select(
        *MATCH_KEY, col("scoring_mode").alias("rescored_as")
    )
    if not is_first_run:
        candidates = candidates.join(
            force_shuffle_join(draft.read(TEAM_MATCHES)),
            candidates.columns,
            "left_anti",
        )
    unscored = KeySelection.of(candidates, MATCH_KEY)
    if is_first_run or unscored.count:
        amend_slots(draft, unscored)
        scores = publish_scores(
            draft, unscored.rows_of(tables.scores), tables.tournament_settings, unscored
        )
        boards = publish_boards(draft, complete_boards(scores), unscored)
        segments = publish_audit(draft, boards, tables.tournament_settings, unscored)
        matches_to_score = matches_with_rules.join(
            force_shuffle_join(unscored.keys), MATCH_KEY, "left_semi"
        )
        upsert_results(
            draft, matches.rescore_segments(matches_to_score, segments, ledger)
        )
