"""Streaming jobs that update corrections, results and standings as scores are entered, amended and withdrawn.

An event can arrive weeks late and affects its whole match, so the latest event per slot is stored
in a published table. Each batch looks up the affected matches, merges in its events by ``seq``
and rescores those matches. Replaying a batch is therefore idempotent.

A match is also rescored without a new event when its fixture arrives after its events, when its tournament's
rules are added, fixed or changed, when it receives a penalty or a penalty ruling, or when a batch job publishes
or withdraws a paper score in the same folder. Feed events never override paper scores, and the next batch
rescore includes the latest events.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from teamscore.keys import ENTRANT_KEY, MATCH_KEY, ROUND_KEY, TOURNAMENT_KEY
from teamscore.operators.amendments import (
    PAPER,
    upsert_scores,
    deduplicate_by_source_priority,
)
from teamscore.operators.feed import EVENT_COLUMNS, get_latest_scores
from teamscore.operators.matches import (
    STORED_VALUE_COLUMNS,
    match_result,
    rescore,
    join_match_rules,
)
from teamscore.operators.standings import compute_team_credits, sum_credits
from teamscore.plans.export_base import record_live_writes
from teamscore.plans.published import (
    PendingMatches,
    record_rules,
    find_changed_rules,
    compute_current_ledger,
    sync_paper_scores,
    sync_penalties,
    find_new_penalties,
    has_unsynced_paper,
    update_ledger,
)
from teamscore.plans.table_names import (
    AMENDED_SLOTS,
    CAPTURED_CHANGES,
    CREDITED_RESULTS,
    FEED_SCORES,
    FOLLOWED_PAPER,
    LEDGER,
    LIVE_MATCHES,
    LIVE_RESULTS,
)
from teamscore.skew.joins import semi_join
from teamscore.skew.ranking import with_ranks
from teamscore.sources.archive import Source, Tables, create_empty_table, stream_table
from teamscore.sources.pruning import KeyRanges
from teamscore.sources.snapshots import SnapshotTransaction, Snapshot
from teamscore.streaming.ledger import logged_edits, get_published_log_locations
from teamscore.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    make_static_table_loader,
)

STATIC_TABLES = ("team_matches", "tournament_settings", "opening_ledger")

LIVE_STANDINGS = "live_standings"


def rescore_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    ledger_from: str | None = None,
) -> DataFrame:
    """Update match victory points and corrections from the score feed.

    Penalties and paper scores come from ``ledger_from``, which defaults to ``out``. Paper scores take
    precedence over the feed, and a match is rescored when its penalties or paper scores change. Each batch
    records its writes so that export diffs do not mistake them for penalties.
    """

    def process_batch(affected: AffectedMatches, events: DataFrame) -> None:
        scores = affected.merge_scores(events)
        matches = scores.groupBy(MATCH_KEY).agg(F.max("seq").alias("last_seq"))
        rescored_df = rescore(
            affected.ruled(matches),
            affected.under_paper(scores),
            affected.ledger(ledger_from),
        )
        written_df = affected.publish(
            rescored_df.select(*MATCH_KEY, *STORED_VALUE_COLUMNS, "last_seq")
        )
        record_live_writes(affected.draft, written_df, affected.outdated)

    events = _stream_score_events(spark, source, pace)
    latest_snapshot = _run_match_stream(
        LIVE_MATCHES,
        LIVE_MATCHES,
        events,
        process_batch,
        source,
        out,
        pace,
        ledger_from=ledger_from,
    )
    return latest_snapshot.read(LIVE_MATCHES)


def live_results_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update final results and the ledger from both the score feed and the change logs.

    The streams run as one query with one checkpoint, so penalties apply without waiting for the
    next score and all sources resume from the same point.
    """
    combined_stream = _stream_score_events(spark, source, pace).unionByName(
        logged_edits(spark, source, pace), allowMissingColumns=True
    )
    is_score_event = isnotnull("room")

    def process_batch(affected: AffectedMatches, batch: DataFrame) -> None:
        draft = affected.draft
        scores_future = draft.alongside(
            affected.merge_scores, batch.where(is_score_event).select(EVENT_COLUMNS)
        )
        update_ledger(draft, affected.tables, batch.where(~is_score_event))
        matches_with_rules = affected.ruled(affected.matches)
        ledger = draft.read(LEDGER, affected.ranges)
        results = match_result(
            rescore(
                matches_with_rules, affected.under_paper(scores_future.result()), ledger
            )
        )
        affected.publish(
            results.select(
                *MATCH_KEY, "paired_boards", "h_vp", "v_vp", "h_manual", "v_manual"
            )
        )

    log_locations = get_published_log_locations(source, out)
    return _run_match_stream(
        LIVE_RESULTS,
        LIVE_RESULTS,
        combined_stream,
        process_batch,
        source,
        out,
        pace,
        log_locations,
    ).read(LIVE_RESULTS)


def live_standings_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each tournament's standings from the score feed.

    Only matches with a paired board count. Each affected match's previous result is subtracted from the team
    totals and its new result is added, which avoids rereading the other matches in a long league.
    """

    def process_batch(affected: AffectedMatches, events: DataFrame) -> None:
        draft = affected.draft
        scores_future = draft.alongside(affected.merge_scores, events)
        matches_with_rules = affected.ruled(affected.matches)
        ledger = affected.ledger()
        results = affected.publish(
            match_result(
                rescore(
                    matches_with_rules,
                    affected.under_paper(scores_future.result()),
                    ledger,
                )
            )
        )

        credits = compute_team_credits(results)
        tournaments = None
        if affected.outdated is not None:
            tournaments = (
                results.select(TOURNAMENT_KEY)
                .union(affected.outdated.select(TOURNAMENT_KEY))
                .distinct()
            )
            previous_standings = semi_join(
                draft.read(LIVE_STANDINGS, affected.ranges), tournaments, TOURNAMENT_KEY
            )
            credits = credits.unionByName(previous_standings.drop("place")).unionByName(
                compute_team_credits(affected.outdated, sign=-1)
            )
        standings = with_ranks(sum_credits(credits), TOURNAMENT_KEY, place="total_vp")
        columns = [*ENTRANT_KEY, "appearances", "total_vp", "place"]
        draft.upsert(
            LIVE_STANDINGS,
            standings.select(columns),
            TOURNAMENT_KEY,
            replacing=tournaments,
        )

    events = _stream_score_events(spark, source, pace)
    return _run_match_stream(
        LIVE_STANDINGS, CREDITED_RESULTS, events, process_batch, source, out, pace
    ).read(LIVE_STANDINGS)


class AffectedMatches:
    """The ``matches`` affected by a batch or due for rescoring, with access to their rows in related tables.

    ``name`` is the published table with one row per scored match; ``outdated`` holds these matches' existing rows.
    """

    def __init__(
        self, draft: SnapshotTransaction, tables: Tables, name: str, batch: DataFrame
    ) -> None:
        self.draft = draft
        self.tables = tables
        self._name = name
        self._waiting = PendingMatches(draft, name)
        changed_tournaments = record_rules(draft, name, tables.tournament_settings)
        key_sources = (
            batch,
            self._waiting.ready(tables),
            changed_tournaments.published(draft, name) if changed_tournaments else None,
        )
        keys = reduce(
            DataFrame.union,
            (df.select(MATCH_KEY) for df in key_sources if df is not None),
        )
        self.matches = keys.distinct()
        self.ranges = KeyRanges(keys, ROUND_KEY)
        self.outdated = self._stored(name) if draft.has(name) else None
        self._scorable = join_match_rules(
            *map(self.ranges.narrow, (tables.team_matches, tables.tournament_settings))
        )

    def merge_scores(self, events: DataFrame) -> DataFrame:
        """Upsert and return the latest score for each slot in the affected matches."""
        if self.draft.has(FEED_SCORES):
            events = events.unionByName(self._stored(FEED_SCORES))
        return self.draft.upsert(
            FEED_SCORES, get_latest_scores(events), MATCH_KEY
        ).result()

    def under_paper(self, scores: DataFrame) -> DataFrame:
        """Override ``scores`` with the paper scores published in or synced to the output folder."""
        existing_tables = filter(self.draft.has, (AMENDED_SLOTS, FOLLOWED_PAPER))
        paper_score_dfs = [
            self._stored(name).where(col("source") == PAPER) for name in existing_tables
        ]
        return (
            upsert_scores(scores, deduplicate_by_source_priority(*paper_score_dfs))
            if paper_score_dfs
            else scores
        )

    def ledger(self, ledger_from: str | None = None) -> DataFrame:
        """Return the ledger from ``ledger_from`` or this folder, with captured edits. Fall back to the opening ledger."""
        ledger_snapshot = _get_ledger_snapshot(self.draft, ledger_from)
        if not ledger_snapshot.has(LEDGER) and not ledger_snapshot.has(
            CAPTURED_CHANGES
        ):
            return self.ranges.narrow(self.tables.opening_ledger)
        return self.ranges.narrow(
            compute_current_ledger(
                ledger_snapshot,
                self.tables,
                create_empty_table(ledger_snapshot.spark, "match_changes"),
            )
        )

    def ruled(self, matches: DataFrame) -> DataFrame:
        """Join affected matches to their fixtures and rules. Expects one row per match."""
        return self._scorable.join(matches, MATCH_KEY)

    def publish(self, scored_df: DataFrame) -> DataFrame:
        """Upsert and return the scored matches. Unscorable matches are deleted from the table and marked as pending."""
        self._waiting.update(self.matches, scored=self._scorable)
        unscorable_df = (
            None
            if self.outdated is None
            else self.outdated.join(self._scorable, MATCH_KEY, "left_anti")
        )
        return self.draft.upsert(
            self._name, scored_df, MATCH_KEY, replacing=unscorable_df
        ).result()

    def _stored(self, name: str) -> DataFrame:
        return semi_join(self.draft.read(name, self.ranges), self.matches, MATCH_KEY)


def _run_match_stream(
    name: str,
    match_table: str,
    stream: DataFrame,
    update_matches: Callable[[AffectedMatches, DataFrame], None],
    source: Source,
    out: str | None,
    pace: TriggerConfig,
    log_locations: Sequence[str] | None = None,
    ledger_from: str | None = None,
) -> Snapshot:
    """Run a stream that maintains ``match_table``, with one row per scored match.

    If ``log_locations`` is given, the stream maintains its own ledger. Otherwise it syncs penalties from
    ``ledger_from``, which defaults to the output folder.
    """
    load_static_tables = make_static_table_loader(
        stream.sparkSession, source, pace, *STATIC_TABLES
    )

    def process_batch(draft: SnapshotTransaction, batch: DataFrame) -> None:
        ledger_snapshot = _get_ledger_snapshot(draft, ledger_from)
        if ledger_from:
            sync_paper_scores(draft, ledger_snapshot)
        if log_locations is None:
            sync_penalties(draft, match_table, ledger_snapshot)
        update_matches(
            AffectedMatches(draft, load_static_tables(), match_table, batch), batch
        )

    def needs_refresh(draft: SnapshotTransaction) -> bool:
        ledger_snapshot = _get_ledger_snapshot(draft, ledger_from)
        if ledger_from and has_unsynced_paper(draft, ledger_snapshot):
            return True
        if (
            log_locations is None
            and find_new_penalties(draft, match_table, ledger_snapshot) is not None
        ):
            return True
        tables = load_static_tables()
        changed_rules = find_changed_rules(
            draft, match_table, tables.tournament_settings
        )
        return (
            changed_rules is not None
            or PendingMatches(draft, match_table).ready(tables) is not None
        )

    return run_stream(
        name, stream, process_batch, out, pace, needs_refresh, log_locations or ()
    )


def _get_ledger_snapshot(
    draft: SnapshotTransaction, ledger_from: str | None
) -> Snapshot:
    return Snapshot(draft.spark, ledger_from) if ledger_from else draft


def _stream_score_events(
    spark: SparkSession, source: Source, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, source, "score_events", pace.files_per_batch).select(
        EVENT_COLUMNS
    )
