"""Maintain the tables that rescoring jobs share in an output folder.

Functions that take ``only``, a selection of matches or tournaments, overwrite the selected rows and preserve
all others, regardless of which job published them. Without ``only``, they overwrite the whole table.

All jobs use the same inputs: the stored scores with every published amendment applied, and a ledger
containing the edits from all change logs. Each job publishes the scores of whatever it rescores.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from teamscore.keys import MATCH_KEY, ROUND_KEY, SLOT_KEY, TOURNAMENT_KEY
from teamscore.operators.amendments import (
    FEED,
    PAPER,
    upsert_scores,
    to_amendments,
    deduplicate_by_source_priority,
)
from teamscore.operators.boards import board_scores, filter_paired_boards
from teamscore.operators.forced_draw import exclude_scores
from teamscore.operators.ledger import (
    CHANGE_KEY,
    MODE_AMOUNT_COLUMNS,
    accumulate_ledger,
    edits_to_mode_amounts,
    manual_changes,
    select_manual_edits,
    opening_to_mode_amounts,
    resolve_ledger_mode,
    with_log_name,
)
from teamscore.operators.matches import join_match_rules, build_updated_matches
from teamscore.operators.paper import LINE_ORDER
from teamscore.operators.rulings import apply_rulings
from teamscore.operators.segments import (
    score_tallies,
    segment_adjustments,
    segment_balances,
    aggregate_segment_tallies,
)
from teamscore.operators.settings import get_usable_settings
from teamscore.plans.export_base import record_batch_writes
from teamscore.plans.table_names import (
    ADJUSTMENTS,
    AMENDED_SLOTS,
    BALANCES,
    BOARD_SCORES,
    CAPTURED_CHANGES,
    COMPLETE_BOARDS,
    FEED_SCORES,
    FOLLOWED_PAPER,
    LEDGER,
    LEDGER_ENTRIES,
    LIVE_TABLES,
    OFFERED_SLOTS,
    REJECTED_TOURNAMENTS,
    RULING_HISTORY,
    RULINGS,
    SCALES,
    SCORES,
    TEAM_MATCHES,
    WITHDRAWN_SHEETS,
)
from teamscore.skew import groups
from teamscore.sources.archive import Tables
from teamscore.sources.pruning import KeyRanges
from teamscore.sources.scratch import materialize
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import SnapshotTransaction, Snapshot

_KEYED_BY_TOURNAMENT = (SCALES, REJECTED_TOURNAMENTS)


def store(
    draft: SnapshotTransaction,
    name: str,
    rows: DataFrame,
    only: KeySelection | None = None,
) -> Future[DataFrame]:
    """Overwrite a shared table with ``rows``, either in full or for the keys selected by ``only``."""
    if only is None or not draft.has(name):
        return draft.replace(name, rows)
    key_columns = TOURNAMENT_KEY if name in _KEYED_BY_TOURNAMENT else MATCH_KEY
    if only.keys.columns == key_columns:
        return draft.upsert(name, rows, key_columns, replacing=only.keys)
    stale_keys = only.published(draft, name).select(key_columns).distinct()
    return draft.upsert(
        name, rows, key_columns, replacing=stale_keys, staying=only.rest_of
    )


def find_changed_rules(
    snapshot: Snapshot, name: str, settings: DataFrame
) -> KeySelection | None:
    """Return the tournaments whose rules changed since :func:`record_rules` last ran for a table, or None."""
    if not snapshot.has(f"{name}_rules"):
        return None
    combined_rules = snapshot.read(f"{name}_rules").unionByName(
        get_usable_settings(settings)
    )
    changed_tournaments = KeySelection.of(
        combined_rules.groupBy(combined_rules.columns).count().where(col("count") == 1),
        TOURNAMENT_KEY,
    )
    return changed_tournaments if changed_tournaments.count else None


def record_rules(
    draft: SnapshotTransaction, name: str, settings: DataFrame
) -> KeySelection | None:
    """Record a table's current rules and return the tournaments that the caller must recompute."""
    changed_tournaments = find_changed_rules(draft, name, settings)
    if changed_tournaments or not draft.has(f"{name}_rules"):
        draft.replace(f"{name}_rules", get_usable_settings(settings))
    return changed_tournaments


class PendingMatches:
    """A table's queue of matches to score: events arrived before the fixture or settings, or paper scores changed."""

    def __init__(self, draft: SnapshotTransaction, name: str) -> None:
        self._draft, self._name = draft, f"{name}_waiting"
        has_pending = draft.has(self._name) and draft.layout(self._name).bulk_rows > 0
        self._matches = draft.read(self._name) if has_pending else None

    def ready(self, tables: Tables) -> DataFrame | None:
        """Return the keys of pending matches that can now be scored, or None."""
        if self._matches is None:
            return None
        prune = KeyRanges(self._matches, ROUND_KEY).narrow
        available_matches = prune(tables.team_matches).join(
            self._matches, MATCH_KEY, "left_semi"
        )
        ready_matches = KeySelection.of(
            join_match_rules(available_matches, prune(tables.tournament_settings)),
            MATCH_KEY,
        )
        return ready_matches.keys if ready_matches.count else None

    def update(self, affected_keys: DataFrame, scored: DataFrame | None = None) -> None:
        """Add the affected matches to the queue and remove the scored ones."""
        pending_keys = (
            affected_keys
            if self._matches is None
            else affected_keys.unionByName(self._matches).distinct()
        )
        self._draft.replace(
            self._name,
            (
                pending_keys
                if scored is None
                else pending_keys.join(scored.select(MATCH_KEY), MATCH_KEY, "left_anti")
            ),
        )


def union_captured_changes(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Union the manual edits in ``changes`` with the edits captured from exports into this folder."""
    edits = select_manual_edits(changes)
    return (
        edits.union(select_manual_edits(snapshot.read(CAPTURED_CHANGES)))
        if snapshot.has(CAPTURED_CHANGES)
        else edits
    )


def find_pending_edits(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Return the deduplicated manual changes not yet applied to the stored ledger."""
    edits = select_manual_edits(changes).dropDuplicates(CHANGE_KEY)
    if not snapshot.has(LEDGER_ENTRIES):
        return edits
    applied_entries = snapshot.read(
        LEDGER_ENTRIES, KeyRanges(manual_changes(changes), ROUND_KEY)
    )
    return edits.join(with_log_name(applied_entries), CHANGE_KEY, "left_anti")


def open_ledger(
    draft: SnapshotTransaction, tables: Tables, rescoring: KeySelection
) -> DataFrame:
    """Return the stored ledger under the current settings, initializing it from the opening rows if missing.

    Captured edits for the matches in ``rescoring`` are applied first, so the rescore does not overwrite them.
    """
    settings = tables.tournament_settings
    if draft.has(CAPTURED_CHANGES):
        return update_ledger(
            draft, tables, rescoring.published(draft, CAPTURED_CHANGES)
        )
    if draft.has(LEDGER):
        return resolve_ledger_mode(draft.read(LEDGER), settings)
    record_rules(draft, LEDGER, settings)
    draft.replace(
        LEDGER,
        resolve_ledger_mode(opening_to_mode_amounts(tables.opening_ledger), settings),
    )
    return tables.opening_ledger


def compute_current_ledger(
    snapshot: Snapshot, tables: Tables, changes: DataFrame
) -> DataFrame:
    """Compute the result of :func:`update_ledger` for ``changes`` plus the captured changes, without writing it."""
    base_ledger = (
        snapshot.read(LEDGER)
        if snapshot.has(LEDGER)
        else opening_to_mode_amounts(tables.opening_ledger)
    )
    entries = _apply_stored_rulings(
        snapshot,
        _build_pending_entries(snapshot, union_captured_changes(snapshot, changes)),
    )
    return resolve_ledger_mode(
        accumulate_ledger(base_ledger, entries, MODE_AMOUNT_COLUMNS),
        tables.tournament_settings,
    )


def update_ledger(
    draft: SnapshotTransaction, tables: Tables, changes: DataFrame
) -> DataFrame:
    """Apply pending manual changes to the stored ledger and return the full ledger.

    Entries are committed together with the ledger, so each change is applied exactly once, regardless of arrival
    time, source log or reruns. Amounts are stored for both scoring modes regardless of the settings,
    and a tournament's rows are recomputed whenever its rules change.
    """
    settings = tables.tournament_settings
    entries_future = draft.append(
        LEDGER_ENTRIES,
        _build_pending_entries(draft, changes).sortWithinPartitions(MATCH_KEY),
    )
    changed_tournaments = record_rules(draft, LEDGER, settings)
    entries = _apply_stored_rulings(draft, entries_future.result())

    def apply_entries(ledger: DataFrame) -> DataFrame:
        return resolve_ledger_mode(
            accumulate_ledger(ledger, entries, MODE_AMOUNT_COLUMNS), settings
        )

    if draft.has(LEDGER):
        affected_rows = draft.read(LEDGER, KeyRanges(entries, ROUND_KEY)).join(
            entries.select(MATCH_KEY).distinct(), MATCH_KEY
        )
        if changed_tournaments:
            affected_rows = changed_tournaments.rest_of(affected_rows).unionByName(
                changed_tournaments.published(draft, LEDGER)
            )
        draft.upsert(LEDGER, apply_entries(affected_rows), MATCH_KEY)
    else:
        draft.replace(
            LEDGER, apply_entries(opening_to_mode_amounts(tables.opening_ledger))
        )
    return draft.read(LEDGER)


def rebuild_ledger(
    draft: SnapshotTransaction, tables: Tables, only: KeySelection
) -> DataFrame:
    """Rebuild the selected matches' ledger rows from the opening rows, entries and rulings, and return them."""
    opening_amounts = opening_to_mode_amounts(only.rows_of(tables.opening_ledger))
    amounts = accumulate_ledger(
        opening_amounts,
        _apply_stored_rulings(draft, only.published(draft, LEDGER_ENTRIES)),
        MODE_AMOUNT_COLUMNS,
    )
    _queue_for_rescore(draft, only.keys)
    return store(
        draft, LEDGER, resolve_ledger_mode(amounts, tables.tournament_settings), only
    ).result()


def find_new_penalties(
    snapshot: Snapshot, name: str, upstream: Snapshot
) -> DataFrame | None:
    """Return the matches with an upstream edit or ruling since the last :func:`sync_penalties`, or None.

    These tables are append-only, so only the new parts need to be read, regardless of the ledger's size.
    """
    synced_folder, synced_version = snapshot.marks.get(f"{name}_penalties", (None, 0))
    start_version = (
        synced_version + 1
        if synced_folder == upstream.out and synced_version <= upstream.version
        else 1
    )
    appended_dfs = (
        upstream.appended_since(table, start_version)
        for table in (LEDGER_ENTRIES, CAPTURED_CHANGES, RULING_HISTORY)
    )
    match_key_dfs = [df.select(MATCH_KEY) for df in appended_dfs if df is not None]
    return reduce(DataFrame.union, match_key_dfs) if match_key_dfs else None


def sync_penalties(draft: SnapshotTransaction, name: str, upstream: Snapshot) -> None:
    """Queue a live table's matches found by :func:`find_new_penalties` for rescoring, and record the synced version."""
    if (matches := find_new_penalties(draft, name, upstream)) is not None:
        _queue_for_rescore(draft, matches, [name])
    draft.marks[f"{name}_penalties"] = (upstream.out, upstream.version)


def read_withdrawn_sheets(snapshot: Snapshot) -> KeySelection | None:
    """Return the correction sheets withdrawn in this folder, or None."""
    count = (
        snapshot.layout(WITHDRAWN_SHEETS).bulk_rows
        if snapshot.has(WITHDRAWN_SHEETS)
        else 0
    )
    return (
        KeySelection(snapshot.read(WITHDRAWN_SHEETS), count, scattered=True)
        if count
        else None
    )


def exclude_withdrawn_sheets(snapshot: Snapshot, sheets: DataFrame) -> DataFrame:
    """Filter out rows whose ``upload_id`` belongs to a withdrawn correction sheet."""
    withdrawn = read_withdrawn_sheets(snapshot)
    return withdrawn.rest_of(sheets) if withdrawn else sheets


def retract_slots(draft: SnapshotTransaction, only: KeySelection) -> None:
    """Remove the published amendments that come from withdrawn sheets."""
    withdrawn = read_withdrawn_sheets(draft)
    if withdrawn and draft.has(AMENDED_SLOTS):
        amendments = only.published(draft, AMENDED_SLOTS)
        is_sheet = col("is_sheet").eqNullSafe(True)
        store(
            draft,
            AMENDED_SLOTS,
            amendments.where(~is_sheet).unionByName(
                withdrawn.rest_of(amendments.where(is_sheet))
            ),
            only,
        )
        _queue_for_rescore(draft, withdrawn.rows_of(amendments.where(is_sheet)))


def amend_slots(
    draft: SnapshotTransaction,
    only: KeySelection | None = None,
    *offered: DataFrame,
    about_offered: int = 0,
) -> DataFrame | None:
    """Merge ``offered`` amendments and those staged by other jobs into the published ones by source priority.

    Returns all amendments for the selection, or None if there are no inputs to merge. Matches with a new paper
    score are queued for the folder's live jobs. ``about_offered`` estimates the offered row count, to size the tasks.
    """
    staged_dfs = (
        [_read_selection(draft, OFFERED_SLOTS, only)]
        if draft.has(OFFERED_SLOTS)
        else []
    )
    if draft.has(FEED_SCORES):
        staged_dfs.append(
            to_amendments(_read_selection(draft, FEED_SCORES, only), FEED)
        )
    if not offered and not staged_dfs:
        return None
    published_dfs = (
        [_read_selection(draft, AMENDED_SLOTS, only)]
        if draft.has(AMENDED_SLOTS)
        else []
    )
    stored_dfs = [*staged_dfs, *published_dfs]
    deduplicated = deduplicate_by_source_priority(
        *offered,
        *stored_dfs,
        about_rows=about_offered + sum(df.count() for df in stored_dfs),
    )
    written_rows = (
        draft.upsert(AMENDED_SLOTS, deduplicated, MATCH_KEY)
        if only
        else draft.replace(AMENDED_SLOTS, deduplicated)
    ).result()
    paper_amendments = written_rows.where(col("source") == PAPER)
    _queue_for_rescore(
        draft,
        (
            paper_amendments.join(
                published_dfs[0], [*SLOT_KEY, *LINE_ORDER], "left_anti"
            )
            if published_dfs
            else paper_amendments
        ),
    )
    return written_rows


def has_unsynced_paper(snapshot: Snapshot, upstream: Snapshot) -> bool:
    """Return whether the upstream folder has published amendments since the last :func:`sync_paper_scores`."""
    return upstream.has(AMENDED_SLOTS) and upstream.layout(
        AMENDED_SLOTS
    ).parts != snapshot.marks.get(FOLLOWED_PAPER)


def sync_paper_scores(draft: SnapshotTransaction, upstream: Snapshot) -> None:
    """Sync paper scores from the upstream folder. Only changed matches are written and queued for rescoring."""
    if not has_unsynced_paper(draft, upstream):
        return
    upstream_scores = upstream.read(AMENDED_SLOTS).where(col("source") == PAPER)
    combined_scores = (
        upstream_scores.unionByName(draft.read(FOLLOWED_PAPER))
        if draft.has(FOLLOWED_PAPER)
        else upstream_scores
    )
    changed_matches = KeySelection.of(
        combined_scores.groupBy(*SLOT_KEY, *LINE_ORDER)
        .count()
        .where(col("count") == 1),
        MATCH_KEY,
    )
    if changed_matches.count:
        store(
            draft,
            FOLLOWED_PAPER,
            changed_matches.rows_of(upstream_scores),
            changed_matches,
        )
        _queue_for_rescore(draft, changed_matches.keys)
    draft.marks[FOLLOWED_PAPER] = upstream.layout(AMENDED_SLOTS).parts


def get_current_scores(
    snapshot: Snapshot, stored: DataFrame, only: KeySelection | None = None
) -> DataFrame:
    """Return the stored scores with published amendments applied, for a selection or for all matches."""
    if not snapshot.has(AMENDED_SLOTS):
        return stored
    return _overlay_amendments(
        snapshot, stored, _read_selection(snapshot, AMENDED_SLOTS, only), only
    )


def publish_scores(
    draft: SnapshotTransaction,
    stored: DataFrame,
    settings: DataFrame,
    only: KeySelection | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write and return the current scores (see :func:`get_current_scores`), marked as uncounted in IMP mode.

    ``sizes`` holds the row count of ``stored`` per tournament.
    """
    current_scores = stored
    if draft.has(AMENDED_SLOTS):
        amendments = _read_selection(draft, AMENDED_SLOTS, only)
        current_scores = _overlay_amendments(draft, stored, amendments, only)
        # Count both inputs to identify large tournaments without evaluating the join between them.
        sizes = (
            stored.select(TOURNAMENT_KEY)
            .union(amendments.select(TOURNAMENT_KEY))
            .groupBy(TOURNAMENT_KEY)
            .count()
        )
    return store(
        draft, SCORES, exclude_scores(current_scores, settings, sizes), only
    ).result()


def publish_boards(
    draft: SnapshotTransaction, boards: DataFrame, only: KeySelection | None = None
) -> DataFrame:
    """Write complete boards and return the stored rows, so downstream steps avoid reshuffling the scores."""
    return store(draft, COMPLETE_BOARDS, boards, only).result()


def publish_audit(
    draft: SnapshotTransaction,
    boards: DataFrame,
    settings: DataFrame,
    only: KeySelection | None = None,
) -> DataFrame:
    """Write per-board and per-segment points for complete boards, and return the segment tallies."""
    draft.alongside(
        store,
        draft,
        BOARD_SCORES,
        board_scores(filter_paired_boards(boards), settings),
        only,
    )
    tallies = materialize(aggregate_segment_tallies(boards))
    segments = score_tallies(tallies, settings)
    store(draft, BALANCES, segment_balances(segments), only)
    store(draft, ADJUSTMENTS, segment_adjustments(segments), only)
    return tallies


def publish_results(
    draft: SnapshotTransaction, rescored: DataFrame, only: KeySelection | None = None
) -> DataFrame:
    """Write rescored matches, preserving their other columns, and return the written rows."""
    written_rows = store(
        draft, TEAM_MATCHES, build_updated_matches(rescored), only
    ).result()
    return _record_in_export_base(draft, written_rows, all_matches=only is None)


def upsert_results(draft: SnapshotTransaction, rescored: DataFrame) -> DataFrame:
    """Like :func:`publish_results`, but upsert by match key, leaving all other matches unchanged."""
    return _record_in_export_base(
        draft,
        draft.upsert(TEAM_MATCHES, build_updated_matches(rescored), MATCH_KEY).result(),
    )


def _queue_for_rescore(
    draft: SnapshotTransaction,
    rows: DataFrame,
    table_names: Sequence[str] = LIVE_TABLES,
) -> None:
    """Queue the matches in ``rows`` so live jobs rescore them without waiting for their next event."""
    live_tables = list(filter(draft.has, table_names))
    if live_tables and (changed_matches := KeySelection.of(rows, MATCH_KEY)).count:
        for name in live_tables:
            PendingMatches(draft, name).update(
                changed_matches.published(draft, name).select(MATCH_KEY)
            )


def _record_in_export_base(
    draft: SnapshotTransaction, written_rows: DataFrame, all_matches: bool = False
) -> DataFrame:
    record_batch_writes(draft, written_rows, all_matches)
    return written_rows


def _read_selection(
    snapshot: Snapshot, name: str, only: KeySelection | None
) -> DataFrame:
    return snapshot.read(name) if only is None else only.published(snapshot, name)


def _overlay_amendments(
    snapshot: Snapshot,
    stored: DataFrame,
    amendments: DataFrame,
    only: KeySelection | None,
) -> DataFrame:
    """Upsert amendments into the stored scores.

    If the full table is too large to broadcast, count the selected rows, since they may still be under the limit.
    """
    layout = snapshot.layout(AMENDED_SLOTS)
    max_rows = layout.bulk_rows + layout.later_rows
    return upsert_scores(
        stored,
        amendments,
        (
            amendments.count()
            if only and max_rows > groups.MOST_BROADCAST_KEYS
            else max_rows
        ),
    )


def _build_pending_entries(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    return edits_to_mode_amounts(find_pending_edits(snapshot, changes))


def _apply_stored_rulings(snapshot: Snapshot, entries: DataFrame) -> DataFrame:
    count = snapshot.layout(RULINGS).bulk_rows if snapshot.has(RULINGS) else 0
    return apply_rulings(entries, snapshot.read(RULINGS), count) if count else entries
