"""Capture manual edits missing from the change logs by diffing exports, and preserve them through a rescore."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from teamscore.functions.points import points_comparison_key
from teamscore.keys import MATCH_KEY
from teamscore.operators.ledger import (
    CHANGE_VALUE_COLUMNS,
    diff_exports,
    find_unlogged_edits,
)
from teamscore.plans.export_base import CORRECTION_COLUMNS, ExportBase
from teamscore.plans.published import find_pending_edits
from teamscore.plans.rescoring import rescore_archive
from teamscore.plans.table_names import (
    CAPTURED_CHANGES,
    LEDGER,
    LEDGER_ENTRIES,
    TEAM_MATCHES,
)
from teamscore.sources.archive import Source, as_archive, load_table
from teamscore.sources.schemas import CHANGE_LOG
from teamscore.sources.scratch import create_scratch_folder
from teamscore.sources.snapshots import (
    SnapshotTransaction,
    Snapshot,
    retry_on_conflict,
    publishing,
)

# Table holding the differences found by the latest comparison.
EXPORT_DIFFERENCES = "export_differences"

EXPORT_MARK = "last_export_digest"
SEQ_MARK = "last_captured_seq"
LOG_MARK = "captured_log"

# Prefix of each folder's unique log name. The name is stored in each row, so it is available wherever rows are read.
CAPTURED_LOG = "captured-"

# Starting sequence number for captured changes, to distinguish them from program-logged changes in a history.
FIRST_SEQ = -(2**62)

# An export is a DataFrame, or the ``team_matches`` table of an archive.
Export = Source | DataFrame


def capture_export_edits(
    spark: SparkSession,
    source: Export,
    out: str | None = None,
    earlier: Export | None = None,
    live_from: str | None = None,
    live_snapshot: int | None = None,
    logged_in: Source | None = None,
) -> DataFrame:
    """Diff a match export against the previous one and log the edited corrections as manual changes.

    ``earlier`` defaults to the last captured export, updated with any rescore results published since.
    ``live_from`` is the folder of a live rescore that does not share ``out``; it is persisted for later runs.
    If that rescore has advanced since the export, ``live_snapshot`` is its last snapshot included in the export.

    An edit may appear in both a program's change log and its export. It is skipped if the log of the ``logged_in``
    archive contains changes since the last ledger update that lead from the same old values to the same new values.
    Comparing the same exports again logs nothing. Every job that maintains the ledger in ``out`` reads the
    captured change log.
    """
    later_df = _load_corrections(spark, source)
    earlier_df = None if earlier is None else _load_corrections(spark, earlier)

    def capture() -> DataFrame:
        with publishing(spark, out) as txn:
            pending_edits = (
                None
                if logged_in is None
                else find_pending_edits(
                    txn, load_table(spark, logged_in, "match_changes")
                )
            )
            _compare(
                txn,
                ExportBase(txn, live_from, live_snapshot),
                later_df,
                earlier_df,
                pending_edits,
            )
        return txn.read(EXPORT_DIFFERENCES)

    # Retry on write conflicts, since a running ledger stream publishes to the same folder.
    return retry_on_conflict(capture)


def penalty_round_trip(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    export: Export | None = None,
) -> DataFrame:
    """Capture the penalties that directors entered in an export of the published matches, and rescore with them.

    Captured and logged penalties are merged into one ledger, and the rescored matches become the baseline for the
    next comparison. Rerunning neither loses nor duplicates edits, even after an interruption between the two steps.
    Without an ``export``, no new edits are captured. Returns each rescored match with its edits.
    """
    out = out or create_scratch_folder(spark)
    if export is not None:
        capture_export_edits(
            spark, export, out, logged_in=replace(as_archive(source), changes_from=())
        )
    rescore_archive(spark, source, out)

    snapshot = Snapshot(spark, out)
    rescored = (
        snapshot.read(TEAM_MATCHES)
        .where(isnotnull("rescored_as"))
        .select(CORRECTION_COLUMNS)
    )
    missing_from_ledger = isnull("logged_edits")
    ledger_columns = (
        when(missing_from_ledger, 0).otherwise(col(name)).alias(name)
        for name in ("logged_edits", "captured_edits", "h_adj", "v_adj")
    )
    return rescored.join(split_ledger_by_log(snapshot), MATCH_KEY, "left").select(
        *MATCH_KEY, *ledger_columns, "corrh", "corrv"
    )


def split_ledger_by_log(snapshot: Snapshot) -> DataFrame:
    """Return the stored ledger with each match's change count split into ``logged_edits`` and ``captured_edits``."""
    captured_entries = snapshot.read(LEDGER_ENTRIES).where(
        col(CHANGE_LOG).startswith(CAPTURED_LOG)
    )
    ledger_with_counts = snapshot.read(LEDGER).join(
        captured_entries.groupBy(MATCH_KEY).count(), MATCH_KEY, "left"
    )
    captured_count = coalesce("count", lit(0))
    edit_counts = {
        "logged_edits": col("manual_changes") - captured_count,
        "captured_edits": captured_count,
    }
    return ledger_with_counts.withColumns(edit_counts).drop("count")


def _compare(
    txn: SnapshotTransaction,
    base: ExportBase,
    later: DataFrame,
    earlier: DataFrame | None,
    pending_edits: DataFrame | None,
) -> None:
    later_digest = _digest(later)
    if earlier is None and txn.marks.get(EXPORT_MARK) == later_digest:
        return
    baseline = base.corrections() if earlier is None else earlier
    diff_future = txn.replace(EXPORT_DIFFERENCES, diff_exports(baseline, later))

    @cache
    def get_comparison_id() -> str:
        return f"{_digest(baseline)} {later_digest}"

    # An edit may be reverted and reapplied, so only deduplicate comparisons where the caller passes ``earlier``.
    if earlier is None or not _was_logged(txn, get_comparison_id()):
        base.replace(later)
        txn.marks[EXPORT_MARK] = later_digest
        edits = diff_future.result().where(col("kind") == "edited")
        # Computing the comparison ID scans all matches, so skip it when there are no rows to log.
        comparison_id = "" if edits.isEmpty() else get_comparison_id()
        _log_edits(
            txn,
            (
                edits
                if pending_edits is None
                else find_unlogged_edits(edits, pending_edits)
            ),
            comparison_id,
        )


def _load_corrections(spark: SparkSession, export: Export) -> DataFrame:
    matches = (
        export
        if isinstance(export, DataFrame)
        else load_table(spark, export, "team_matches")
    )
    return matches.select(CORRECTION_COLUMNS)


def _digest(export: DataFrame) -> str:
    """Return a checksum of the export that is independent of row order."""
    row_hash = xxhash64(
        to_json(
            struct(
                *MATCH_KEY,
                points_comparison_key("corrh"),
                points_comparison_key("corrv"),
            )
        )
    )
    return str(export.select(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0])


def _was_logged(txn: SnapshotTransaction, comparison_id: str) -> bool:
    if not txn.has(CAPTURED_CHANGES):
        return False
    return (
        not txn.read(CAPTURED_CHANGES)
        .where(col("comparison") == comparison_id)
        .isEmpty()
    )


def _log_edits(txn: SnapshotTransaction, edits: DataFrame, comparison_id: str) -> None:
    last_seq = txn.marks.get(SEQ_MARK, FIRST_SEQ)
    changes = edits.select(
        *MATCH_KEY,
        (monotonically_increasing_id() + last_seq + 1).alias("seq"),
        *CHANGE_VALUE_COLUMNS,
        lit(0).alias("suppressed"),
        current_timestamp().alias("changed_at"),
        current_timestamp().alias("received_at"),
        lit("found by comparing exports").alias("reason"),
        lit(txn.marks.setdefault(LOG_MARK, CAPTURED_LOG + uuid.uuid4().hex)).alias(
            CHANGE_LOG
        ),
        lit(comparison_id).alias("comparison"),
    )
    appended_changes = txn.append(CAPTURED_CHANGES, changes).result()
    txn.marks[SEQ_MARK] = appended_changes.select(
        coalesce(F.max("seq"), lit(last_seq))
    ).first()[0]
