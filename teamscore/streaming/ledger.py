"""Streaming jobs that update the manual penalty ledger as edits arrive in any of its change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, when

from teamscore.keys import MATCH_KEY
from teamscore.operators.ledger import (
    MODE_AMOUNT_COLUMNS,
    select_manual_edits,
    filter_usable_ledger,
)
from teamscore.plans.exports import Export, capture_export_edits, split_ledger_by_log
from teamscore.plans.published import find_changed_rules, update_ledger
from teamscore.plans.table_names import CAPTURED_CHANGES, LEDGER
from teamscore.sources.archive import (
    Source,
    as_archive,
    create_empty_table,
    stream_table,
)
from teamscore.sources.scratch import create_scratch_folder
from teamscore.sources.snapshots import SnapshotTransaction, Snapshot
from teamscore.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    make_static_table_loader,
)


def ledger_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the change logs into the ledger and return its rows for tournaments with valid settings.

    Batch jobs maintain the same ledger in the output folder, so either can resume where the other left
    off. Updates are idempotent: the ledger tracks applied changes and ignores duplicates and replays.
    """
    return filter_usable_ledger(
        _run_ledger_stream(logged_edits(spark, source, pace), source, out, pace).read(
            LEDGER
        )
    )


def hold_penalties_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the ledger like ``ledger_stream``, but include held penalties in the result.

    A match's amounts are ``held`` under both scoring modes while its tournament's settings are missing or invalid.
    Once the settings are fixed, they are ``released`` under the tournament's mode without waiting for another edit.
    """
    status = when(isnull("scoring_mode"), "held").otherwise("released").alias("status")
    ledger = _run_ledger_stream(
        logged_edits(spark, source, pace), source, out, pace
    ).read(LEDGER)
    return ledger.select(
        *MATCH_KEY, status, "manual_changes", *MODE_AMOUNT_COLUMNS, "h_adj", "v_adj"
    )


def export_penalties_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    export: Export | None = None,
    live_from: str | None = None,
    live_snapshot: int | None = None,
) -> DataFrame:
    """Update the ledger using only edits captured from exports, while matches are rescored live.

    If ``export`` is given, ``capture_export_edits`` processes it first. A long-running stream picks up
    later captures automatically. Return the ledger rows for tournaments with valid settings.
    """
    out = out or create_scratch_folder(spark)
    if export is not None:
        capture_export_edits(
            spark, export, out, live_from=live_from, live_snapshot=live_snapshot
        )
    ledger = split_ledger_by_log(
        _run_ledger_stream(
            select_manual_edits(create_empty_table(spark, "match_changes")),
            source,
            out,
            pace,
        )
    )
    return ledger.where(isnotnull("scoring_mode")).select(
        *MATCH_KEY, "captured_edits", "h_adj", "v_adj"
    )


def logged_edits(spark: SparkSession, source: Source, pace: TriggerConfig) -> DataFrame:
    """Stream manual edits from the archive's own change log."""
    return select_manual_edits(
        stream_table(spark, source, "match_changes", pace.files_per_batch)
    )


def get_published_log_locations(source: Source, out: str | None) -> list[str]:
    """Return the ledger's additional change logs: the edits captured in ``out`` and the source's ``changes_from``."""
    return [
        *([f"{out}/{CAPTURED_CHANGES}"] if out else []),
        *as_archive(source).changes_from,
    ]


def _run_ledger_stream(
    edits: DataFrame, source: Source, out: str | None, pace: TriggerConfig
) -> Snapshot:
    load_static_tables = make_static_table_loader(
        edits.sparkSession, source, pace, "opening_ledger", "tournament_settings"
    )

    def process_batch(draft: SnapshotTransaction, changes: DataFrame) -> None:
        update_ledger(draft, load_static_tables(), changes)

    def needs_refresh(draft: SnapshotTransaction) -> bool:
        return (
            find_changed_rules(draft, LEDGER, load_static_tables().tournament_settings)
            is not None
        )

    return run_stream(
        LEDGER,
        edits,
        process_batch,
        out,
        pace,
        needs_refresh,
        get_published_log_locations(source, out),
    )
