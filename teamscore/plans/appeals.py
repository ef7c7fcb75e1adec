"""Apply and revoke rulings that override manual edits made in error or overturned on appeal.

Change logs are immutable, and later edits cannot repair a ledger side that a cleared correction has voided.
Rulings are therefore stored in the output folder, and every job that uses its ledger applies the ruled amounts.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from teamscore.keys import MATCH_KEY
from teamscore.operators.ledger import CHANGE_KEY, with_log_name
from teamscore.operators.rulings import (
    RULING_AMOUNT_COLUMNS,
    build_rulings_for_cleared_corrections,
)
from teamscore.plans.published import (
    rebuild_ledger,
    update_ledger,
    union_captured_changes,
)
from teamscore.plans.rescoring import RESULT_TABLES, publish_corrections
from teamscore.plans.table_names import LEDGER_ENTRIES, RULING_HISTORY, RULINGS
from teamscore.sources.archive import Source, Tables, load_tables
from teamscore.sources.columns import ArchiveError
from teamscore.sources.schemas import CHANGE_LOG
from teamscore.sources.scratch import materialize_measuring, short_lived_scratch
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import SnapshotTransaction, publishing

# Report table of the matches corrected by the last run that applied or revoked rulings.
LAST_EDIT_RULING = "last_edit_ruling"

Edits = DataFrame | Collection[int]


def overrule_edits(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    edits: Edits | None = None,
    log: str = "",
    h_ruled: float | None = 0.0,
    v_ruled: float | None = 0.0,
) -> DataFrame:
    """Override the logged amounts of manual edits, then update the ledger and the affected matches.

    ``edits`` holds ``seq`` values from ``log``, which defaults to the archive's own log. ``h_ruled`` and ``v_ruled``
    are the override amounts and default to 0; a null keeps that side's logged amount. A DataFrame may supply the log
    and both amounts as columns. A ruling replaces any earlier one, and conflicting rulings for an edit in the same
    call are rejected. A ruling for an edit that has not arrived yet takes effect when it does. If ``edits`` is
    omitted, each edit that has voided a side and has no ruling is treated as a change to 0.

    Returns the corrected matches with their ``ruled_edits`` count, their ledger amounts before
    and after, and their new corrections.
    """
    tables = load_tables(spark, source, *RESULT_TABLES)
    with short_lived_scratch(spark), publishing(spark, out) as txn:
        if edits is None:
            default_rulings = build_rulings_for_cleared_corrections(
                union_captured_changes(txn, tables.match_changes),
                tables.tournament_settings,
            )
            edits = default_rulings.join(
                _read_active_rulings(txn), CHANGE_KEY, "left_anti"
            )
        _upsert_rulings(txn, tables, _as_rulings(spark, edits, log, h_ruled, v_ruled))
    return txn.read(LAST_EDIT_RULING)


def lift_rulings(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    edits: Edits | None = None,
    log: str = "",
) -> DataFrame:
    """Revert overruled edits (all by default) to their logged amounts, then update the ledger and the affected matches.

    Returns the same report as :func:`overrule_edits`.
    """
    tables = load_tables(spark, source, *RESULT_TABLES)
    with short_lived_scratch(spark), publishing(spark, out) as txn:
        rulings_to_revoke = _as_rulings(
            spark, _read_active_rulings(txn) if edits is None else edits, log
        )
        _upsert_rulings(
            txn, tables, _as_rulings(spark, rulings_to_revoke.select(CHANGE_KEY))
        )
    return txn.read(LAST_EDIT_RULING)


def _as_rulings(
    spark: SparkSession,
    edits: Edits,
    log: str = "",
    h_ruled: float | None = None,
    v_ruled: float | None = None,
) -> DataFrame:
    if not isinstance(edits, DataFrame):
        edits = spark.createDataFrame(list(zip(edits)), "seq long")
    defaults = {CHANGE_LOG: log, "h_ruled": h_ruled, "v_ruled": v_ruled}
    with_defaults = edits.select(
        "*",
        *(
            lit(defaults[name]).alias(name)
            for name in defaults
            if name not in edits.columns
        ),
    )
    amount_cols = (col(name).cast("double") for name in RULING_AMOUNT_COLUMNS)
    return (
        with_log_name(with_defaults)
        .select(CHANGE_LOG, col("seq").cast("long"), *amount_cols)
        .dropna(subset="seq")
    )


def _read_active_rulings(txn: SnapshotTransaction) -> DataFrame:
    return (
        txn.read(RULINGS)
        if txn.has(RULINGS)
        else _as_rulings(txn.spark, txn.spark.range(0).toDF("seq"))
    )


def _upsert_rulings(
    txn: SnapshotTransaction, tables: Tables, rulings: DataFrame
) -> None:
    """Upsert rulings and recompute the affected matches. A ruling with both amounts null deletes the existing one."""
    rulings, metrics = materialize_measuring(rulings.distinct(), rulings=count("*"))
    edit_keys = KeySelection.of(rulings, CHANGE_KEY, scattered=True)
    if edit_keys.count < metrics["rulings"]:
        raise ArchiveError("some edit has several different rulings")

    matched_rulings = _with_match_keys(txn, tables, edit_keys).join(rulings, CHANGE_KEY)
    history = txn.append(
        RULING_HISTORY, matched_rulings.withColumn("ruled_in", lit(txn.version + 1))
    ).result()
    affected_keys = KeySelection.of(history, MATCH_KEY)
    old_ledger = affected_keys.rows_of(
        update_ledger(
            txn,
            tables,
            affected_keys.rows_of(union_captured_changes(txn, tables.match_changes)),
        )
    )

    txn.replace(
        RULINGS,
        rulings.dropna("all", subset=RULING_AMOUNT_COLUMNS).unionByName(
            edit_keys.rest_of(_read_active_rulings(txn))
        ),
    )
    new_ledger = rebuild_ledger(txn, tables, affected_keys)
    report = (
        history.groupBy(MATCH_KEY)
        .agg(count("*").alias("ruled_edits"))
        .join(
            old_ledger.select(
                *MATCH_KEY,
                *(col(f"{side}_adj").alias(f"previous_{side}_adj") for side in "hv"),
            ),
            MATCH_KEY,
        )
        .join(new_ledger.select(*MATCH_KEY, "h_adj", "v_adj"), MATCH_KEY)
        .join(
            publish_corrections(txn, tables, new_ledger).select(
                *MATCH_KEY, "corrh", "corrv"
            ),
            MATCH_KEY,
        )
    )
    txn.replace(LAST_EDIT_RULING, report)


def _with_match_keys(
    txn: SnapshotTransaction, tables: Tables, edit_keys: KeySelection
) -> DataFrame:
    """Look up each selected edit's match key in the change logs or, if it is no longer logged, in the ledger entries."""
    known_edits = union_captured_changes(txn, tables.match_changes).select(
        *CHANGE_KEY, *MATCH_KEY
    )
    if txn.has(LEDGER_ENTRIES):
        known_edits = known_edits.union(
            with_log_name(txn.read(LEDGER_ENTRIES)).select(known_edits.columns)
        )
    return edit_keys.rows_of(known_edits).distinct()
