"""Maintain the ledger of manual penalties and awards.

A rescore overwrites the corrections of a match, so a director's manual edits are extracted
from the change log, stored separately and added to every later result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from teamscore.functions.points import (
    points_comparison_key,
    coalesce_zero,
    points_equal,
    subtract_points,
    sum_points,
)
from teamscore.functions.scoring import BAM, IMP
from teamscore.keys import MATCH_KEY
from teamscore.operators.settings import with_segment_size
from teamscore.sources.schemas import CHANGE_LOG

# Deduplication key: rows with the same log and seq are duplicates of one change.
CHANGE_KEY = [CHANGE_LOG, "seq"]
CHANGE_VALUE_COLUMNS = ["old_corrh", "new_corrh", "old_corrv", "new_corrv"]
LEDGER_COLUMNS = [*MATCH_KEY, "h_adj", "v_adj", "manual_changes"]

# A match's edit totals per scoring mode and side. A stored ledger keeps all four, because settings can change.
MODE_AMOUNT_COLUMNS = ["bam_h_adj", "bam_v_adj", "imp_h_adj", "imp_v_adj"]


def manual_changes(changes: DataFrame) -> DataFrame:
    """Return the manual changes. Only a rescore sets ``suppressed`` to 1 on its writes."""
    return changes.where(~col("suppressed").eqNullSafe(1))


def bam_delta(side: str) -> Column:
    """Return a change's BAM-mode delta for side ``h`` or ``v``, or null if it clears the correction."""
    return subtract_points(f"new_corr{side}", coalesce_zero(f"old_corr{side}"))


def imp_delta(side: str) -> Column:
    """Return a change's IMP-mode delta for side ``h`` or ``v``, or zero if either value is null."""
    return coalesce_zero(subtract_points(f"new_corr{side}", f"old_corr{side}"))


def mode_delta_columns() -> dict[str, Column]:
    """Return the delta columns for each scoring mode and side, in :data:`MODE_AMOUNT_COLUMNS` order."""
    delta_fns = {"bam": bam_delta, "imp": imp_delta}
    return {
        f"{mode}_{side}_delta": delta_fn(side)
        for mode, delta_fn in delta_fns.items()
        for side in "hv"
    }


def correction_deltas(changes: DataFrame) -> DataFrame:
    """Return the deduplicated manual changes with their ledger deltas for both scoring modes."""
    deltas = mode_delta_columns()
    return (
        manual_changes(changes)
        .withColumns(deltas)
        .select("seq", *MATCH_KEY, "changed_at", *deltas, "reason")
        .distinct()
    )


def diff_exports(old_export: DataFrame, new_export: DataFrame) -> DataFrame:
    """Return the matches ``added``, ``removed`` or ``edited`` between two exports, with their ledger deltas.

    Corrections are compared null-safely at four decimal places. Deltas are zero for added and removed matches.
    """

    def select_corrections(export: DataFrame, version: str) -> DataFrame:
        values = (col(f"corr{side}").alias(f"{version}_corr{side}") for side in "hv")
        return export.select(*MATCH_KEY, *values, lit(True).alias(version))

    h_unchanged, v_unchanged = (
        points_equal(f"old_corr{side}", f"new_corr{side}") for side in "hv"
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(~(h_unchanged & v_unchanged), "edited")
    )
    is_edit = col("kind") == "edited"
    deltas = [
        when(is_edit, delta).otherwise(0.0).alias(name)
        for name, delta in mode_delta_columns().items()
    ]
    return (
        select_corrections(old_export, "old")
        .join(select_corrections(new_export, "new"), MATCH_KEY, "full")
        .withColumn("kind", change_type)
        .where(isnotnull("kind"))
        .select(*MATCH_KEY, "kind", *CHANGE_VALUE_COLUMNS, *deltas)
    )


def find_unlogged_edits(edits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the edits whose old and new values do not correspond to the net change logged for their match."""

    def net_change_column(first: Column, last: Column) -> Column:
        values = (
            points_comparison_key(
                first[name] if name.startswith("old") else last[name]
            ).alias(name)
            for name in CHANGE_VALUE_COLUMNS
        )
        return struct(*values).alias("span")

    values = struct(*CHANGE_VALUE_COLUMNS)
    net_changes = changes.groupBy(MATCH_KEY).agg(
        net_change_column(min_by(values, "seq"), max_by(values, "seq"))
    )
    return (
        edits.select("*", net_change_column(values, values))
        .join(net_changes, [*MATCH_KEY, "span"], "left_anti")
        .drop("span")
    )


def select_manual_edits(changes: DataFrame) -> DataFrame:
    """Select the columns that the ledger needs from the manual changes, without deduplicating."""
    columns = [
        *CHANGE_KEY,
        *MATCH_KEY,
        "changed_at",
        "received_at",
        "suppressed",
        *CHANGE_VALUE_COLUMNS,
    ]
    return with_log_name(manual_changes(changes)).select(columns)


def with_log_name(changes: DataFrame) -> DataFrame:
    """Default a missing or null log name to the empty string, which identifies the archive's own log."""
    log_name = col(CHANGE_LOG) if CHANGE_LOG in changes.columns else lit(None)
    return changes.withColumn(CHANGE_LOG, coalesce(log_name, lit("")))


def build_ledger_entries(changes: DataFrame, settings: DataFrame) -> DataFrame:
    """Deduplicate the manual changes of usable tournaments and compute ``h_delta`` and ``v_delta`` by scoring mode."""
    is_bam = col("scoring_mode") == BAM
    deltas = [
        when(is_bam, bam_delta(side)).otherwise(imp_delta(side)).alias(f"{side}_delta")
        for side in "hv"
    ]
    edits = select_manual_edits(changes).dropDuplicates(CHANGE_KEY)
    return with_segment_size(edits, settings).select(
        "seq", *MATCH_KEY, "changed_at", "received_at", *deltas
    )


def opening_to_ledger_rows(opening: DataFrame) -> DataFrame:
    """Convert opening balances to ledger rows with no manual changes."""
    return opening.select(
        *MATCH_KEY, "h_adj", "v_adj", lit(0).cast("long").alias("manual_changes")
    )


def entries_to_ledger_rows(entries: DataFrame) -> DataFrame:
    """Convert entries to ledger rows, preserving their other columns."""
    return entries.withColumnsRenamed(
        {"h_delta": "h_adj", "v_delta": "v_adj"}
    ).withColumn("manual_changes", lit(1))


def ledger_sum(amount: Column | str) -> Column:
    """Return a null-propagating sum aggregate: any null amount makes the total null."""
    return when(~bool_or(isnull(amount)), sum_points(amount))


def accumulate_ledger(
    ledger: DataFrame,
    new_rows: DataFrame,
    amount_columns: Sequence[str] = ("h_adj", "v_adj"),
) -> DataFrame:
    """Add new rows to the ledger's per-match totals. A match gets a row even if its net change is zero."""
    columns = [*MATCH_KEY, "manual_changes", *amount_columns]
    aggregates = (ledger_sum(name).alias(name) for name in amount_columns)
    combined = ledger.select(columns).union(new_rows.select(columns))
    return combined.groupBy(MATCH_KEY).agg(
        F.sum("manual_changes").alias("manual_changes"), *aggregates
    )


def build_full_ledger(
    opening: DataFrame, changes: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build the ledger from the opening balances and the full change log."""
    return accumulate_ledger(
        opening_to_ledger_rows(opening),
        entries_to_ledger_rows(build_ledger_entries(changes, settings)),
    )


def opening_to_mode_amounts(opening: DataFrame) -> DataFrame:
    """Convert opening balances to ledger rows with :data:`MODE_AMOUNT_COLUMNS`."""
    amounts = {name: col(name.partition("_")[2]) for name in MODE_AMOUNT_COLUMNS}
    return opening_to_ledger_rows(opening).withColumns(amounts)


def edits_to_mode_amounts(edits: DataFrame) -> DataFrame:
    """Compute :data:`MODE_AMOUNT_COLUMNS` for deduplicated :func:`select_manual_edits` rows, regardless of settings."""
    amounts = (
        delta.alias(name)
        for name, delta in zip(
            MODE_AMOUNT_COLUMNS, mode_delta_columns().values(), strict=True
        )
    )
    return edits.select(
        *CHANGE_KEY, *MATCH_KEY, "changed_at", lit(1).alias("manual_changes"), *amounts
    )


def resolve_ledger_mode(mode_amounts: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the tournament's ``scoring_mode`` and pick ``h_adj`` and ``v_adj`` from :data:`MODE_AMOUNT_COLUMNS`.

    All three are null for an unusable tournament: its amounts are *held* (not applied) until its settings are fixed.
    """
    mode = col("scoring_mode")
    resolved_amounts = (
        when(mode == BAM, col(f"bam_{name}"))
        .when(mode == IMP, col(f"imp_{name}"))
        .alias(name)
        for name in ("h_adj", "v_adj")
    )
    columns = [*MATCH_KEY, "manual_changes", *MODE_AMOUNT_COLUMNS]
    return with_segment_size(
        mode_amounts.select(columns), settings, keep_rejected=True
    ).select(*columns, mode, *resolved_amounts)


def filter_usable_ledger(resolved_ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that have a resolved scoring mode and can be applied to results."""
    return resolved_ledger.where(isnotnull("scoring_mode")).select(LEDGER_COLUMNS)


def find_voided_sides(
    opening: DataFrame, changes: DataFrame, settings: DataFrame
) -> DataFrame:
    """Return the ledger sides voided by a null amount, with the total that rescores drop as a result."""
    opening_entries = with_segment_size(
        opening_to_ledger_rows(opening), settings
    ).select(*MATCH_KEY, col("h_adj").alias("h_delta"), col("v_adj").alias("v_delta"))
    entries = build_ledger_entries(changes, settings).unionByName(
        opening_entries, allowMissingColumns=True
    )

    def finding_column(side: str, delta_column: str) -> Column:
        has_null_opening = bool_or(isnull(delta_column) & isnull("seq"))
        first_null_seq = F.min(when(isnull(delta_column), col("seq")))
        return struct(
            lit(side).alias("side"),
            when(has_null_opening, "opening")
            .when(isnotnull(first_null_seq), "change")
            .alias("cause"),
            when(~has_null_opening, first_null_seq).alias("first_null_seq"),
            coalesce_zero(sum_points(delta_column)).alias("lost_amount"),
        )

    return (
        entries.groupBy(MATCH_KEY)
        .agg(
            array(
                finding_column("home", "h_delta"), finding_column("visitor", "v_delta")
            ).alias("sides")
        )
        .select(*MATCH_KEY, inline("sides"))
        .where(isnotnull("cause"))
    )
