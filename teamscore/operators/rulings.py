"""Rulings on manual edits: overrides for an edit's logged amounts in the ledger.

A ruling is keyed by log name and ``seq``, and holds ``h_ruled`` and ``v_ruled``. A null keeps that side's logged amount.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from teamscore.functions.points import coalesce_zero, subtract_points
from teamscore.functions.scoring import BAM
from teamscore.operators.ledger import (
    CHANGE_KEY,
    MODE_AMOUNT_COLUMNS,
    select_manual_edits,
    with_log_name,
)
from teamscore.operators.settings import with_segment_size
from teamscore.skew.groups import join_skewed_lookup

RULING_AMOUNT_COLUMNS = ["h_ruled", "v_ruled"]


def build_rulings_for_cleared_corrections(
    changes: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build rulings that treat clearing a correction as setting it to 0, so it no longer nulls a side of the ledger.

    Discarding such an edit would be wrong: the next edit starts from the cleared value, which counts as 0.
    """
    clearing_edits = (
        select_manual_edits(changes)
        .where(isnull("new_corrh") | isnull("new_corrv"))
        .dropDuplicates(CHANGE_KEY)
    )
    amounts = (
        when(
            isnull(f"new_corr{side}"),
            subtract_points(lit(0.0), coalesce_zero(f"old_corr{side}")),
        ).alias(name)
        for side, name in zip("hv", RULING_AMOUNT_COLUMNS, strict=True)
    )
    return (
        with_segment_size(clearing_edits, settings)
        .where(col("scoring_mode") == BAM)
        .select(*CHANGE_KEY, *amounts)
    )


def apply_rulings(
    entries: DataFrame, rulings: DataFrame, max_rulings: int | None = None
) -> DataFrame:
    """Override ledger entry amounts with rulings in both modes. Entries are not shuffled if there are few rulings."""
    entries_with_rulings = join_skewed_lookup(
        with_log_name(entries), rulings, CHANGE_KEY, "left", max_rulings
    )
    amounts = {
        name: coalesce(f"{name.split('_')[1]}_ruled", name)
        for name in MODE_AMOUNT_COLUMNS
    }
    return entries_with_rulings.withColumns(amounts).drop(*RULING_AMOUNT_COLUMNS)
