"""Diff two versions of the same tables and report the effect on match results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from teamscore.functions.points import (
    points_comparison_key,
    coalesce_zero,
    subtract_points,
)
from teamscore.keys import MATCH_KEY, SLOT_KEY
from teamscore.operators.boards import filter_counted_segment
from teamscore.operators.matches import STORED_VALUE_COLUMNS
from teamscore.skew.groups import aggregate_in_bounded_tasks

_CORRECTION_TERM_COLUMNS = ("h_total", "v_total", "h_manual", "v_manual")


def find_unbalanced_keys(
    signed_rows: DataFrame, key_columns: list[str], sign_columns: list[str]
) -> DataFrame:
    """Return the keys where a sign column has a nonzero sum over identical rows, with a flag per sign column.

    Non-skewed keys need one shuffle. Duplicate rows of skewed keys are pre-aggregated before the shuffle.
    """
    group_columns = [name for name in signed_rows.columns if name not in sign_columns]

    def aggregate_imbalances(df: DataFrame) -> DataFrame:
        flags = df.groupBy(group_columns).agg(
            *((F.sum(sign) != 0).alias(sign) for sign in sign_columns)
        )
        unbalanced = flags.where(array_contains(array(*sign_columns), True))
        return unbalanced.groupBy(key_columns).agg(
            *(bool_or(sign).alias(sign) for sign in sign_columns)
        )

    return aggregate_in_bounded_tasks(signed_rows, key_columns, aggregate_imbalances)


def find_differing_keys(
    left: DataFrame, right: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the keys of rows whose counts differ between two tables. Both should be materialized or cheap to compute."""
    signed_rows = left.withColumn("_sign", lit(1)).union(
        right.select(*left.columns, lit(-1))
    )
    return find_unbalanced_keys(signed_rows, key_columns, ["_sign"]).select(key_columns)


def changed_slots(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Count the slots per match whose entered scores differ between two tables. Unchanged matches are omitted."""
    entered_scores = (
        scores.where(isnotnull("score")).select(*SLOT_KEY, "score")
        for scores in (old_scores, new_scores)
    )
    return (
        find_differing_keys(*entered_scores, SLOT_KEY)
        .groupBy(MATCH_KEY)
        .agg(count("*").alias("changed_slots"))
    )


def with_terms(published: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Split each published correction into its computed total and manual remainder; both are null unless rescored."""
    totals = filter_counted_segment(adjustments).select(
        *MATCH_KEY, "h_total", "v_total"
    )
    is_rescored = isnotnull("rescored_as")
    return (
        published.select(*MATCH_KEY, "rescored_as", *STORED_VALUE_COLUMNS)
        .join(totals, MATCH_KEY, "left")
        .withColumns(
            {
                f"{side}_total": when(is_rescored, coalesce_zero(f"{side}_total"))
                for side in "hv"
            }
        )
        .withColumns(
            {
                f"{side}_manual": subtract_points(f"corr{side}", f"{side}_total")
                for side in "hv"
            }
        )
    )


def diff_match_results(old_results: DataFrame, new_results: DataFrame) -> DataFrame:
    """Return the matches ``added``, ``removed`` or ``changed`` between two outputs of :func:`with_terms`.

    A match has changed if its mode or a stored value differs. Values are compared null-safely at four decimal places.
    Each term's ``_change`` column is null unless the match is rescored in both tables.
    """

    def pack_version(matches: DataFrame, version: str) -> DataFrame:
        comparison_key = struct(
            "rescored_as",
            *(points_comparison_key(name).alias(name) for name in STORED_VALUE_COLUMNS),
        ).alias("shown")
        mode = col("rescored_as").alias("mode")
        return matches.select(
            *MATCH_KEY,
            struct(
                comparison_key, mode, "corrh", "corrv", *_CORRECTION_TERM_COLUMNS
            ).alias(version),
        )

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    values = (
        col(version)[name].alias(f"{version}_{name}")
        for name in ("mode", "corrh", "corrv")
        for version in ("old", "new")
    )
    deltas = (
        subtract_points(f"new.{term}", f"old.{term}").alias(f"{term}_change")
        for term in _CORRECTION_TERM_COLUMNS
    )
    return (
        pack_version(old_results, "old")
        .join(pack_version(new_results, "new"), MATCH_KEY, "full")
        .where(~col("old.shown").eqNullSafe(col("new.shown")))
        .select(*MATCH_KEY, change_type.alias("kind"), *values, *deltas)
    )
