"""Validate settings to determine which tournaments can be scored and which rules apply."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from teamscore.functions.scoring import BAM, IMP
from teamscore.keys import TOURNAMENT_KEY
from teamscore.skew.joins import join_lookup

USABLE = "usable"
NO_SETTINGS = "no_settings"
RULE_COLUMNS = ["boardspersegment", "scoring_mode"]


def classify_settings(settings: DataFrame) -> DataFrame:
    """Return one row per tournament in ``settings`` with its status and, if it is usable, its rules."""
    status = (
        when(col("settings_rows") > 1, "repeated_settings")
        .when(isnull("boardspersegment"), "null_boards")
        .when(isnull("scoring_mode"), "unknown_mode")
        .otherwise(USABLE)
    )
    is_usable = col("status") == USABLE
    return (
        _aggregate_by_tournament(settings)
        .withColumn("status", status)
        .withColumns({rule: when(is_usable, col(rule)) for rule in RULE_COLUMNS})
    )


def get_usable_settings(settings: DataFrame) -> DataFrame:
    """Return the rules of tournaments with exactly one settings row, a non-null board count and a known mode."""
    is_usable = (
        (col("settings_rows") == 1)
        & isnotnull("boardspersegment")
        & isnotnull("scoring_mode")
    )
    return _aggregate_by_tournament(settings).where(is_usable).drop("settings_rows")


def restrict_to_mode(settings: DataFrame, mode: str) -> DataFrame:
    """Set ``scoring_mode`` to null where it differs from ``mode``, making those tournaments unusable."""
    return settings.withColumn("scoring_mode", when(col("scoring_mode") == mode, mode))


def with_segment_size(
    df: DataFrame, settings: DataFrame, keep_rejected: bool = False
) -> DataFrame:
    """Add ``boardspersegment`` and ``scoring_mode``.

    Rows of unusable tournaments are dropped, or kept with nulls if ``keep_rejected`` is set.
    """
    return join_lookup(
        df,
        get_usable_settings(settings),
        TOURNAMENT_KEY,
        "left" if keep_rejected else "inner",
    )


def find_rejected_tournaments(settings: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return every tournament in ``settings`` or ``tables`` that cannot be scored, with the reason."""
    tournament_keys = reduce(
        DataFrame.union, (table.select(TOURNAMENT_KEY) for table in (settings, *tables))
    )
    return (
        tournament_keys.distinct()
        .join(classify_settings(settings), TOURNAMENT_KEY, "left")
        .select(*TOURNAMENT_KEY, _status_column().alias("reason"))
        .where(col("reason") != USABLE)
    )


def count_scale_rows(scales: DataFrame) -> DataFrame:
    """Count the total rows and draw rows in each tournament's victory-point scale."""
    return scales.groupBy(TOURNAMENT_KEY).agg(
        count("*").alias("scale_rows"), count_if(col("dimp") == 0).alias("draw_rows")
    )


def build_tournament_inventory(
    scores: DataFrame,
    matches: DataFrame,
    settings: DataFrame,
    ledger: DataFrame,
    scales: DataFrame,
) -> DataFrame:
    """Return one row per tournament found in any input table, with its status, rules and per-table row counts."""
    row_count = count("*")
    summaries = [
        classify_settings(settings),
        scores.groupBy(TOURNAMENT_KEY).agg(
            row_count.alias("score_rows"), count("score").alias("entered_scores")
        ),
        matches.groupBy(TOURNAMENT_KEY).agg(row_count.alias("match_rows")),
        ledger.groupBy(TOURNAMENT_KEY).agg(row_count.alias("ledger_rows")),
        count_scale_rows(scales),
    ]
    count_columns = [
        "score_rows",
        "entered_scores",
        "match_rows",
        "settings_rows",
        "ledger_rows",
        "scale_rows",
        "draw_rows",
    ]
    return (
        reduce(lambda left, right: left.join(right, TOURNAMENT_KEY, "full"), summaries)
        .select(
            *TOURNAMENT_KEY,
            _status_column().alias("status"),
            *RULE_COLUMNS,
            *count_columns
        )
        .fillna(0, count_columns)
    )


def _aggregate_by_tournament(settings: DataFrame) -> DataFrame:
    """Return each tournament's settings row count and rules.

    The rules are meaningful only if there is exactly one row. An unknown mode becomes null.
    """
    mode = col("scoring_mode")
    return settings.groupBy(TOURNAMENT_KEY).agg(
        count("*").alias("settings_rows"),
        F.max("boardspersegment").alias("boardspersegment"),
        when(bool_or(mode == BAM), BAM)
        .when(bool_or(mode == IMP), IMP)
        .alias("scoring_mode"),
    )


def _status_column() -> Column:
    return coalesce("status", lit(NO_SETTINGS))
