"""Rank tournaments for review by how anomalous their manual edits are.

The baseline is estimated from the archive itself, and each tournament gets three anomaly scores.

* ``mistake_score``: it has more likely mistakes than other tournaments. A correction was ``cleared``
  to null, or an amount is ``oversized`` (above the match's total points) or ``rare`` in other tournaments.
* ``dispute_score``: one of its matches was edited far more often than directors usually re-edit a match.
* ``favour_score``: its edits favour one team more often than expected from a 50/50 chance.

The scores are log-odds, so they sum to the ``review_score``. Each is adjusted for the number of
amounts, matches or teams tested, so a large tournament is not flagged for its size alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    when,
)

from teamscore.functions.points import coalesce_zero, subtract_points, sum_points
from teamscore.functions.scoring import MATCH_POINTS_PER_BOARD
from teamscore.keys import ENTRANT_KEY, MATCH_KEY, TOURNAMENT_KEY
from teamscore.operators.ledger import bam_delta, manual_changes
from teamscore.operators.settings import with_segment_size
from teamscore.skew.joins import join_lookup
from teamscore.skew.ranking import with_ranks
from teamscore.sources.scratch import materialize, materialize_measuring

MISTAKE_TYPES = ["cleared", "oversized", "rare"]
FINDINGS_BY_SCORE = {
    "mistake_score": "likely_mistakes",
    "dispute_score": "disputed_match",
    "favour_score": "favours_team",
}

# An amount is rare if it makes up less than this share of the amounts in all other tournaments.
RARE_SHARE = 0.002
# Minimum score for reporting a finding, equivalent to odds of about 150 to 1.
FINDING_THRESHOLD = 5.0


def rank_for_review(
    changes: DataFrame, matches: DataFrame, settings: DataFrame
) -> DataFrame:
    """Rank each tournament in which a manual edit changed a correction; ``review_rank`` 1 is the most anomalous."""
    edits = materialize(_get_effective_edits(changes))
    max_score = greatest(*FINDINGS_BY_SCORE, lit(FINDING_THRESHOLD))
    finding = coalesce(
        *(
            when(col(score) == max_score, name)
            for score, name in FINDINGS_BY_SCORE.items()
        ),
        lit("none"),
    )
    scored = (
        _score_mistakes(edits, settings)
        .join(_score_disputes(edits), TOURNAMENT_KEY, "left")
        .join(_score_favouritism(edits, matches), TOURNAMENT_KEY, "left")
        .fillna(0.0, list(FINDINGS_BY_SCORE))
        .withColumns(
            {
                "review_score": F.round(sum(map(col, FINDINGS_BY_SCORE)), 2),
                "finding": finding,
            }
        )
    )
    single_group = scored.withColumn("archive", lit(0))
    return with_ranks(single_group, ["archive"], review_rank="review_score").select(
        *scored.columns, "review_rank"
    )


def excess_log_likelihood_ratio(
    successes: Column, trials: Column, expected_rate: Column
) -> Column:
    """Return the binomial log-likelihood ratio of the observed to the expected rate; 0 unless the observed is higher."""
    rate = successes / trials
    failures = trials - successes
    failure_term = when(
        failures > 0, failures * log((1 - rate) / (1 - expected_rate))
    ).otherwise(0)
    return when(
        rate > expected_rate, successes * log(rate / expected_rate) + failure_term
    ).otherwise(0.0)


def _get_effective_edits(changes: DataFrame) -> DataFrame:
    """Return the deduplicated manual changes that altered a correction, with each side's amount (null if cleared)."""

    def edit_amount(side: str) -> Column:
        is_unchanged = col(f"new_corr{side}").eqNullSafe(col(f"old_corr{side}"))
        return when(is_unchanged, 0).otherwise(bam_delta(side)).alias(f"{side}_amount")

    return (
        manual_changes(changes)
        .select("seq", *MATCH_KEY, edit_amount("h"), edit_amount("v"))
        .where(~(col("h_amount").eqNullSafe(0) & col("v_amount").eqNullSafe(0)))
        .distinct()
    )


def _score_mistakes(edits: DataFrame, settings: DataFrame) -> DataFrame:
    """Count and score each tournament's mistakes by type. The same amount on both sides of an edit counts once."""
    magnitudes = array_except(array(F.abs("h_amount"), F.abs("v_amount")), lit([0.0]))
    magnitude_counts, metrics = materialize_measuring(
        edits.withColumn("size", explode(magnitudes))
        .groupBy(*TOURNAMENT_KEY, "size")
        .agg(count("*").alias("uses")),
        amounts=coalesce_zero(F.sum("uses")),
    )
    by_magnitude = magnitude_counts.groupBy("size").agg(
        F.sum("uses").alias("archive_uses")
    )
    by_tournament = magnitude_counts.groupBy(TOURNAMENT_KEY).agg(
        F.sum("uses").alias("amounts")
    )
    by_tournament = with_segment_size(by_tournament, settings, keep_rejected=True)
    baseline_count = metrics["amounts"] - col("amounts")
    max_points = col("boardspersegment").cast("long") * MATCH_POINTS_PER_BOARD
    mistake_type = (
        when(isnull("size"), "cleared")
        .when(col("size") > max_points, "oversized")
        .when(col("archive_uses") - col("uses") < baseline_count * RARE_SHARE, "rare")
    )
    mistake_counts, archive_totals = materialize_measuring(
        join_lookup(
            join_lookup(magnitude_counts, by_magnitude, ["size"], "left"),
            by_tournament,
            TOURNAMENT_KEY,
        )
        .groupBy(*TOURNAMENT_KEY, "amounts")
        .agg(
            *(
                F.sum(when(mistake_type == name, col("uses")).otherwise(0)).alias(name)
                for name in MISTAKE_TYPES
            )
        ),
        **{name: coalesce_zero(F.sum(name)) for name in MISTAKE_TYPES},
    )

    def score_mistake_type(name: str) -> Column:
        baseline_rate = (archive_totals[name] - col(name) + 0.5) / (baseline_count + 1)
        return excess_log_likelihood_ratio(col(name), col("amounts"), baseline_rate)

    return mistake_counts.withColumn(
        "mistake_score", F.round(sum(map(score_mistake_type, MISTAKE_TYPES)), 2)
    )


def _score_disputes(edits: DataFrame) -> DataFrame:
    """Score each tournament's most edited match against the archive-wide probability that one re-edit leads to another."""
    reedits = col("count") - 1
    edit_counts, metrics = materialize_measuring(
        edits.groupBy(MATCH_KEY).count(),
        returns=coalesce_zero(F.sum(reedits)),
        last_returns=count_if(reedits > 0),
    )
    reedit_probability = (metrics["returns"] - metrics["last_returns"] + 1) / (
        metrics["returns"] + 2
    )
    candidate = struct(
        "count", col("rnd").alias("disputed_rnd"), col("tabl").alias("disputed_tabl")
    )
    score = F.round(-reedits * log(lit(reedit_probability)) - log("matches"), 2).alias(
        "dispute_score"
    )
    return (
        edit_counts.groupBy(TOURNAMENT_KEY)
        .agg(F.max(candidate).alias("most"), count("*").alias("matches"))
        .select(*TOURNAMENT_KEY, "matches", "most.*")
        .select(
            *TOURNAMENT_KEY,
            "disputed_rnd",
            "disputed_tabl",
            col("count").alias("disputed_edits"),
            score,
        )
        .where(col("dispute_score") > 0)
    )


def _score_favouritism(edits: DataFrame, matches: DataFrame) -> DataFrame:
    """Score each tournament's most favoured team. A match counts once, however often it was edited."""
    gain = col("gain")
    favoured_count = count_if(gain > 0)
    teams = (
        edits.groupBy(MATCH_KEY)
        .agg(
            sum_points(
                subtract_points(coalesce_zero("h_amount"), coalesce_zero("v_amount"))
            ).alias("net")
        )
        .where(col("net") != 0)
        .join(matches.select(*MATCH_KEY, "home_team_id", "visitor_team_id"), MATCH_KEY)
        .selectExpr(
            "tournament_id",
            "stack(2, home_team_id, net, visitor_team_id, -net) AS (team_id, gain)",
        )
        .where(isnotnull("team_id"))
        .groupBy(ENTRANT_KEY)
        .agg(
            excess_log_likelihood_ratio(favoured_count, count("*"), lit(0.5)).alias(
                "evidence"
            ),
            sum_points(gain).alias("favoured_points"),
            favoured_count.alias("favoured_matches"),
        )
    )
    candidate = struct(
        "evidence",
        "favoured_points",
        "favoured_matches",
        col("team_id").alias("favoured_team_id"),
    )
    score = F.round(col("evidence") - log("teams"), 2).alias("favour_score")
    return (
        teams.groupBy(TOURNAMENT_KEY)
        .agg(F.max(candidate).alias("best"), count("*").alias("teams"))
        .select(*TOURNAMENT_KEY, "teams", "best.*")
        .select(
            *TOURNAMENT_KEY,
            "favoured_team_id",
            "favoured_matches",
            "favoured_points",
            score,
        )
        .where(col("favour_score") > 0)
    )
