"""Team ratings adjusted for opponent strength, and forecasts based on them.

A match's edge is the home team's margin as a percentage of the available points. The ratings minimize

    sum over matches of (edge - (home rating - visitor rating))^2
        + prior_weight * sum over teams of (rating - 50)^2

which is equivalent to giving every team ``prior_weight`` extra draws against an average team.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from teamscore.functions.clock import timestamp_literal
from teamscore.functions.scoring import MATCH_POINTS_PER_BOARD
from teamscore.keys import MATCH_KEY
from teamscore.operators.boards import filter_counted_segment, pair_rooms
from teamscore.operators.matches import FIXTURE_COLUMNS
from teamscore.operators.segments import score_segments
from teamscore.skew.groups import group_rows
from teamscore.skew.joins import join_lookup
from teamscore.sources.scratch import materialize, materialize_measuring, own_scratch

AVERAGE_RATING = 50.0
PRIOR_WEIGHT = 5.0

# Guaranteed bound on the ratings' error relative to the exact solution. Forecasts need less precision.
RATING_TOLERANCE = 0.001
FORECAST_TOLERANCE = 0.02

# Bounds on the estimated prior weight. The upper bound means that teams barely differ in strength.
LIGHTEST_PRIOR, HEAVIEST_PRIOR = 1.0, 1_000.0

_NEGLIGIBLE_ERROR = 1e-9
_MAX_ITERATIONS = 1_000
_OPPONENT_PART_KEY = ["opponent", "part"]


def match_edges(
    matches: DataFrame, scores: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute the home team's ``edge`` in each played match between two different teams, ignoring penalties."""
    max_points = col("boardspersegment").cast("long") * MATCH_POINTS_PER_BOARD
    edges = (
        score_segments(pair_rooms(filter_counted_segment(scores)), settings)
        .where(max_points > 0)
        .select(
            *MATCH_KEY,
            (100 * (col("board_lead") + col("shift")) / max_points).alias("edge"),
        )
    )
    fixtures = matches.where(col("home_team_id") != col("visitor_team_id")).select(
        *MATCH_KEY, *FIXTURE_COLUMNS
    )
    return fixtures.join(edges, MATCH_KEY)


def fit_ratings(
    edges: DataFrame,
    prior_weight: float = PRIOR_WEIGHT,
    tolerance: float = RATING_TOLERANCE,
) -> DataFrame:
    """Fit each team's ``rating`` and count its ``rated_matches``.

    The normal equations are solved by the conjugate gradient method, preconditioned by each team's match count.
    With the Chronopoulos-Gear (1989) variant, an iteration needs one join, one aggregation and a few sums,
    which are collected while its result is written. All vectors stay distributed.

    The system is diagonally dominant by ``prior_weight``, so the error of any rating is at most the
    largest residual divided by that weight. This bound is the stopping criterion.
    """
    with own_scratch(edges.sparkSession) as input_scratch:
        by_matchup = _expand_to_both_sides(edges).groupBy("team_id", "opponent")
        matchups = materialize(
            by_matchup.agg(count("*").alias("met"), F.sum("edge").alias("edge"))
        )
        # Salt teams with very many opponents, using one salt bucket per task-sized group of matchups.
        num_salts = ceil(count("*") / group_rows(edges.sparkSession)).alias("parts")
        aggregations = [
            F.sum("met").alias("rated_matches"),
            F.sum("edge").alias("residual"),
            num_salts,
        ]
        teams = materialize(matchups.groupBy("team_id").agg(*aggregations))

    # Shuffle and sort the matchups once. A lost executor's partitions are recomputed from the materialized table.
    salted_matchups = (
        join_lookup(
            matchups,
            teams.select(col("team_id").alias("opponent"), "parts"),
            ["opponent"],
        )
        .select(
            "team_id",
            "met",
            "opponent",
            pmod(xxhash64("team_id"), "parts").alias("part"),
        )
        .repartition(*_OPPONENT_PART_KEY)
        .sortWithinPartitions(_OPPONENT_PART_KEY)
        .persist()
    )
    try:
        return _solve_conjugate_gradient(
            teams, salted_matchups, prior_weight, tolerance
        )
    finally:
        salted_matchups.unpersist()
        input_scratch.remove()


def _solve_conjugate_gradient(
    teams: DataFrame, matchups: DataFrame, prior_weight: float, tolerance: float
) -> DataFrame:
    """Run the iterations for :func:`fit_ratings`. Each deletes the previous iteration's scratch table."""
    state = teams.withColumns(
        {"rating": lit(AVERAGE_RATING), "direction": lit(0.0), "effect": lit(0.0)}
    )
    residual = col("residual")
    precond_residual = residual / (col("rated_matches") + prior_weight)
    precond_matvec = residual - col("pull")
    sums = [F.sum(name).alias(name) for name in (*state.columns[1:], "pull")]
    metric_exprs = {
        "progress": F.sum(precond_residual * residual),
        "curvature": F.sum(precond_residual * precond_matvec),
        "error": F.max(F.abs(residual)) / prior_weight,
        "lowest": F.min(F.abs("rating")),
    }
    exploded_salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")

    prev_gamma = alpha = prev_scratch = None
    for _ in range(_MAX_ITERATIONS):
        salted_residuals = state.select(
            col("team_id").alias("opponent"),
            precond_residual.alias("nudge"),
            exploded_salt,
        )
        contributions = matchups.join(salted_residuals, _OPPONENT_PART_KEY).selectExpr(
            "team_id", "met * nudge AS pull"
        )
        with own_scratch(teams.sparkSession) as scratch:
            state, metrics = materialize_measuring(
                state.unionByName(contributions, allowMissingColumns=True)
                .groupBy("team_id")
                .agg(*sums),
                **metric_exprs,
            )
        if prev_scratch:
            prev_scratch.remove()
        prev_scratch = scratch

        error = metrics["error"] or 0.0
        gamma = metrics["progress"]
        if error <= _NEGLIGIBLE_ERROR or error <= tolerance * (
            metrics["lowest"] - error
        ):
            return state.select("team_id", "rated_matches", "rating")

        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (
            metrics["curvature"] - (beta * gamma / alpha if alpha else 0.0)
        )
        prev_gamma = gamma
        direction = precond_residual + col("direction") * beta
        direction_matvec = precond_matvec + col("effect") * beta
        state = state.withColumns(
            {
                "rating": col("rating") + direction * alpha,
                "residual": residual - direction_matvec * alpha,
                "direction": direction,
                "effect": direction_matvec,
            }
        ).drop("pull")
    raise RuntimeError(f"the ratings did not settle in {_MAX_ITERATIONS} passes")


def estimate_prior_weight(edges: DataFrame) -> float:
    """Estimate the best prior weight for forecasting: the ratio of noise variance to team strength variance.

    Two results of the same team have only its strength in common, so their mean product estimates the
    strength variance. The noise variance is the edge variance minus both teams' strength variances.
    """
    edge, match_count = col("edge"), col("played")
    strength_variance, edge_variance = (
        _expand_to_both_sides(edges)
        .groupBy("team_id")
        .agg(
            count("*").alias("played"),
            F.sum(edge).alias("total"),
            F.sum(edge * edge).alias("squares"),
        )
        .where(match_count > 1)
        .agg(
            F.sum((col("total") ** 2 - col("squares")) / (match_count - 1))
            / F.sum(match_count),
            F.sum("squares") / F.sum(match_count),
        )
        .first()
    )
    if strength_variance is None or strength_variance <= 0:
        return HEAVIEST_PRIOR
    return min(
        max(
            (edge_variance - 2 * strength_variance) / strength_variance, LIGHTEST_PRIOR
        ),
        HEAVIEST_PRIOR,
    )


def forecast_edges(edges: DataFrame, learn_before: datetime) -> DataFrame:
    """Train on matches before ``learn_before`` and return the actual and predicted edges of those from then on.

    A team without history defaults to the average rating.
    """
    edges = materialize(edges)
    is_training = col("starts_at") < timestamp_literal(learn_before)
    training_edges = edges.where(is_training)
    ratings = fit_ratings(
        training_edges, estimate_prior_weight(training_edges), FORECAST_TOLERANCE
    )

    def get_side_ratings(side: str) -> DataFrame:
        return ratings.select(
            col("team_id").alias(f"{side}_team_id"), col("rating").alias(side)
        )

    return (
        edges.where(~is_training)
        .transform(join_lookup, get_side_ratings("home"), ["home_team_id"], "left")
        .transform(
            join_lookup, get_side_ratings("visitor"), ["visitor_team_id"], "left"
        )
        .fillna(AVERAGE_RATING, ["home", "visitor"])
        .select(
            *MATCH_KEY, "edge", (col("home") - col("visitor")).alias("predicted_edge")
        )
    )


def _expand_to_both_sides(edges: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team, negating the edge for the visitor."""
    return edges.selectExpr(
        "stack(2, home_team_id, visitor_team_id, edge, visitor_team_id, home_team_id, -edge)"
        " AS (team_id, opponent, edge)"
    )
