"""Aggregate match results into team totals and rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from teamscore.functions.clock import utc_date
from teamscore.functions.points import (
    from_decimal_points,
    to_decimal_points,
    overflow_points,
    subtract_points,
    sum_points,
)
from teamscore.keys import ENTRANT_KEY, MATCH_KEY, ROUND_KEY, TOURNAMENT_KEY
from teamscore.skew.histories import transform_ordered_log, with_running_sums
from teamscore.skew.joins import join_lookup, semi_join
from teamscore.skew.ranking import with_ranks
from teamscore.sources.scratch import materialize

SEASON_KEY = ["team_id", "season"]


def unpivot_match_sides(results: DataFrame) -> DataFrame:
    """Unpivot match results to one row per side, with points for and against. Sides without a team are dropped."""

    def build_side_struct(team_col: str, side: str, opponent_side: str) -> Column:
        return struct(
            col(team_col).alias("team_id"),
            lit(side == "v").alias("visiting"),
            col(f"{side}_vp").alias("vp_for"),
            col(f"{opponent_side}_vp").alias("vp_against"),
            col(f"{side}_manual").alias("manual_vp"),
        )

    sides = array(
        build_side_struct("home_team_id", "h", "v"),
        build_side_struct("visitor_team_id", "v", "h"),
    )
    return results.select(
        *MATCH_KEY, "starts_at", "paired_boards", inline(sides)
    ).where(isnotnull("team_id"))


def aggregate_team_totals(results: DataFrame) -> DataFrame:
    """Aggregate results by tournament and team. Only played matches count as wins, draws or losses."""
    margin = when(col("paired_boards") > 0, col("vp_for") - col("vp_against"))
    return (
        unpivot_match_sides(results)
        .groupBy(ENTRANT_KEY)
        .agg(
            count("*").alias("appearances"),
            count_if(margin > 0).alias("wins"),
            count_if(margin == 0).alias("draws"),
            count_if(margin < 0).alias("losses"),
            sum_points("vp_for").alias("total_vp"),
            sum_points("manual_vp").alias("manual_vp"),
        )
    )


def compute_team_credits(results: DataFrame, sign: int = 1) -> DataFrame:
    """Return each team's ``appearances`` and ``total_vp`` deltas per played match. Use ``sign=-1`` to retract them."""
    return unpivot_match_sides(results.where(col("paired_boards") > 0)).select(
        *ENTRANT_KEY,
        lit(sign).alias("appearances"),
        (col("vp_for") * sign).alias("total_vp"),
    )


def sum_credits(credits: DataFrame) -> DataFrame:
    """Sum credits by tournament and team, dropping teams whose appearances were all retracted."""
    return (
        credits.groupBy(ENTRANT_KEY)
        .agg(
            F.sum("appearances").alias("appearances"),
            sum_points("total_vp").alias("total_vp"),
        )
        .where(col("appearances") > 0)
    )


def tournament_standings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's name, totals and rank per tournament. Tied teams share a rank."""
    return (
        with_ranks(aggregate_team_totals(results), TOURNAMENT_KEY, place="total_vp")
        .transform(
            join_lookup, teams.select("team_id", "team_name"), ["team_id"], "left"
        )
        .select(
            *ENTRANT_KEY,
            "team_name",
            "appearances",
            "wins",
            "draws",
            "losses",
            "total_vp",
            "place",
        )
    )


def break_ties(results: DataFrame) -> DataFrame:
    """Return tied teams with a ``final_place`` ranked by their head-to-head margin in played matches.

    Teams with equal margins, such as two that never played each other, still share their final place.
    """
    results = materialize(results)
    tie_key = [*TOURNAMENT_KEY, "place"]
    standings = with_ranks(
        aggregate_team_totals(results).select(*ENTRANT_KEY, "total_vp"),
        TOURNAMENT_KEY,
        place="total_vp",
    )
    tie_groups = (
        standings.groupBy(tie_key)
        .agg(count("*").alias("tied_teams"))
        .where(col("tied_teams") > 1)
    )
    tied_teams = materialize(join_lookup(standings, tie_groups, tie_key))

    def select_tied_teams(team_col: str) -> DataFrame:
        return tied_teams.select(*tie_key, col("team_id").alias(team_col))

    head_to_head = results.where(
        (col("paired_boards") > 0) & (col("home_team_id") != col("visitor_team_id"))
    )
    head_to_head = join_lookup(
        head_to_head,
        select_tied_teams("home_team_id"),
        [*TOURNAMENT_KEY, "home_team_id"],
    )
    head_to_head = semi_join(
        head_to_head,
        select_tied_teams("visitor_team_id"),
        [*tie_key, "visitor_team_id"],
    )
    agg_exprs = {
        "mutual_matches": count("*"),
        "mutual_margin": sum_points(col("vp_for") - col("vp_against")),
    }
    mutual_totals = (
        unpivot_match_sides(head_to_head)
        .groupBy(ENTRANT_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    ranked = with_ranks(
        tied_teams.join(mutual_totals, ENTRANT_KEY, "left").fillna(0, list(agg_exprs)),
        tie_key,
        in_tie="mutual_margin",
    )
    final_place = col("place") + col("in_tie") - 1
    return ranked.select(
        *ENTRANT_KEY,
        "total_vp",
        "place",
        "tied_teams",
        *agg_exprs,
        final_place.alias("final_place"),
    )


def penalty_impact(results: DataFrame) -> DataFrame:
    """Return the teams whose total or rank would differ without manual penalties and awards."""
    totals = aggregate_team_totals(results).withColumn(
        "earned_vp", subtract_points("total_vp", "manual_vp")
    )
    return (
        with_ranks(totals, TOURNAMENT_KEY, place="total_vp", place_without="earned_vp")
        .where((col("manual_vp") != 0) | (col("place") != col("place_without")))
        .select(*ENTRANT_KEY, "total_vp", "manual_vp", "place", "place_without")
    )


def standings_by_round(results: DataFrame) -> DataFrame:
    """Compute each team's running total and rank for every round from its first, including rounds it missed.

    Rows are forward-filled up to the team's next appearance, which avoids joining teams to all rounds. Window
    partitions here hold one row per round, regardless of how many tables a tournament has.
    """
    results = materialize(results)
    tournament_window = Window.partitionBy(TOURNAMENT_KEY)
    round_index = (
        results.select(ROUND_KEY)
        .distinct()
        .withColumns(
            {
                "turn": row_number().over(tournament_window.orderBy("rnd")),
                "turns": count("*").over(tournament_window),
            }
        )
    )
    agg_exprs = F.sum(to_decimal_points("vp_for")).alias("exact"), F.sum(
        overflow_points("vp_for")
    ).alias("oversized")
    round_totals = (
        unpivot_match_sides(results)
        .groupBy(*ENTRANT_KEY, "rnd")
        .agg(*agg_exprs, sum_points("vp_for").alias("amount"))
    )

    team_window = Window.partitionBy(ENTRANT_KEY).orderBy("rnd")
    last_turn = coalesce(lead("turn").over(team_window) - 1, col("turns").cast("int"))
    cumulative_window = team_window.rowsBetween(Window.unboundedPreceding, 0)
    running_total = from_decimal_points(F.sum("exact").over(cumulative_window)) + F.sum(
        "oversized"
    ).over(cumulative_window)
    forward_filled = (
        join_lookup(round_totals, round_index, ROUND_KEY)
        .withColumns({"total_vp": running_total, "last_turn": last_turn})
        .select(
            *ENTRANT_KEY,
            "amount",
            "total_vp",
            posexplode(sequence("turn", "last_turn")).alias("idle", "turn"),
        )
        .withColumn("round_vp", when(col("idle") == 0, col("amount")).otherwise(0.0))
    )
    totals = join_lookup(forward_filled, round_index, [*TOURNAMENT_KEY, "turn"]).select(
        *ROUND_KEY, "team_id", "round_vp", "total_vp"
    )
    places_gained = lag("place").over(team_window) - col("place")
    return with_ranks(totals, ROUND_KEY, place="total_vp").select(
        *totals.columns, "place", places_gained.alias("places_gained")
    )


def aggregate_season_totals(results: DataFrame) -> DataFrame:
    """Aggregate played matches by team and UTC year, including the longest winning streak.

    Streaks use a gaps-and-islands approach: wins with the same running count of non-wins form one streak.
    """
    is_win = col("vp_for") > col("vp_against")

    def aggregate_seasons(df: DataFrame) -> DataFrame:
        df = with_running_sums(df, SEASON_KEY, setbacks=(~is_win).cast("int"))
        df = with_running_sums(df, [*SEASON_KEY, "setbacks"], streak=is_win.cast("int"))
        return df.groupBy(SEASON_KEY).agg(
            count_distinct("seq.tournament_id").alias("tournaments"),
            count("*").alias("appearances"),
            F.sum("paired_boards").alias("boards"),
            sum_points("vp_for").alias("vp_for"),
            sum_points("vp_against").alias("vp_against"),
            count_if(is_win).alias("wins"),
            F.max("streak").alias("longest_streak"),
        )

    played_matches = materialize(
        results.where((col("paired_boards") > 0) & isnotnull("starts_at"))
    )
    appearance_log = unpivot_match_sides(played_matches).select(
        "team_id",
        year(utc_date("starts_at")).alias("season"),
        struct("starts_at", *MATCH_KEY, "visiting").alias("seq"),
        "paired_boards",
        "vp_for",
        "vp_against",
    )
    return transform_ordered_log(
        appearance_log, SEASON_KEY, aggregate_seasons, unique=True
    )
