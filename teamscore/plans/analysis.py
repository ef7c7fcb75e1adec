"""Analysis jobs for appeals, rule makers and terminal operators."""

from pyspark.sql import DataFrame, SparkSession

from teamscore.operators import field, pools, statistics, what_if
from teamscore.operators.boards import pair_rooms
from teamscore.plans.audit import scored_segments
from teamscore.sources.archive import Source, load_table, load_tables


def field_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each score with all others on the same deal and flag possible sign errors."""
    return field.field_comparison(load_table(spark, source, "scores"))


def decisive_boards(spark: SparkSession, source: Source) -> DataFrame:
    """Find the boards whose cancellation would change a match outcome, for use in appeals."""
    tables = load_tables(spark, source, "scores", "tournament_settings")
    return what_if.decisive_boards(tables.scores, tables.tournament_settings)


def mode_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Find the matches whose result differs between BAM and IMP mode."""
    return what_if.mode_disagreements(*_load_pairs_and_settings(spark, source))


def rule_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the outcomes that would change under alternative tie margins and balance thresholds."""
    return what_if.rule_sensitivity(*_load_pairs_and_settings(spark, source))


def balance_tier_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize balance tier counts and how often the balance overturns the board lead, by mode and match length."""
    return what_if.balance_tier_summary(scored_segments(spark, source))


def balance_ratio_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate balance ratio percentiles, to assess whether the thresholds suit each match length."""
    return statistics.balance_ratio_quantiles(scored_segments(spark, source))


def feed_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of score feed latency, to decide how long results stay provisional."""
    return statistics.feed_delay_quantiles(load_table(spark, source, "score_events"))


def active_team_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct active teams per month, per year and across the archive."""
    return statistics.active_team_counts(load_table(spark, source, "team_matches"))


def team_pools(spark: SparkSession, source: Source) -> DataFrame:
    """Group teams into connected components of the match graph. Ratings are only comparable within a component."""
    tables = load_tables(spark, source, "team_matches", "teams")
    return pools.team_pools(tables.team_matches, tables.teams)


def _load_pairs_and_settings(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    tables = load_tables(spark, source, "scores", "tournament_settings")
    return pair_rooms(tables.scores), tables.tournament_settings
