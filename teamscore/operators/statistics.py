"""Approximate archive-wide statistics, computed from fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from teamscore.functions.clock import millis_between, utc_date
from teamscore.functions.scoring import balance_ratio

RATIO_PERCENTILES = (10, 25, 50, 75, 90, 99)
DELAY_PERCENTILES = (50, 90, 95, 99)

# Each reported percentile is an observed value with a rank error of at most 1/2000 of the group size.
PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def balance_ratio_quantiles(segments: DataFrame) -> DataFrame:
    """Compute percentiles of the absolute balance difference divided by the larger balance, by segment length."""
    ratio = F.abs(balance_ratio(col("h_saldo"), col("v_saldo")))
    return (
        segments.groupBy("boardspersegment")
        .agg(
            count("*").alias("segments"),
            _approx_percentile_map(ratio, RATIO_PERCENTILES).alias("ratios"),
        )
        .select("*", explode("ratios").alias("percentile", "ratio"))
        .select("boardspersegment", "percentile", "segments", "ratio")
    )


def feed_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute entry-to-arrival latency percentiles by UTC arrival month. Events with clock skew are included."""
    return (
        events.where(isnotnull("entered_at"))
        .select(
            "seq",
            trunc(utc_date("received_at"), "month").alias("month_start"),
            millis_between("entered_at", "received_at").alias("delay"),
        )
        .distinct()
        .groupBy("month_start")
        .agg(
            count("*").alias("event_count"),
            F.max("delay").alias("max_delay_ms"),
            _approx_percentile_map(col("delay"), DELAY_PERCENTILES).alias("delays"),
        )
        .select("*", explode("delays").alias("percentile", "delay_ms"))
        .select("month_start", "percentile", "event_count", "max_delay_ms", "delay_ms")
    )


def active_team_counts(matches: DataFrame) -> DataFrame:
    """Return exact appearance counts and approximate distinct team counts per UTC month, per year and overall.

    Only the monthly sketches are built from the matches. Yearly and overall estimates merge those sketches.
    """
    monthly_sketches = (
        matches.where(isnotnull("starts_at"))
        .select(
            trunc(utc_date("starts_at"), "month").alias("month"),
            explode(array("home_team_id", "visitor_team_id")).alias("team_id"),
        )
        .where(isnotnull("team_id"))
        .groupBy("month")
        .agg(
            count("*").alias("appearances"),
            hll_sketch_agg("team_id", SKETCH_BITS).alias("teams"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("appearances").alias("appearances"),
            hll_sketch_estimate(hll_union_agg("teams")).alias("active_teams"),
        )
    )


def _approx_percentile_map(value: Column, percentiles: tuple[int, ...]) -> Column:
    """Build an aggregate expression that maps each percentile to its approximate value."""
    values = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return map_from_arrays(lit(list(percentiles)), values)
