"""Detect and handle skewed groups that are too large for a single task."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from teamscore.skew.joins import anti_join, join_lookup, semi_join, split_by_key_filter
from teamscore.sources.scratch import materialize, materialize_measuring

# Session config for the approximate maximum number of rows of one group that a single task processes.
GROUP_ROWS_SETTING = "spark.teamscore.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Session config for the approximate maximum number of rows, across all groups, that one task sorts or hashes.
TASK_ROWS_SETTING = "spark.teamscore.maxTaskRows"
DEFAULT_TASK_ROWS = 400_000

# Expected sample size for a group at the size threshold. The probability of missing a group of twice
# that size is below one in a trillion.
SAMPLES_PER_GROUP = 100

# Lookups with a known row count are broadcast up to this many rows, and shuffled above it.
MOST_BROADCAST_KEYS = 100_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LargeGroups:
    """The groups of a table that are too large for one task: their ``keys``, ``count`` and estimated total ``rows``."""

    keys: DataFrame
    count: int
    rows: int

    def outside(self, table: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a large group."""
        return anti_join(table, self.to_every_task(self.keys), self.keys.columns)

    def inside(self, table: DataFrame) -> DataFrame:
        """Return the rows that belong to a large group."""
        return semi_join(table, self.to_every_task(self.keys), self.keys.columns)

    def to_every_task(self, lookup: DataFrame) -> DataFrame:
        """Broadcast a lookup with at most one row per large group, if the group count is within the broadcast limit."""
        return broadcast(lookup) if self.count <= MOST_BROADCAST_KEYS else lookup


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered large."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def spread(rows: DataFrame, key: list[str], count: int) -> DataFrame:
    """Repartition about ``count`` rows by a non-skewed key, so that each partition fits in a task's memory.

    Adaptive execution sizes partitions by compressed bytes, and would put millions of these narrow rows in each.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(count / get_max_task_rows(spark))
    if num_partitions <= 1:
        return rows.repartition(*key)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )


def find_large_groups(
    rows: DataFrame, key: list[str], sizes: DataFrame | None = None
) -> LargeGroups | None:
    """Find the large groups, if any, by sampling the key columns with minimal shuffling.

    The estimate only determines the execution strategy for each group and does not affect results.
    Pass ``sizes``, a materialized ``count`` of rows per key, to skip the scan.
    """
    threshold = group_rows(rows.sparkSession)
    fraction = min(SAMPLES_PER_GROUP / threshold, 1.0) if sizes is None else 1.0
    key_counts = (
        rows.select(key).sample(fraction, seed=0).groupBy(key).count()
        if sizes is None
        else sizes
    )
    hot_keys = key_counts.where(col("count") > threshold * fraction)
    if hot_keys.isEmpty():
        return None
    hot_keys, metrics = materialize_measuring(
        hot_keys, groups=F.count("*"), probes=F.sum("count")
    )
    # Unmaterialized input can be sampled differently when re-evaluated, leaving no groups and a null sum.
    large_groups = LargeGroups(
        hot_keys.select(key),
        metrics["groups"],
        round((metrics["probes"] or 1) / fraction),
    )
    logger.info(
        "splitting %d large groups by %s, with about %d rows",
        large_groups.count,
        key,
        large_groups.rows,
    )
    return large_groups


def join_skewed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`join_lookup`, handling skew in a stored table that may contain any number of duplicates.

    Adaptive execution misses skew caused by duplicates, because it measures bytes and they compress very well.
    Large groups are therefore not shuffled: their few lookup rows are broadcast instead.
    If ``lookup_rows`` is within the broadcast limit, the whole lookup is broadcast and skew detection is skipped.
    If it is above the limit, a composite join key uses a shuffle hash join with bounded partitions, and only rows that
    may match are shuffled. Such keys compress so well that Spark would broadcast millions of them, and beyond
    that it would shuffle and sort all the rows.
    """

    def join_non_skewed(non_skewed: DataFrame) -> DataFrame:
        if lookup_rows is None or len(key) == 1:
            return join_lookup(non_skewed, lookup, key, how)
        candidates, unmatched = split_by_key_filter(non_skewed, lookup.select(key))
        joined = spread(candidates, key, lookup_rows).join(
            spread(lookup, key, lookup_rows).hint("shuffle_hash"), key, how
        )
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    if lookup_rows is not None and lookup_rows <= MOST_BROADCAST_KEYS:
        return rows.join(broadcast(lookup), key, how)
    large_groups = find_large_groups(rows, key, sizes)
    if large_groups is None:
        return join_non_skewed(rows)
    skewed_joined = join_lookup(
        large_groups.inside(rows),
        large_groups.to_every_task(large_groups.inside(lookup)),
        key,
        how,
    )
    return join_non_skewed(large_groups.outside(rows)).unionByName(skewed_joined)


def aggregate_in_bounded_tasks(
    rows: DataFrame, key: list[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a high-cardinality aggregation, grouped by ``key`` or a finer key, in tasks of bounded size.

    By default, Spark hashes a task's entire input before the shuffle and again after it. This partial aggregation
    only pays off for large groups. ``rows`` is read more than once and should be materialized or cheap to recompute.
    """
    row_count = rows.count()
    if row_count <= get_max_task_rows(rows.sparkSession):
        return aggregate(rows)
    large_groups = find_large_groups(rows, key)
    if large_groups is None:
        return aggregate(spread(rows, key, row_count))
    return aggregate(spread(large_groups.outside(rows), key, row_count)).unionByName(
        aggregate(large_groups.inside(rows))
    )


def with_group_totals(
    rows: DataFrame, key: list[str], large_groups: LargeGroups | None, **amounts: Column
) -> DataFrame:
    """Add a column for each keyword in ``amounts`` with the sum of its expression over the row's group.

    Non-skewed groups use a single window. ``large_groups`` are aggregated separately and their totals joined back.
    """
    window_totals = {
        name: F.sum(amount).over(Window.partitionBy(key))
        for name, amount in amounts.items()
    }
    if large_groups is None:
        return rows.withColumns(window_totals)
    rows = materialize(rows)
    totals = (
        large_groups.inside(rows)
        .groupBy(key)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )
    skewed_joined = join_lookup(
        large_groups.inside(rows), large_groups.to_every_task(totals), key
    )
    return (
        large_groups.outside(rows).withColumns(window_totals).unionByName(skewed_joined)
    )
