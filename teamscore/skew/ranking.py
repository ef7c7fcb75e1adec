"""Skew-safe ranking that avoids sorting a large group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank

from teamscore.skew.groups import find_large_groups
from teamscore.skew.histories import transform_ordered_log, with_running_sums
from teamscore.skew.joins import join_lookup
from teamscore.sources.scratch import materialize


def with_ranks(df: DataFrame, group: list[str], **rank_by: str) -> DataFrame:
    """Add a descending rank within each group for each ``rank_column=value_column`` argument.

    A row's rank is 1 plus the number of rows in its group with a strictly greater value. Normal-sized groups
    use a window function. Large groups are counted by value, and ranks are derived from a running sum
    of those counts. Values must not be null.
    """
    df = materialize(df)
    window = Window.partitionBy(group)
    ranks = {
        rank_col: rank().over(window.orderBy(desc(value_col)))
        for rank_col, value_col in rank_by.items()
    }
    large_groups = find_large_groups(df, group)
    if large_groups is None:
        return df.withColumns(ranks)
    skewed_df = large_groups.inside(df)
    for rank_col, value_col in rank_by.items():
        skewed_df = join_lookup(
            skewed_df,
            _rank_distinct_values(large_groups.inside(df), group, value_col, rank_col),
            [*group, value_col],
        )
    return large_groups.outside(df).withColumns(ranks).unionByName(skewed_df)


def _rank_distinct_values(
    df: DataFrame, group: list[str], value_col: str, rank_col: str
) -> DataFrame:
    def compute_ranks(counts_df: DataFrame) -> DataFrame:
        counts_df = with_running_sums(counts_df, group, last_place=col("count"))
        return counts_df.select(
            *group,
            value_col,
            (col("last_place") - col("count") + 1).cast("int").alias(rank_col)
        )

    value_counts_df = (
        df.groupBy(*group, value_col).count().withColumn("seq", -col(value_col))
    )
    return transform_ordered_log(
        materialize(value_counts_df), group, compute_ranks, unique=True
    )
