"""Running totals over groups that are too large for a single window partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct


def prefix_sums(
    df: DataFrame,
    group: list[str],
    bucket: Column,
    order: list[Column],
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its exclusive prefix sum within the group.

    Rows are ordered by ``bucket``, then by ``order``. One window runs within each bucket and another over
    the bucket totals, so a window partition holds at most one bucket's rows or one row per bucket. The
    group columns and the bucket must not be null.
    """
    bucket_key = [*group, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    totals = bucketed.groupBy(bucket_key).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )

    def sum_preceding(
        value: Column, partition_cols: list[str], *order_cols: Column
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    bucket_offsets = struct(
        *(
            sum_preceding(col(name), group, col("_bucket")).alias(name)
            for name in values
        )
    )
    sums = [
        (col("_carried")[name] + sum_preceding(value, bucket_key, *order)).alias(name)
        for name, value in values.items()
    ]
    return bucketed.join(
        totals.select(*bucket_key, bucket_offsets.alias("_carried")), bucket_key
    ).select(*df.columns, *sums)
