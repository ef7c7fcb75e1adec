"""Skew-safe lag, lead and running sums over each key's history, ordered by ``seq``.

A normal-sized history is a single window partition. One that is too large for a task is split into chunks by
range partitioning. Windows then run within each chunk, and a one-row summary per chunk propagates their
state across chunk boundaries. Transformations built on :func:`with_previous`, :func:`with_next` and
:func:`with_running_sums` and run by :func:`transform_ordered_log` return the same rows either way.

``seq`` can be any orderable type, including a struct. Null ``seq`` values sort last.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from teamscore.skew.groups import find_large_groups, group_rows, spread
from teamscore.sources.scratch import materialize

# Maximum number of chunks. Beyond this, chunks grow instead, so that a key's chunk summaries fit in one task.
MAX_STRETCHES = 100_000

# Chunk ID, present only on the rows of skewed keys.
_CHUNK_COLUMN = "_stretch"


def transform_ordered_log(
    log: DataFrame,
    key: list[str],
    transform: Callable[[DataFrame], DataFrame],
    unique: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Deduplicate ``log`` on ``key`` and ``seq``, unless it is already ``unique``, and apply ``transform``.

    Non-skewed keys need a single shuffle, shared by deduplication and by all windows and aggregations
    over ``key`` or a finer-grained key. The task count scales with the log, so task size stays bounded.
    ``log`` is read more than once and should be materialized or cheap to recompute. Put expensive work, such as
    a join that adds columns or filters out keys, in ``prepare``, which runs after the log's size is measured.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows if unique else rows.dropDuplicates([*key, "seq"])

    large_groups = find_large_groups(log, key)
    row_count = log.count()
    log = prepare(log)
    if large_groups is None:
        return transform(deduplicate(spread(log, key, row_count)))
    non_skewed_df = deduplicate(spread(large_groups.outside(log), key, row_count))
    num_chunks = min(
        math.ceil(large_groups.rows / group_rows(log.sparkSession)), MAX_STRETCHES
    )
    skewed_df = deduplicate(large_groups.inside(log)).repartitionByRange(
        num_chunks, *key, asc_nulls_last("seq")
    )
    chunked_df = materialize(skewed_df.withColumn(_CHUNK_COLUMN, spark_partition_id()))
    return transform(non_skewed_df).unionByName(
        transform(chunked_df).drop(_CHUNK_COLUMN)
    )


def with_previous(rows: DataFrame, key: list[str], **columns: str) -> DataFrame:
    """Add a lag column for each ``output_name=source_column`` argument; null in each key's first row."""
    return _with_neighbour(rows, key, columns, backwards=False)


def with_next(rows: DataFrame, key: list[str], **columns: str) -> DataFrame:
    """Add a lead column for each ``output_name=source_column`` argument; null in each key's last row."""
    return _with_neighbour(rows, key, columns, backwards=True)


def with_running_sums(rows: DataFrame, key: list[str], **amounts: Column) -> DataFrame:
    """Add a per-key running sum, including the current row, for each ``output_name=amount`` argument.

    Amounts must be non-null and of an exact numeric type.
    """
    is_chunked = _CHUNK_COLUMN in rows.columns
    partition_cols = [*key, _CHUNK_COLUMN] if is_chunked else key
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(asc_nulls_last("seq"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(amount).over(window) for name, amount in amounts.items()
    }
    if not is_chunked:
        return rows.withColumns(running_sums)

    offset_window = (
        Window.partitionBy(key)
        .orderBy(_CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        rows.groupBy(partition_cols)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_cols,
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in amounts)
            ).alias("_carried"),
        )
    )
    totals = {
        name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in amounts
    }
    return materialize(
        rows.withColumns(running_sums)
        .join(offsets_df, partition_cols)
        .withColumns(totals)
        .drop("_carried")
    )


def _with_neighbour(
    rows: DataFrame, key: list[str], columns: dict[str, str], backwards: bool
) -> DataFrame:
    sort_order = desc_nulls_first if backwards else asc_nulls_last
    is_chunked = _CHUNK_COLUMN in rows.columns
    partition_cols = [*key, _CHUNK_COLUMN] if is_chunked else key
    window = Window.partitionBy(partition_cols).orderBy(sort_order("seq"))
    lag_cols = {name: F.lag(column).over(window) for name, column in columns.items()}
    if not is_chunked:
        return rows.withColumns(lag_cols)

    values = struct(*(col(column).alias(name) for name, column in columns.items()))
    sort_key = struct(isnull("seq"), "seq")
    boundary_values = (
        min_by(values, sort_key) if backwards else max_by(values, sort_key)
    )
    boundaries_df = (
        rows.groupBy(partition_cols)
        .agg(boundary_values.alias("_carried"))
        .withColumn(
            "_carried",
            F.lag("_carried").over(
                Window.partitionBy(key).orderBy(sort_order(_CHUNK_COLUMN))
            ),
        )
    )
    is_chunk_start = row_number().over(window) == 1
    output_cols = {
        name: when(is_chunk_start, col(f"_carried.{name}")).otherwise(lag)
        for name, lag in lag_cols.items()
    }
    return materialize(
        rows.join(boundaries_df, partition_cols)
        .withColumns(output_cols)
        .drop("_carried")
    )
