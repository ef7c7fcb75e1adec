"""Tests that hot keys are split across tasks and query plans avoid operators that do not scale."""

import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from teamscore.jobs import JOBS
from teamscore.operators.boards import aggregate_boards
from teamscore.skew import groups
from teamscore.skew.groups import find_large_groups, join_skewed_lookup
from teamscore.skew.histories import (
    transform_ordered_log,
    with_next,
    with_previous,
    with_running_sums,
)
from teamscore.skew.joins import join_lookup
from teamscore.skew.ranking import with_ranks
from teamscore.sources.archive import load_table
from tests.support.compare import assert_same_rows, values
from tests.support.faults import session_settings

GROUP_SIZES = {1: 1, 2: 5, 3: 6, 4: 120}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def histories():
    """Map each key to its ordered (seq, amount) rows. The last row of each key has a null seq."""
    rng = random.Random(3)
    return {
        key: [
            (seq, rng.randint(-3, 3)) for seq in [*range(2**60, 2**60 + size - 1), None]
        ]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def log(spark, histories):
    rows = [
        dict(key=key, seq=seq, amount=amount)
        for key, history in histories.items()
        for seq, amount in history
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1]))


@pytest.mark.usefixtures("tiny_tasks")
def test_isolates_groups_above_size_threshold(log):
    large_groups = find_large_groups(log, ["key"])
    assert values(large_groups.outside(log).groupBy("key").count()) == [(1, 1), (2, 5)]
    assert values(large_groups.inside(log).groupBy("key").count()) == [(3, 6), (4, 120)]
    assert (large_groups.count, large_groups.rows) == (2, 126)


def test_skewed_join_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(900_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    assert find_large_groups(df.where("key > 0"), ["key"]) is None
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_skewed_lookup(
            df, spark.range(1_000).toDF("key"), ["key"]
        ).withColumn("task", spark_partition_id())
        partition_counts = values(
            joined_df.where("key = 0").groupBy("task").count(), "count"
        )
    assert len(partition_counts) == 8
    assert sum(count for (count,) in partition_counts) == df.where("key = 0").count()


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("most_broadcast", [1, 2])
def test_large_groups_use_broadcast_join_only_within_key_limit(
    log, monkeypatch, plan_of, how, most_broadcast
):
    monkeypatch.setattr(groups, "MOST_BROADCAST_KEYS", most_broadcast)
    lookup_df = log.sparkSession.range(2, 4).selectExpr("id AS key", "-id AS value")
    joined_df = join_skewed_lookup(log, lookup_df, ["key"], how)
    assert_same_rows(joined_df, log.join(lookup_df, "key", how))
    assert ("Broadcast" in plan_of(joined_df)) == (most_broadcast == 2)


@pytest.mark.usefixtures("tiny_tasks")
def test_long_history_is_chunked_without_changing_window_results(log, histories):
    chunk_sizes = []

    def apply_windows(df):
        if "_stretch" in df.columns:
            chunk_sizes.extend(
                row["count"] for row in df.groupBy("_stretch").count().collect()
            )
        df = with_next(
            with_previous(df, ["key"], before="amount"), ["key"], after="amount"
        )
        return with_running_sums(df, ["key"], position=lit(1), total=col("amount"))

    expected = []
    for key, history in histories.items():
        amounts = [amount for _, amount in history]
        window_values = zip(
            [None, *amounts[:-1]],
            [*amounts[1:], None],
            accumulate(amounts),
            strict=True,
        )
        expected += [
            (key, position, *row) for position, row in enumerate(window_values, 1)
        ]

    result_df = transform_ordered_log(log.union(log), ["key"], apply_windows)
    assert values(result_df, "key", "position", "before", "after", "total") == expected
    assert max(chunk_sizes) <= 10


@pytest.mark.usefixtures("tiny_tasks")
def test_ranks_count_strictly_greater_values_for_any_group_size(log, histories):
    expected = [
        (key, amount, 1 + sum(other > amount for _, other in history))
        for key, history in histories.items()
        for _, amount in history
    ]
    assert values(
        with_ranks(log, ["key"], place="amount"), "key", "amount", "place"
    ) == sorted(expected)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_skew_join_applies_between_two_aggregations(spark, plan_of, how):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS x"
    )
    lookup_df = spark.range(1_000).groupBy((col("id") % 500).alias("key")).count()
    with session_settings(spark, scaled_down_conf):
        joined_df = join_lookup(df, lookup_df, ["key"], how).groupBy("key").max()
        assert len(joined_df.collect()) == (1_000 if how == "left" else 500)
        assert "skew=true" in plan_of(joined_df)


def test_equal_join_keys_of_different_types_match(spark):
    long_key_df = spark.range(3).selectExpr("id AS a", "id AS b")
    int_key_df = long_key_df.withColumn("a", col("a").cast("int"))
    assert (
        join_lookup(long_key_df, int_key_df, ["a"]).count()
        == join_lookup(int_key_df, long_key_df, ["a", "b"]).count()
        == 3
    )


def test_aggregate_boards_matches_plain_group_by(spark, messy_archive):
    scores_df = load_table(spark, messy_archive, "scores")
    key = ["tournament_id", "board"]
    aggregated_df = aggregate_boards(
        scores_df, key, entered=(F.count, col("score")), best=(F.max, col("score"))
    )
    assert_same_rows(
        aggregated_df,
        scores_df.groupBy(key).agg(
            F.count("score").alias("entered"), F.max("score").alias("best")
        ),
    )


def test_pair_rooms_pushes_down_filter_prunes_columns_and_shuffles_once(
    spark, sample_archive, plan_of
):
    plan = plan_of(JOBS["pair_rooms"](spark, sample_archive), "formatted")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "PushedFilters: [IsNotNull(score)]" in plan
    assert "mecz" not in plan


def test_rescore_preview_scans_scores_once_and_avoids_expensive_operators(
    spark, sample_archive, plan_of
):
    plan = plan_of(JOBS["rescore_preview"](spark, sample_archive), "formatted")
    assert plan.count("/scores.parquet") == 1
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|SortAggregate", plan
    )
