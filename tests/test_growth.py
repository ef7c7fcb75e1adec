"""Tests that partition sizes stay bounded as tables grow and plans avoid unnecessary shuffles and broadcasts."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from teamscore.keys import MATCH_KEY, SLOT_KEY, TOURNAMENT_KEY
from teamscore.operators import amendments, differences, history
from teamscore.plans import ingest, published, rescoring
from teamscore.skew import groups
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import Snapshot, publish, publishing
from teamscore.streaming import monitoring
from tests.support.compare import assert_same_rows, values
from tests.support.faults import session_settings
from tests.support.rows import frame, make_settings
from tests.support.work import written_plans

TASK_ROWS = 200


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, {"spark.teamscore.maxTaskRows": str(TASK_ROWS)}):
        yield


@pytest.fixture
def events(spark):
    """Generate one event per slot for 400 matches of four boards each."""
    events_df = spark.range(3200, numPartitions=2).selectExpr(
        "id div 800 + 1 AS tournament_id",
        "1 AS rnd",
        "1 AS segment",
        "int(id div 8 % 100) AS tabl",
        "int(id div 2 % 4 + 1) AS board",
        "int(id % 2 + 1) AS room",
        "id AS seq",
        "int(id % 7 * 50) AS score",
        "1 AS mecz",
        "timestamp_seconds(id * 90) AS entered_at",
        "timestamp_seconds(id * 90 + 1) AS received_at",
    )
    return events_df.localCheckpoint()


@pytest.fixture
def few_broadcasts(monkeypatch):
    monkeypatch.setattr(groups, "MOST_BROADCAST_KEYS", 3)


@pytest.fixture
def odd_scores(spark):
    """Generate scores whose slot keys cover block boundaries, integer limits and nulls."""
    boundary_values = [None, -(2**31), -1, 0, 1, 3, 4, 16, 17, 2**31 - 1]
    slots = [
        (1, 1, 1, table, board, room)
        for table in (None, 1)
        for board in boundary_values
        for room in boundary_values
    ]
    rows = [(*slot, index, 1) for index, slot in enumerate(slots)]
    return spark.createDataFrame(rows, frame(spark, "scores", []).schema).coalesce(2)


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.usefixtures("small_tasks")
def test_score_versions_have_bounded_partition_size(events):
    versions = history.score_versions(events)
    assert versions.count() == 3200
    assert get_max_partition_size(versions) <= 2 * TASK_ROWS


@pytest.mark.usefixtures("small_tasks")
def test_timelines_have_bounded_partition_size_without_auto_broadcast(spark, events):
    settings = frame(
        spark,
        "tournament_settings",
        [make_settings(tournament_id=tournament_id) for tournament_id in (1, 2, 3)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        timeline = history.match_timeline(events, settings)
        assert timeline.count() == 2400
        assert get_max_partition_size(timeline) <= 2 * TASK_ROWS


@pytest.mark.usefixtures("small_tasks", "few_broadcasts")
def test_large_amendment_batch_keeps_scores_partitioned_by_match(spark, events):
    def count_match_partition_pairs(df):
        return df.select(*MATCH_KEY, spark_partition_id()).distinct().count()

    feed_amendments = amendments.to_amendments(
        events.where("tabl < 50"), amendments.FEED
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_scale_conf):
        assert (
            count_match_partition_pairs(
                amendments.deduplicate_by_source_priority(
                    feed_amendments, feed_amendments
                )
            )
            == 200
        )
        assert (
            count_match_partition_pairs(
                amendments.upsert_scores(
                    events.select(*SLOT_KEY, "score", "mecz"), feed_amendments, 1600
                )
            )
            == 400
        )


@pytest.mark.usefixtures("few_broadcasts")
def test_large_upsert_replaces_only_matching_slots(odd_scores):
    scores = odd_scores.union(odd_scores)
    updates = odd_scores.where("score % 3 = 0").withColumn("mecz", lit(0))
    assert_same_rows(
        amendments.upsert_scores(scores, updates, 67),
        scores.join(updates, SLOT_KEY, "left_anti").union(updates),
    )


def test_replacing_tournaments_does_not_shuffle_published_scores(spark, events, out):
    publish(events, out, "scores")
    selection = KeySelection.of(events.where("tournament_id > 2"), TOURNAMENT_KEY)
    new_scores = events.where("tournament_id > 2 AND tabl > 0").withColumn(
        "score", lit(10)
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        with publishing(spark, out) as draft:
            published.store(draft, "scores", new_scores, selection)
    assert "Exchange hashpartitioning" not in plans[-1]
    assert len(draft.folders()["scores"]) == 1
    assert_same_rows(
        draft.read("scores"), events.where("tournament_id <= 2").union(new_scores)
    )


@pytest.mark.usefixtures("few_broadcasts")
def test_slot_lineage_does_not_shuffle_by_slot_key(odd_scores):
    scores = odd_scores.union(odd_scores).where("score % 5 > 0")
    feed_amendments = amendments.to_amendments(
        odd_scores.where("score % 3 = 0").withColumn("seq", col("score")),
        amendments.FEED,
    )
    lineage = amendments.get_slot_lineage(scores, feed_amendments)
    with written_plans() as plans:
        lineage.write.save(format="noop", mode="append")
    assert not re.search(r"hashpartitioning\(.* room#", plans[0])
    expected = (
        scores.select(SLOT_KEY)
        .distinct()
        .join(feed_amendments, SLOT_KEY, "left")
        .fillna(amendments.STORED, "source")
    )
    assert_same_rows(lineage, expected.select(lineage.columns))
    assert_same_rows(
        amendments.get_slot_lineage(scores, None).select(SLOT_KEY),
        scores.select(SLOT_KEY).distinct(),
    )


@pytest.mark.usefixtures("small_tasks")
def test_table_diff_has_bounded_partition_size(spark, events):
    differing_keys = differences.find_differing_keys(
        events, events.withColumn("mecz", lit(0)), SLOT_KEY
    )
    assert differing_keys.count() == 3200
    assert get_max_partition_size(differing_keys) <= TASK_ROWS

    duplicates = events.where("seq = 8").crossJoin(spark.range(500).select())
    with session_settings(spark, {groups.GROUP_ROWS_SETTING: "100"}):
        differing_keys = differences.find_differing_keys(
            events.union(duplicates), events.where("seq > 0"), MATCH_KEY
        )
        assert values(differing_keys) == [(1, 1, 0), (1, 1, 1)]


@pytest.mark.usefixtures("few_broadcasts")
def test_large_key_selection_filters_rows_before_shuffle(spark, events):
    expected = events.where("tabl % 9 = 0")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        selected = KeySelection.of(expected, MATCH_KEY).rows_of(events)
        selected.write.save(format="noop", mode="append")
    [semi_join_plan] = [plan for plan in plans if "LeftSemi" in plan]
    assert (
        re.findall(
            "Exchange|BroadcastHashJoin",
            semi_join_plan.partition("Scan ExistingRDD")[0],
        )[-1]
        == "BroadcastHashJoin"
    )
    assert_same_rows(selected.select(events.columns), expected)


@pytest.mark.usefixtures("few_broadcasts")
@pytest.mark.parametrize("job", [ingest.apply_paper_sheets, ingest.consolidate_scores])
def test_paper_and_feed_upserts_do_not_sort_stored_scores(spark, messy_archive, job):
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, large_scale_conf), written_plans() as plans:
        job(spark, messy_archive)
    score_scan_plans = [plan for plan in plans if "/scores.parquet" in plan]
    assert score_scan_plans and not any("Sort" in plan for plan in score_scan_plans)


@pytest.mark.usefixtures("small_tasks")
def test_entry_backlog_is_aggregated_with_bounded_partition_size(
    spark, events, root, out
):
    events.union(events.where("seq < 100")).write.parquet(
        str(root / "score_events.parquet")
    )
    activity = monitoring.entry_activity_stream(spark, str(root), out)
    assert values(activity, "event_count") == [(10,)] * 320
    counted_events = (
        Snapshot(spark, out)
        .read(monitoring.COUNTED_EVENTS)
        .withColumn("event_count", lit(1))
    )
    for df in (counted_events, activity):
        events_per_file = df.groupBy(input_file_name()).agg(
            F.sum("event_count").alias("events")
        )
        assert max(values(events_per_file, "events")) <= (2 * TASK_ROWS,)


@pytest.mark.usefixtures("few_broadcasts")
def test_reapplying_large_ledger_does_not_broadcast_match_keys(spark, messy_archive):
    with written_plans() as plans:
        rescoring.reapply_ledger(spark, messy_archive).write.save(
            format="noop", mode="append"
        )
    assert not re.findall(
        r"BroadcastHashJoin \[tournament_id#\w+, rnd#.*", "\n".join(plans)
    )
