"""Tests for published tables, scratch tables and key range pruning."""

import math
import random
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error

from teamscore.sources import snapshots
from teamscore.sources.pruning import KeyRanges
from teamscore.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_folder,
    short_lived_scratch,
)
from teamscore.sources.snapshots import Snapshot, SnapshotError, publish, publishing
from tests.support.compare import assert_same_rows, values
from tests.support.faults import stopped_before_publishing
from tests.support.rows import (
    minutes_after_start,
    frame,
    match,
    make_opening_ledger_row,
)


def collect_ids(df):
    return [row[0] for row in values(df, "id")]


def test_tables_are_published_atomically_and_earlier_snapshots_stay_readable(
    spark, out
):
    publish(spark.range(1), out, "kept")
    publish(spark.range(2), out, "replaced")
    with publishing(spark, out) as draft:
        draft.replace("replaced", spark.range(3)).result()
        draft.append("log", spark.range(1))
        draft.append("log", spark.range(1))
        assert collect_ids(draft.read("log")) == [0, 0]
        assert collect_ids(Snapshot(spark, out).read("replaced")) == [0, 1]
        assert not Snapshot(spark, out).has("log")

    latest = Snapshot(spark, out)
    assert {name: latest.read(name).count() for name in latest.folders()} == {
        "kept": 1,
        "replaced": 3,
        "log": 2,
    }
    assert collect_ids(Snapshot(spark, out, version=2).read("replaced")) == [0, 1]


def test_unused_folders_excludes_retained_snapshots_and_in_progress_writes(spark, out):
    publish(spark.range(1), out, "kept")
    publish(spark.range(1), out, "replaced")
    with stopped_before_publishing():
        publish(spark.range(2), out, "replaced")
    publish(spark.range(3), out, "replaced")
    (Path(out) / "replaced" / "notes").mkdir()
    assert Snapshot(spark, out, version=2).unused_folders() == []

    with publishing(spark, out) as draft:
        draft.append("replaced", spark.range(1)).result()
        unused_folders = Snapshot(spark, out).unused_folders()
        assert len(unused_folders) == 2
        for folder in unused_folders:
            shutil.rmtree(folder)
    assert (collect_ids(draft.read("kept")), collect_ids(draft.read("replaced"))) == (
        [0],
        [0, 0, 1, 2],
    )


def test_background_write_failure_aborts_publish(spark, out):
    def write_failing_table(draft):
        draft.replace(
            "broken",
            spark.range(1).select(raise_error("no good").cast("int").alias("id")),
        )

    with pytest.raises(Exception, match="no good"), publishing(spark, out) as draft:
        draft.replace("sound", spark.range(1))
        draft.alongside(write_failing_table, draft)
    assert Snapshot(spark, out).version == 0


def test_later_commit_fails_on_concurrent_write(spark, out):
    with pytest.raises(SnapshotError, match="another job"), publishing(
        spark, out
    ) as draft:
        draft.replace("table", spark.range(1))
        publish(spark.range(2), out, "table")
    assert collect_ids(Snapshot(spark, out).read("table")) == [0, 1]


def test_missing_table_or_version_raises_snapshot_error(spark, out):
    with pytest.raises(SnapshotError, match="no published table ledger"):
        Snapshot(spark, out).read("ledger")
    with pytest.raises(SnapshotError, match="no snapshot 3"):
        Snapshot(spark, out, version=3)


@pytest.mark.parametrize("fold_share", [math.inf, 2])
def test_upserts_match_dict_semantics_across_compactions(
    spark, out, monkeypatch, fold_share
):
    monkeypatch.setattr(snapshots, "FOLD_SHARE", fold_share)
    monkeypatch.setattr(snapshots, "MERGE_EVERY", 3)
    rng = random.Random(2)

    def make_ledger_df(amounts_by_key):
        return frame(
            spark,
            "opening_ledger",
            [
                make_opening_ledger_row(x, tabl=key)
                for key, group in amounts_by_key.items()
                for x in group
            ],
        )

    expected = {key: [0] for key in range(6)}
    publish(make_ledger_df(expected), out, "table")
    for write_number in range(1, 12):
        # An empty group deletes its key.
        updates = {
            key: [write_number] * rng.randrange(3) for key in rng.sample(range(9), 3)
        }
        with publishing(spark, out) as draft:
            draft.upsert(
                "table",
                make_ledger_df(updates),
                ["tabl"],
                replacing=make_ledger_df(dict.fromkeys(updates, [0])),
            )
        expected |= updates
        actual = values(Snapshot(spark, out).read("table"), "tabl", "h_adj")
        assert actual == sorted(
            (key, amount) for key, group in expected.items() for amount in group
        )

    base_part, *delta_parts = draft.folders()["table"]
    assert ([base_part] == Snapshot(spark, out, version=1).folders()["table"]) == (
        fold_share == math.inf
    )
    assert (
        len(delta_parts) == 3 or fold_share < math.inf
    ), "nine writes in one part, and two more"


def test_heavily_upserted_table_is_compacted_and_read_without_join(spark, out):
    def upsert_and_check_for_join(df):
        with publishing(spark, out) as draft:
            draft.upsert("table", df, ["id"])
        return (
            "Join"
            in draft.read("table")._jdf.queryExecution().optimizedPlan().toString()
        )

    assert [
        upsert_and_check_for_join(spark.range(row_count))
        for row_count in (100, 0, 10, 10, 10)
    ] == [False, False, True, True, False]
    assert collect_ids(Snapshot(spark, out).read("table")) == list(range(100))


def test_upserted_table_rejects_different_key_and_appends(spark, out):
    with publishing(spark, out) as draft:
        draft.upsert("table", spark.range(1).withColumn("other", lit(1)), ["id"])
        with pytest.raises(ValueError, match="not by"):
            draft.upsert("table", draft.read("table"), ["other"])
        with pytest.raises(ValueError, match="cannot be appended"):
            draft.append("table", draft.read("table"))


def test_scratch_tables_use_shared_folder_and_short_lived_tables_are_deleted(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    retained_file = get_first_input_file(materialize(spark.range(1)))
    with short_lived_scratch(spark):
        temp_file = get_first_input_file(materialize(spark.range(1)))
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()
    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_CONF))
        for file in (retained_file, temp_file)
    )


def test_cluster_session_requires_configured_shared_folder():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(cluster_session)


def test_local_session_gets_stable_shared_folder_without_config_changes():
    local_session = Mock(
        conf={}, sparkContext=Mock(master="local[2]", getCheckpointDir=lambda: None)
    )
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    assert local_session.conf == {}


def test_key_ranges_cover_selected_keys_and_prune_wide_gaps(spark):
    def make_matches_df(keys):
        return frame(
            spark,
            "team_matches",
            [
                match(
                    tournament_id=tournament_id, starts_at=minutes_after_start(minutes)
                )
                for tournament_id, minutes in keys
            ],
        )

    selected_keys = [
        (-(2**63), 0),
        (1, 60),
        (1, 75),
        (3000, 0),
        (3300, 30),
        (3900, 0),
        (2**63 - 1, 0),
    ]
    excluded_keys = [(0, 60), (1, 45), (1, 90), (2000, 0), (3300, 45), (2**63 - 2, 0)]
    key_columns = ["tournament_id", "starts_at"]
    matches_df = make_matches_df(selected_keys + excluded_keys)

    assert_same_rows(
        KeyRanges(make_matches_df(selected_keys), key_columns).narrow(matches_df),
        make_matches_df(selected_keys),
    )
    assert (
        KeyRanges(make_matches_df(selected_keys), key_columns)
        .narrow(matches_df.drop("starts_at"))
        .count()
        == len(selected_keys) + 3
    )
    assert KeyRanges(make_matches_df([]), key_columns).narrow(matches_df).count() == 0
