"""Tests that snapshot tables can be queried by name in Spark SQL, including after upserts."""

import uuid
from pathlib import Path

import pytest

from teamscore.keys import MATCH_KEY
from teamscore.plans import rescoring
from teamscore.plans.shared_archive import inspect_snapshot
from teamscore.sources.catalog import create_temp_views, register_tables
from teamscore.sources.snapshots import Snapshot, SnapshotError, publish, publishing
from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    append_rows,
    change,
    frame,
    match,
    make_opening_ledger_row,
    make_board_scores,
    make_settings,
    upload,
    write_archive,
)


@pytest.fixture
def database():
    return f"results_{uuid.uuid4().hex}"


def test_views_and_tables_stay_pinned_to_snapshot_until_reregistered(
    spark, tmp_path, database
):
    def make_ledger_df(*table_numbers, amount=1.0):
        return frame(
            spark,
            "opening_ledger",
            [make_opening_ledger_row(amount, tabl=tabl) for tabl in table_numbers],
        )

    def register_latest_snapshot():
        create_temp_views(Snapshot(session, out), prefix="my_")
        register_tables(Snapshot(spark, out), database)

    def query_totals():
        names = ("my_ledger", f"{database}.ledger")
        return {
            tuple(session.sql(f"SELECT count(*), sum(h_adj) FROM {name}").first())
            for name in names
        }

    session = spark.newSession()
    out = str(tmp_path / "director's results")
    publish(make_ledger_df(*range(40)), out, "ledger")
    register_latest_snapshot()
    with publishing(spark, out) as draft:
        draft.upsert(
            "ledger",
            make_ledger_df(0, 50, amount=100.0),
            MATCH_KEY,
            replacing=make_ledger_df(1, 2, 3),
        )
        draft.upsert("ledger", make_ledger_df(0, amount=1000.0), MATCH_KEY)
    assert len(draft.folders()["ledger"]) == 3 and query_totals() == {(40, 40)}

    register_latest_snapshot()
    assert query_totals() == {(38, 1136)}
    assert_same_rows(
        spark.newSession().table(f"{database}.ledger"), draft.read("ledger")
    )


def test_register_tables_does_not_overwrite_unrelated_table(spark, out, database):
    publish(spark.range(1), out, "ledger")
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(5).write.saveAsTable(f"{database}.ledger")
    with pytest.raises(SnapshotError, match="already has another"):
        register_tables(Snapshot(spark, out), database)
    assert spark.table(f"{database}.ledger").count() == 5


def test_new_session_inspects_partially_rescored_snapshot_without_modifying_it(
    spark, root, out
):
    keys = [dict(tournament_id=tournament_id) for tournament_id in range(1, 21)]
    archive = write_archive(
        root,
        tournament_settings=[make_settings(**key) for key in keys],
        team_matches=[match(**key) for key in keys],
        scores=[row for key in keys for row in make_board_scores((500, 450), **key)],
    )
    rescoring.rescore_archive(spark, archive, out)
    sheets = [upload(1, "1,1,1,1,1,A+,1"), upload(2, "1,1,1,1,2,0,1", tournament_id=2)]
    append_rows(root, correction_uploads=sheets, match_changes=[change(1, 0, -0.5)])
    rescoring.rescore_tournaments(spark, archive, out)

    files_before = sorted(Path(out).rglob("*"))
    assert values(inspect_snapshot(spark.newSession(), "no archive is needed", out))[
        :3
    ] == [
        (1, 1, 1, 0, 0, None, None, None, None, None, None, -0.5, 0, -0.5, 0),
        (2, 1, 1, 1, 1, 1, 500, 0, 2, 3, -3, None, None, 3, -3),
        (3, 1, 1, 1, 1, 1, 500, 450, 1, 2, -2, None, None, 2, -2),
    ]
    assert sorted(Path(out).rglob("*")) == files_before
