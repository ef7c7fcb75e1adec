"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from teamscore import cli
from teamscore.jobs import JOBS
from teamscore.sources.archive import Archive, load_table
from teamscore.sources.snapshots import Snapshot
from tests.support.compare import values
from tests.support.rows import (
    change,
    match,
    make_board_scores,
    make_settings,
    write_archive,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.fixture
def archive(root):
    return write_archive(
        root,
        tournament_settings=[make_settings("BAM", 2)],
        team_matches=[match()],
        scores=make_board_scores((430, 420), (620, 170)),
        match_changes=[change(1, 0, -0.5)],
    )


def test_export_writes_rescored_matches_and_rejects_overwrite(
    spark, archive, out, tmp_path, capsys
):
    cli.main(["rescore_archive", archive, out, "--show", "1"])
    assert "rescored" in capsys.readouterr().out

    export_archive = Archive(str(tmp_path / "exported"), "csv")
    cli.main(
        [
            "export",
            out,
            export_archive.root,
            "team_matches",
            "scores",
            "--format",
            "csv",
        ]
    )
    assert values(
        load_table(spark, export_archive, "team_matches"), "corrh", "corrv"
    ) == [(0.5, 1)]

    with pytest.raises(SystemExit):
        cli.main(["export", out, export_archive.root, "scores", "--format", "csv"])
    assert "scores.csv exists already" in capsys.readouterr().err


def test_penalty_in_edited_export_is_imported_and_queryable(
    spark, archive, out, tmp_path, capsys
):
    cli.main(["rescore_archive", archive, out])
    edited_export = write_archive(
        tmp_path / "typed", team_matches=[match(corrh=0.25, corrv=1.0)]
    )
    cli.main(["penalty_round_trip", archive, out, "--export", edited_export])
    capsys.readouterr()
    cli.main(
        [
            "sql",
            out,
            "SELECT concat(h_adj, ' makes ', corrh) FROM ledger NATURAL JOIN team_matches",
        ]
    )
    assert "-0.75 makes 0.25" in capsys.readouterr().out
    cli.main(["register", out, "club_results", "ledger"])
    assert values(spark.table("club_results.ledger"), "h_adj") == [(-0.75,)]


def test_report_and_streaming_jobs_accept_options_and_publish(spark, archive, out):
    cli.main(["audit_sample", archive, out, "--one-in", "1"])
    cli.main(["ledger_stream", archive, out, "--files-per-batch", "1"])
    snapshot = Snapshot(spark, out)
    assert snapshot.read("audit_sample").count() == 2
    assert values(snapshot.read("ledger"), "h_adj") == [(-0.5,)]


def test_unused_lists_replaced_table_directory_without_deleting_it(
    spark, archive, out, capsys
):
    for _ in range(2):
        cli.main(["pair_rooms", archive, out])
    capsys.readouterr()
    cli.main(["unused", out])
    assert (
        capsys.readouterr().out.splitlines()
        == Snapshot(spark, out, version=1).folders()["pair_rooms"]
    )
    assert Snapshot(spark, out, version=1).read("pair_rooms").count() == 2


def test_match_sheet_is_single_json_document_with_near_tie_breakdown(
    spark, archive, out
):
    cli.main(["match_sheets", archive, out])
    (table_dir,) = Snapshot(spark, out).folders()["match_sheets"]
    (sheet,) = [
        json.loads(line)
        for file in Path(table_dir).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sheet["boards"][0] == {
        "board": 1,
        "open_score": 430,
        "closed_score": 420,
        "shown": 2,
        "awarded": 1,
    }
    assert (
        sheet["h_boards"],
        sheet["h_balance"],
        sheet["h_manual"],
        sheet["home_name"],
    ) == (3, 2, -0.5, None)


@pytest.mark.parametrize(
    "command",
    [["pair_rooms", "nowhere", "out"], ["export", "nowhere", "out", "scores"]],
)
def test_missing_table_exits_with_error_message(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command)
    assert exc_info.value.code == 1
    assert "teamscore: nowhere has no" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    help_text = cli.build_parser().format_help()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
