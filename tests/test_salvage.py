"""Tests for salvaging text exports with corrupt records. All corruption is synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from teamscore.plans.audit import pair_rooms
from teamscore.plans.ingest import salvage_text_export
from teamscore.sources.archive import Archive, load_table, save_table
from teamscore.sources.columns import ArchiveError
from teamscore.sources.salvage import join_csv_lines
from teamscore.sources.snapshots import Snapshot
from tests.support.compare import assert_same_rows, values
from tests.support.faults import session_settings


def write_text_table(root, name, format, **contents):
    """Write one table from the given file stems and raw bytes, and return its archive."""
    for file_stem, content in contents.items():
        path = root / name / f"{file_stem}.{format}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return Archive(str(root), format)


def outcome(result_df):
    """Return the loaded teams and the set of quarantined (file name, raw record) pairs."""
    quarantined = values(
        result_df.where("status = 'quarantined' AND team_id IS NULL"),
        "file",
        "raw_record",
    )
    loaded = values(
        result_df.where("status = 'loaded' AND raw_record IS NULL"),
        "team_id",
        "team_name",
    )
    return loaded, {(path.rpartition("/")[2], text) for path, text in quarantined}


@given(st.lists(st.lists(st.text('a,"\r\n'), min_size=2, max_size=3), min_size=1))
def test_join_csv_lines_reassembles_valid_records(records):
    def serialize(record):
        csv.writer(buffer := io.StringIO()).writerow(record)
        return buffer.getvalue().encode().removesuffix(b"\n")

    raw_records = list(map(serialize, records))
    assert list(join_csv_lines(b"\n".join(raw_records).split(b"\n"))) == raw_records


@pytest.mark.parametrize("format", ["csv", "json"])
def test_valid_export_loads_unchanged_across_file_splits(
    spark, messy_archive, root, out, format
):
    archive = Archive(str(root), format, quarantine=out)
    for name in ("match_changes", "score_uploads", "team_matches"):
        original_df = load_table(spark, messy_archive, name)
        save_table(original_df, archive, name)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
            assert_same_rows(load_table(spark, archive, name), original_df)


def test_corrupt_csv_records_do_not_affect_valid_records(spark, root, out):
    first_csv = b'\xef\xbb\xbfteam_id,team_name\r\n1,"cut off\r\n2, Aces \r\n3,""\r\n'
    first_csv += b'4,"two\r\n""lines"""\r\nx,Clubs\r\n\r\n5\r\n'
    second_csv = b'team_id,team_name\n6,\xff\n7,a,b\n8,\\N\n9,5" wide\ny,"also\ntwo"\n10,"open at the end'
    archive = write_text_table(root, "teams", "csv", a=first_csv, b=second_csv)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_table(spark, archive, "teams").collect()

    loaded, quarantined = outcome(salvage_text_export(spark, archive, out, "teams"))
    assert loaded == [
        (2, " Aces "),
        (3, ""),
        (4, 'two\r\n"lines"'),
        (8, None),
        (9, '5" wide'),
    ]
    assert quarantined == {
        *(("a.csv", text) for text in ('1,"cut off', "x,Clubs", "5")),
        *(
            ("b.csv", text)
            for text in ("6,�", "7,a,b", 'y,"also\ntwo"', '10,"open at the end')
        ),
    }
    assert Snapshot(spark, out).read("quarantined_teams").count() == 7
    assert (root / "teams" / "a.csv").read_bytes() == first_csv


def test_corrupt_json_records_do_not_affect_valid_records(spark, root):
    valid_records = [
        '{"team_id": 1, "team_name": "two\\nlines", "club": "North"}',
        '{"team_id": 2, "team_name": null}',
    ]
    corrupt_records = [
        '{"team_id": "x"}',
        '{"team_id": 3, "team_na',
        '{"team_id": 4}{"team_id": 5}',
        "null",
        "[{}]",
    ]
    lines = [
        corrupt_records[0],
        valid_records[0],
        *corrupt_records[1:],
        "",
        valid_records[1],
    ]
    archive = write_text_table(root, "teams", "json", a="\n".join(lines).encode())
    result_df = salvage_text_export(spark, archive, table="teams")
    assert outcome(result_df) == (
        [(1, "two\nlines"), (2, None)],
        {("a.json", text) for text in corrupt_records},
    )


def test_job_uses_valid_records_and_reruns_salvage_only_when_source_changes(
    spark, root, out
):
    def collect_differences():
        return values(
            pair_rooms(spark, Archive(str(root), "csv", quarantine=out)),
            "tournament_id",
            "difference",
        )

    lines = b"rnd,segment,tabl,board,room,score,mecz\n1,1,1,1,1,420,1\n1,1,1,1,2,400,1\n1,1,1,2,1,5O,1\n1,1,1,2,2,0,1\n"
    write_text_table(root, "scores/tournament_id=7", "csv", a=lines)
    assert collect_differences() == collect_differences() == [(7, 20)]
    quarantine = Snapshot(spark, f"{out}/scores")
    assert values(quarantine.read("quarantined_scores"), "raw_record") == [
        ("1,1,1,2,1,5O,1",)
    ]
    assert quarantine.version == 1

    write_text_table(
        root, "scores/tournament_id=7", "csv", a=lines.replace(b"5O", b"50")
    )
    assert collect_differences() == [(7, 20), (7, 50)]


def test_rejects_csv_files_with_inconsistent_column_order(spark, root):
    files = dict(
        a=b"tournament_id,dimp,vpns,vpew\n1,0,6,4\n",
        b=b"tournament_id,dimp,vpew,vpns\n1,0,4,6\n",
    )
    with pytest.raises(Exception, match="its header differs"):
        salvage_text_export(
            spark, write_text_table(root, "tabvp", "csv", **files), table="tabvp"
        )


@pytest.mark.parametrize("format", ["csv", "json"])
def test_table_without_files_returns_empty_result(spark, root, format):
    (root / "match_changes").mkdir(parents=True)
    assert salvage_text_export(spark, Archive(str(root), format)).collect() == []


def test_rejects_non_text_format(spark, empty_archive):
    with pytest.raises(ArchiveError, match="in a text format"):
        salvage_text_export(spark, empty_archive)
