"""Tests for reading and writing archive tables."""

import pytest
from pyspark.sql.functions import expr, lit

from teamscore.sources.archive import FORMATS, Archive, load_table, save_table
from teamscore.sources.columns import (
    MISSING_COLUMN_SENTINELS,
    TYPED_FORMATS,
    ArchiveError,
)
from teamscore.sources.schemas import INT, SCHEMAS
from teamscore.sources.snapshots import publish
from tests.support.compare import assert_same_rows, values
from tests.support.rows import MATCH_START, frame, match, score

XFAIL_ORC_PRE_EPOCH = pytest.mark.xfail(
    reason="ORC moves an instant in the last second of 1969 a second ahead",
    raises=AssertionError,
    strict=True,
)


@pytest.mark.parametrize(
    "format, fixture",
    [
        ("parquet", "messy_archive"),
        ("csv", "messy_archive"),
        ("json", "messy_archive"),
        ("orc", "sample_archive"),
        pytest.param("orc", "messy_archive", marks=XFAIL_ORC_PRE_EPOCH),
    ],
)
def test_round_trip_preserves_all_tables(spark, request, root, format, fixture):
    target_archive = Archive(str(root), format)
    for name in SCHEMAS:
        source_df = load_table(spark, request.getfixturevalue(fixture), name)
        save_table(source_df, target_archive, name)
        assert_same_rows(load_table(spark, target_archive, name), source_df)


@pytest.mark.parametrize("format", FORMATS)
def test_resolves_columns_by_name_and_preserves_extra_columns(spark, root, format):
    archive = Archive(str(root), format)
    scores_df = frame(spark, "scores", [score(3, 2, None, contract="4H")])
    save_table(scores_df.select(scores_df.columns[::-1]), archive, "scores")
    assert values(
        load_table(spark, archive, "scores"), "board", "room", "score", "contract"
    ) == [(3, 2, None, "4H")]


@pytest.mark.parametrize("format", FORMATS)
def test_error_names_missing_column(spark, root, format):
    archive = Archive(str(root), format)
    save_table(frame(spark, "scores", [score(1, 1, 0)]).drop("room"), archive, "scores")
    with pytest.raises(ArchiveError, match="column room is missing"):
        load_table(spark, archive, "scores")


def write_files(root, format, *dfs, name="scores"):
    """Append one file per DataFrame to the named table and return the archive."""
    for df in dfs:
        df.coalesce(1).write.save(
            str(root / name), format, mode="append", ignoreNullFields=False
        )
    return Archive(str(root), format)


@pytest.mark.parametrize("format", [*TYPED_FORMATS, "json"])
@pytest.mark.parametrize(
    "column", ["suppressed", "seq", "new_corrh", "changed_at", "reason"]
)
def test_error_names_column_missing_from_one_of_several_files(
    spark, messy_archive, tmp_path, format, column
):
    df = load_table(spark, messy_archive, "match_changes")
    archive = write_files(
        tmp_path / "a b+c", format, df, df.drop(column), df, name="match_changes"
    )
    with pytest.raises(ArchiveError, match=f"part-.*: column {column} is missing"):
        load_table(spark, archive, "match_changes")


@pytest.mark.parametrize("format", [*TYPED_FORMATS, "json"])
def test_merges_schemas_and_accepts_value_equal_to_missing_column_sentinel(
    spark, root, format
):
    sentinel = int(MISSING_COLUMN_SENTINELS[INT])
    rows = [score(1, 1, None), score(2, 1, sentinel, contract="4H"), score(3, 1, 0)]
    archive = write_files(
        root, format, *(frame(spark, "scores", [row]) for row in rows)
    )
    actual = values(load_table(spark, archive, "scores"), "board", "score", "contract")
    assert actual == [(1, None, None), (2, sentinel, "4H"), (3, 0, None)]


@pytest.mark.parametrize("format", TYPED_FORMATS)
def test_rejects_appended_file_with_conflicting_column_type(spark, root, format):
    df = frame(spark, "scores", [score(1, 1, 0)])
    assert load_table(spark, write_files(root, format, df), "scores").count() == 1
    with pytest.raises(ArchiveError, match="different types"):
        load_table(
            spark,
            write_files(root, format, df.withColumn("score", lit("pass"))),
            "scores",
        )


@pytest.mark.parametrize("format", FORMATS)
def test_partition_columns_use_declared_type(spark, root, format):
    df = frame(
        spark,
        "scores",
        [score(1, 1, 50, tournament_id=tournament_id) for tournament_id in (1, 2)],
    )
    df.write.save(
        str(root / "scores"), format, partitionBy="tournament_id", header=True
    )
    assert_same_rows(
        load_table(spark, Archive(str(root), format), "scores").select(df.columns), df
    )


def test_error_names_column_with_type_mismatch(spark, root, out):
    scores_df = frame(spark, "scores", [score(1, 1, 0)]).withColumn(
        "score", lit("pass")
    )
    save_table(scores_df, str(root), "scores")
    publish(scores_df, out, "typed_in")
    for archive in (str(root), Archive(str(root), scores_from=f"{out}/typed_in")):
        with pytest.raises(ArchiveError, match="column score is string, not int"):
            load_table(spark, archive, "scores")


@pytest.mark.parametrize("format", ["csv", "json"])
def test_type_mismatch_in_text_file_raises_instead_of_reading_null(spark, root, format):
    archive = Archive(str(root), format)
    save_table(
        frame(spark, "scores", [score(1, 1, 0)]).withColumn("score", lit("pass")),
        archive,
        "scores",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_table(spark, archive, "scores").collect()


def test_timestamp_ntz_is_read_as_utc(spark, root):
    naive_timestamp = expr("TIMESTAMP_NTZ '2025-09-01 18:00:00'")
    save_table(
        frame(spark, "team_matches", [match()]).withColumn(
            "starts_at", naive_timestamp
        ),
        str(root),
        "team_matches",
    )
    assert values(load_table(spark, str(root), "team_matches"), "starts_at") == [
        (MATCH_START,)
    ]


def test_only_optional_tables_may_be_missing(spark, root):
    ledger_df = load_table(spark, str(root), "opening_ledger")
    assert (ledger_df.schema, ledger_df.count()) == (SCHEMAS["opening_ledger"], 0)
    with pytest.raises(ArchiveError, match="has no table scores"):
        load_table(spark, str(root), "scores")


@pytest.mark.parametrize("format", FORMATS)
def test_empty_directory_loads_as_empty_table(spark, root, format):
    (root / "score_events").mkdir(parents=True)
    assert load_table(spark, Archive(str(root), format), "score_events").count() == 0


def test_rejects_unknown_format():
    with pytest.raises(ArchiveError, match="unknown format"):
        Archive("anywhere", "xlsx")
