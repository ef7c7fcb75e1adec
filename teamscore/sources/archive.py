"""Batch and streaming readers that load archive tables with their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import lru_cache
from types import SimpleNamespace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import StructField, StructType

from teamscore.keys import MATCH_KEY
from teamscore.sources import files
from teamscore.sources.buckets import read_bucketed, write_bucketed
from teamscore.sources.columns import (
    TYPED_FORMATS,
    ArchiveError,
    resolve_schema,
    validate_columns,
)
from teamscore.sources.salvage import read_records
from teamscore.sources.schemas import CHANGE_LOG, SCHEMAS, STRING
from teamscore.sources.scratch import materialize, short_lived_scratch
from teamscore.sources.snapshots import Snapshot, publishing, split_location

FORMATS = (*TYPED_FORMATS, "csv", "json")

# Read and write options for text formats. Timestamps keep microsecond precision and strings are not trimmed.
_TEXT_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": r"\N",
}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The ledger is only needed for manual penalties, and correction sheets only for rulings.
# Some tournament software does not produce a change log.
OPTIONAL_TABLES = ("opening_ledger", "correction_uploads", "match_changes")

# Column that holds the source file of a salvaged row.
SALVAGED_FROM = "salvaged_from"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """A folder that stores each table as a file or folder named ``<table>.<format>`` or ``<table>``.

    ``scores_from`` overrides the scores table with either a published table (``<output folder>/<table>``) or
    another archive's scores (``<folder>/scores.<format>``). ``changes_from`` lists published change logs to
    union with the archive's own; their ``change_log`` column identifies each row's source log.

    A corrupt record in a text format fails the job unless a ``quarantine`` folder is set. In that case each table
    is salvaged into ``<quarantine>/<table>`` (see :func:`salvage_table`) and jobs read only its valid records.
    """

    root: str
    format: str = "parquet"
    scores_from: str | None = None
    changes_from: str | Sequence[str] = ()
    quarantine: str | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ArchiveError(
                f"unknown format {self.format!r}; choose one of {', '.join(FORMATS)}"
            )
        log_locations = (
            [self.changes_from]
            if isinstance(self.changes_from, str)
            else self.changes_from
        )
        object.__setattr__(self, "changes_from", tuple(log_locations))


# Jobs accept an Archive or the root path of a Parquet archive.
Source = Archive | str


class Tables(SimpleNamespace):
    """Loaded DataFrames, exposed as attributes by table name."""


def load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared types, preserving any extra columns and bucketing.

    Raises :class:`ArchiveError` if any file is missing a column, or on a type mismatch in Parquet or ORC.
    Text formats are untyped, so a value of the wrong type instead fails the job that reads it, as does a
    CSV file whose header differs from those of the other files.
    """
    archive = as_archive(source)
    if name == "scores" and archive.scores_from:
        folder, table_name = split_location(archive.scores_from)
        if table_name.startswith("scores."):
            return _read_stored_table(
                spark,
                replace(
                    archive, root=folder, format=table_name.removeprefix("scores.")
                ),
                name,
            )
        return _read_published_table(spark, archive.scores_from, SCHEMAS[name])
    df = _read_stored_table(spark, archive, name)
    for log_location in archive.changes_from if name == "match_changes" else ():
        log_schema = StructType([*SCHEMAS[name], StructField(CHANGE_LOG, STRING)])
        df = df.unionByName(
            _read_published_table(spark, log_location, log_schema),
            allowMissingColumns=True,
        )
    return df


def load_tables(spark: SparkSession, source: Source, *names: str) -> Tables:
    """Read the named tables, validating their schemas concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(load_table), spark, source, name
            )
            for name in names
        }
    return Tables(**{name: future.result() for name, future in futures.items()})


def salvage_table(
    spark: SparkSession, source: Source, name: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Publish a text table's valid records as ``salvaged_<name>`` and its corrupt ones as ``quarantined_<name>``.

    Returns both tables. Valid records have their typed columns plus the source file in ``salvaged_from``; corrupt
    records have ``file`` and ``raw_record``. Source files are never modified and are reprocessed only if they change.
    """
    archive = as_archive(source)
    valid_table = f"salvaged_{name}"
    corrupt_table = f"quarantined_{name}"
    entry = _find_table_entry(spark, archive, name)
    if archive.format in TYPED_FORMATS or entry is None:
        raise ArchiveError(
            f"{archive.root} has no table {name} in a text format to salvage"
        )
    location = f"{archive.root}/{entry}"
    state = files.get_location_stats(spark, location)
    with short_lived_scratch(spark), publishing(spark, output_dir) as draft:
        if draft.marks.get(valid_table) != (
            source_version := [location, files.fingerprint(spark, location)]
        ):
            schema = _get_validated_schema(
                spark, archive, name, location, state, mode="DROPMALFORMED"
            )
            records_df = materialize(
                read_records(
                    spark,
                    location,
                    archive.format,
                    schema,
                    _get_format_options(archive, name),
                )
            )
            valid_df = records_df.where(isnull("raw_record")).select(
                "record.*", col("file").alias(SALVAGED_FROM)
            )
            draft.replace(valid_table, valid_df)
            draft.replace(
                corrupt_table, records_df.where(isnotnull("raw_record")).drop("record")
            )
            draft.marks[valid_table] = source_version
    if corrupt_count := draft.layout(corrupt_table).bulk_rows:
        logger.warning(
            "%d damaged records of %s are in %s/%s",
            corrupt_count,
            location,
            draft.out,
            corrupt_table,
        )
    return draft.read(valid_table), draft.read(corrupt_table)


def stream_table(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a log table from the archive's own files, picking up new files as they arrive."""
    archive = as_archive(source)
    if archive.quarantine:
        raise ArchiveError(
            "a stream cannot quarantine records; salvage the table first, or use a batch job"
        )
    entry = _find_table_entry(spark, archive, name)
    schema = SCHEMAS[name]
    # The file source rejects a single-file or nonexistent path, but accepts an equivalent glob pattern.
    location = f"{archive.root}/{{{entry or f'{name}.{archive.format},{name}'}}}"
    if entry:
        path = f"{archive.root}/{entry}"
        schema = _get_validated_schema(
            spark, archive, name, path, files.get_location_stats(spark, path)
        )
        location = path if files.is_folder(spark, path) else location
    options = {**_get_format_options(archive, name), **stream_options(files_per_batch)}
    return spark.readStream.load(location, archive.format, schema, **options)


def stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return the options for a streaming file source.

    Overrides ``maxFileAge`` because Spark by default skips files over a week older than the newest it has seen.
    """
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
    }


def save_table(
    df: DataFrame, target: Source, name: str, buckets: int | None = None
) -> None:
    """Write a new archive table as plain files that any tool can read. Fails if the table already exists.

    With ``buckets``, a Parquet or ORC table is bucketed by match key so that downstream jobs avoid shuffles.
    """
    archive = as_archive(target)
    location = f"{archive.root}/{name}.{archive.format}"
    if files.exists(df.sparkSession, location):
        raise ArchiveError(f"{location} exists already")
    if buckets and (
        archive.format not in TYPED_FORMATS or not set(MATCH_KEY) <= set(df.columns)
    ):
        raise ArchiveError(
            f"{location} cannot have buckets: they need a typed format and the columns of a match"
        )
    if buckets:
        write_bucketed(df, location, archive.format, buckets)
        return
    options = (
        {}
        if archive.format in TYPED_FORMATS
        else {**_TEXT_OPTIONS, **_CSV_OPTIONS, **_WRITE_OPTIONS}
    )
    df.write.options(**options).save(location, archive.format)


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer knows to be empty."""
    return spark.createDataFrame([], SCHEMAS[name]).where("false")


def as_archive(source: Source) -> Archive:
    """Coerce ``source`` to an :class:`Archive`, treating a path as the root of a Parquet archive."""
    return source if isinstance(source, Archive) else Archive(str(source))


def _read_stored_table(spark: SparkSession, archive: Archive, name: str) -> DataFrame:
    entry = _find_table_entry(spark, archive, name)
    if entry is None:
        return create_empty_table(spark, name)
    if archive.quarantine and archive.format not in TYPED_FORMATS:
        return salvage_table(spark, archive, name, f"{archive.quarantine}/{name}")[
            0
        ].drop(SALVAGED_FROM)
    location = f"{archive.root}/{entry}"
    schema = _get_validated_schema(
        spark, archive, name, location, files.get_location_stats(spark, location)
    )
    df = read_bucketed(spark, location, archive.format, schema)
    if df is None:
        df = spark.read.load(
            location, archive.format, schema, **_get_format_options(archive, name)
        )
    # Spark puts partition columns last, regardless of their position in the schema.
    return df if df.columns == schema.names else df.to(schema)


def _read_published_table(
    spark: SparkSession, location: str, declared_schema: StructType
) -> DataFrame:
    output_dir, name = split_location(location)
    df = Snapshot(spark, output_dir).read(name)
    validate_columns(location, df.schema, declared_schema, typed=True)
    return df


def _find_table_entry(spark: SparkSession, archive: Archive, name: str) -> str | None:
    """Return the name of the table's file or folder, or None if an optional table is missing."""
    for entry in (f"{name}.{archive.format}", name):
        if files.exists(spark, f"{archive.root}/{entry}"):
            return entry
    if name in OPTIONAL_TABLES:
        logger.info("%s has no table %s, which counts as empty", archive.root, name)
        return None
    raise ArchiveError(f"{archive.root} has no table {name}.{archive.format}")


def _get_format_options(archive: Archive, name: str) -> dict[str, str | bool | int]:
    if archive.format == "csv":
        # Only string columns can contain line breaks. Leave multiLine off otherwise so that files stay splittable.
        has_string_cols = any(field.dataType == STRING for field in SCHEMAS[name])
        return {**_TEXT_OPTIONS, **_CSV_OPTIONS, "multiLine": has_string_cols}
    return _TEXT_OPTIONS if archive.format == "json" else {}


@lru_cache(maxsize=128)
def _get_validated_schema(
    spark: SparkSession,
    archive: Archive,
    name: str,
    location: str,
    state: tuple[int, ...],
    **options: str,
) -> StructType:
    """Resolve and validate a table's schema. ``state`` is part of the cache key, so changed files are revalidated."""
    return resolve_schema(
        spark,
        location,
        archive.format,
        _get_format_options(archive, name) | options,
        SCHEMAS[name],
    )
