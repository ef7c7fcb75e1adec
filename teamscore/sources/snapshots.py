"""Publish multiple tables atomically, so readers never see a partial update.

Output folder layout::

    _snapshots/00000002.json     manifest for snapshot 2: each table's parts, plus progress markers
    team_matches/00000001-3f2a/  one part: the files from a single Spark write
    team_matches/00000002-9c1e/

Parts are never modified or deleted, and the manifest is written last. A job that fails
midway leaves only unreferenced parts and can safely be rerun.
Each output folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, isnull, lit
from pyspark.sql.types import StructType

from teamscore.skew import groups
from teamscore.skew.joins import join_lookup, force_shuffle_join, split_by_key_filter
from teamscore.sources import files
from teamscore.sources.pruning import KeyRanges
from teamscore.sources.scratch import PARQUET_OPTIONS, create_scratch_folder

SNAPSHOT_FOLDER = "_snapshots"

# Upserted rows carry a write sequence number and a tombstone flag that marks deleted keys.
WRITE_SEQ_COLUMN = "_write"
TOMBSTONE_COLUMN = "_removed"

_PART_NAME_RE = re.compile(r"(?P<snapshot>\d{8,})-[0-9a-f]{12}")

# Tiered compaction: after the first write, every 8th merges the last 8 parts, every 64th the last 8 merged parts, etc.
# Part count and write amplification grow logarithmically with the number of writes. The base (first) part is untouched.
MERGE_EVERY = 8
# Reading an upserted table needs a join. Compact it into one part once upserts reach this fraction of the base rows.
FOLD_SHARE = 0.25

# Exceeds the number of concurrent writes and background steps in any job.
_MAX_WORKERS = 16

T = TypeVar("T")
RowFilter = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


class SnapshotError(Exception):
    """Raised when an output folder cannot provide the requested data or a concurrent commit conflicts."""


class ConflictError(SnapshotError):
    """Raised when another job commits the same snapshot version first."""


class TableMetadata(NamedTuple):
    """Table storage metadata. ``key`` is set only for upserted tables. The two row counts sum to an upper bound."""

    format: str
    schema: dict[str, Any]
    key: list[str]
    parts: list[str]
    writes: int
    bulk_rows: int = 0
    later_rows: int = 0


class Snapshot:
    """A view of an output folder's tables at one version. Defaults to the latest, or 0 if none exists."""

    def __init__(
        self, spark: SparkSession, out: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.out = str(out).rstrip("/")
        self.version = self._latest_version() if version is None else version
        if version and not files.exists(spark, self._file(version)):
            raise SnapshotError(f"{self.out} has no snapshot {version}")
        manifest = (
            json.loads(files.read_text(spark, self._file(self.version)))
            if self.version
            else {}
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables = {
            name: TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def has(self, name: str) -> bool:
        """Return whether the table exists in this snapshot."""
        return self.layout(name) is not None

    def read(self, name: str, key_ranges: KeyRanges | None = None) -> DataFrame:
        """Read a published table, optionally pruned to ``key_ranges``. Later snapshots do not affect the result."""
        table = self.layout(name)
        if table is None:
            raise SnapshotError(f"{self.out} has no published table {name}")
        return _drop_tombstones(
            table, self._newest_rows(table, table.parts, key_ranges)
        )

    def appended_since(self, name: str, version: int) -> DataFrame | None:
        """Return rows appended in ``version`` or later, plus any compacted with them, or None if no parts were added."""
        table = self.layout(name) or _create_table_metadata()
        if table.key:
            raise SnapshotError(
                f"{self.out}/{name} is upserted, so it cannot be followed"
            )
        parts = [
            part
            for part in table.parts
            if int(_PART_NAME_RE.search(part)["snapshot"]) >= version
        ]
        return self._scan(table, parts) if parts else None

    def is_latest(self) -> bool:
        """Return whether this is the latest published snapshot."""
        return not files.exists(self.spark, self._file(self.version + 1))

    def folders(self) -> dict[str, list[str]]:
        """Return the part folders for each table."""
        return {
            name: [f"{self.out}/{part}" for part in table.parts]
            for name, table in self._tables.items()
        }

    def unused_folders(self) -> list[str]:
        """List part folders that neither this nor any later snapshot needs: superseded, or orphaned by failed jobs."""
        return sorted(
            f"{self.out}/{name}/{part}"
            for name, table in self._tables.items()
            for part in files.list_names(self.spark, f"{self.out}/{name}")
            if f"{name}/{part}" not in table.parts
            and (name_match := _PART_NAME_RE.fullmatch(part))
            and int(name_match["snapshot"]) <= self.version
        )

    def layout(self, name: str) -> TableMetadata | None:
        """Return the table's metadata, or None if it has not been published."""
        return self._tables.get(name)

    def _file(self, version: int) -> str:
        return f"{self.out}/{SNAPSHOT_FOLDER}/{version:08d}.json"

    def _latest_version(self) -> int:
        file_names = files.list_names(self.spark, f"{self.out}/{SNAPSHOT_FOLDER}")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _scan(
        self,
        table: TableMetadata,
        parts: Sequence[str],
        key_ranges: KeyRanges | None = None,
    ) -> DataFrame:
        locations = [f"{self.out}/{part}" for part in parts]
        rows = self.spark.read.load(
            locations, table.format, StructType.fromJson(table.schema)
        )
        return rows if key_ranges is None else key_ranges.narrow(rows)

    def _newest_rows(
        self,
        table: TableMetadata,
        parts: Sequence[str],
        key_ranges: KeyRanges | None = None,
    ) -> DataFrame:
        """Return each key's rows from its latest write. The lookup skips the oldest part, which supersedes nothing."""
        rows = self._scan(table, parts, key_ranges)
        if not table.key or len(parts) == 1:
            return rows
        latest_writes = (
            self._scan(table, parts[1:], key_ranges)
            .groupBy(table.key)
            .agg(F.max(WRITE_SEQ_COLUMN).alias("_newest"))
        )
        is_latest = isnull("_newest") | (col(WRITE_SEQ_COLUMN) == col("_newest"))
        if table.later_rows <= groups.MOST_BROADCAST_KEYS:
            return (
                join_lookup(rows, latest_writes, table.key, "left")
                .where(is_latest)
                .to(rows.schema)
            )
        # Most base rows were never upserted and can skip the shuffle.
        candidates_df, unchanged_df = split_by_key_filter(
            rows, latest_writes.select(table.key)
        )
        latest_df = join_lookup(
            candidates_df, force_shuffle_join(latest_writes), table.key, "left"
        ).where(is_latest)
        return latest_df.to(rows.schema).union(unchanged_df)


class SnapshotTransaction(Snapshot):
    """An uncommitted draft of the next snapshot. Unmodified tables carry over.

    Writes run concurrently in the background, and each returns a future of the written rows.
    Reading a table blocks until its pending write completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        version: int | None,
        pool: ThreadPoolExecutor,
    ) -> None:
        super().__init__(spark, out, version)
        self._pool = pool
        self._unfinished: list[Future[Any]] = []
        self._writing: dict[str, Future[DataFrame]] = {}

    def replace(
        self, name: str, rows: DataFrame, format: str = "parquet"
    ) -> Future[DataFrame]:
        """Overwrite the table with ``rows``."""
        return self._start(name, _create_table_metadata(format), rows)

    def append(self, name: str, rows: DataFrame) -> Future[DataFrame]:
        """Add rows to an append-only table, creating it if needed."""
        table = self.layout(name) or _create_table_metadata()
        if table.key:
            raise ValueError(
                f"{name} is upserted by {table.key}; rows cannot be appended to it"
            )
        return self._start(name, table, rows)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        replacing: DataFrame | None = None,
        staying: RowFilter | None = None,
    ) -> Future[DataFrame]:
        """Upsert ``rows``, replacing all existing rows with the same key and creating the table if needed.

        Existing rows for the keys in ``replacing`` are also deleted, even if ``rows`` has no replacement.
        ``staying`` is an optional filter that selects the existing rows for all other keys without joining on ``key``.
        It avoids shuffling those rows when the upsert is large enough to trigger a full compaction.
        """
        table = self.layout(name) or _create_table_metadata()
        if table.key not in ([], key):
            raise ValueError(f"{name} is upserted by {table.key}, not by {key}")
        rows = rows.withColumn(TOMBSTONE_COLUMN, lit(None).cast("boolean"))
        if replacing is not None and table.parts:
            tombstones = replacing.select(*key, lit(True).alias(TOMBSTONE_COLUMN))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return self._start(
            name,
            table._replace(key=key),
            rows.withColumn(WRITE_SEQ_COLUMN, lit(table.writes + 1)),
            staying,
        )

    def alongside(self, step: Callable[..., T], *args: Any, **kwargs: Any) -> Future[T]:
        """Run a step in the background. The transaction commits only if the step succeeds."""
        future = self._pool.submit(
            copy_context().run,
            inheritable_thread_target(self.spark)(step),
            *args,
            **kwargs,
        )
        self._unfinished.append(future)
        return future

    def layout(self, name: str) -> TableMetadata | None:
        self._await(name)
        return super().layout(name)

    def _await(self, name: str) -> None:
        if name in self._writing:
            self._writing[name].result()

    def _start(
        self,
        name: str,
        table: TableMetadata,
        rows: DataFrame,
        staying: RowFilter | None = None,
    ) -> Future[DataFrame]:
        self._await(name)
        self._writing[name] = self.alongside(self._add_part, name, table, rows, staying)
        return self._writing[name]

    def _add_part(
        self,
        name: str,
        table: TableMetadata,
        rows: DataFrame,
        staying: RowFilter | None,
    ) -> DataFrame:
        existing_schema = StructType.fromJson(table.schema)
        merged_schema = StructType(
            [
                *existing_schema,
                *(
                    field
                    for field in rows.schema
                    if field.name not in existing_schema.names
                ),
            ]
        )
        part, row_count = self._write(name, table, _sort_by_key(table, rows))
        table = table._replace(schema=merged_schema.jsonValue())
        if not table.parts:
            table = table._replace(parts=[part], writes=1, bulk_rows=row_count)
        elif row_count:
            table = table._replace(parts=[*table.parts, part], writes=table.writes + 1)
            table = self._compact(
                name, table._replace(later_rows=table.later_rows + row_count), staying
            )
        self._tables[name] = table
        return _drop_tombstones(table, self._scan(table, [part]))

    def _compact(
        self, name: str, table: TableMetadata, staying: RowFilter | None
    ) -> TableMetadata:
        if table.key and table.later_rows >= FOLD_SHARE * table.bulk_rows:
            part, row_count = self._write(
                name,
                table,
                self._folded(table, staying).withColumn(WRITE_SEQ_COLUMN, lit(1)),
            )
            return table._replace(
                parts=[part], writes=1, bulk_rows=row_count, later_rows=0
            )
        incremental_writes = table.writes - 1
        merge_interval = MERGE_EVERY
        while incremental_writes % merge_interval == 0:
            latest_df = self._newest_rows(table, table.parts[-MERGE_EVERY:])
            merged_part, _ = self._write(name, table, _sort_by_key(table, latest_df))
            table = table._replace(parts=[*table.parts[:-MERGE_EVERY], merged_part])
            merge_interval *= MERGE_EVERY
        return table

    def _folded(self, table: TableMetadata, staying: RowFilter | None) -> DataFrame:
        """Return the current rows for a full compaction. Nothing supersedes the last part, so it skips the join and sort."""
        previous_df = self._newest_rows(table, table.parts[:-1]).where(
            isnull(TOMBSTONE_COLUMN)
        )
        last_part_df = self._scan(table, table.parts[-1:])
        if staying is None:
            replaced_keys = last_part_df.select(table.key).distinct()
            unchanged_df = groups.join_skewed_lookup(
                previous_df, replaced_keys, table.key, "left_anti", table.later_rows
            )
        else:
            # Keys containing nulls never match, so upserts never replace those rows.
            has_null_key = array_contains(array(*map(isnull, table.key)), True)
            unchanged_df = staying(previous_df.where(~has_null_key)).unionByName(
                previous_df.where(has_null_key)
            )
        return last_part_df.where(isnull(TOMBSTONE_COLUMN)).unionByName(
            _sort_by_key(table, unchanged_df)
        )

    def _write(
        self, name: str, table: TableMetadata, rows: DataFrame
    ) -> tuple[str, int]:
        """Write a new part and return its relative path and row count."""
        part = f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        observed_df.write.save(
            f"{self.out}/{part}",
            table.format,
            ignoreNullFields=False,
            **PARQUET_OPTIONS,
        )
        return part, observation.get["rows"]

    def _commit(self) -> None:
        while self._unfinished:
            self._unfinished.pop().result()
        if not self._writing:
            return
        tables = {name: table._asdict() for name, table in self._tables.items()}
        manifest_json = json.dumps({"tables": tables, "marks": self.marks})
        try:
            files.create_text(self.spark, self._file(self.version + 1), manifest_json)
        except FileExistsError as error:
            raise ConflictError(
                f"another job has published to {self.out} meanwhile; run this one again"
            ) from error
        self.version += 1
        logger.info(
            "published snapshot %d of %s: %s",
            self.version,
            self.out,
            ", ".join(sorted(self._writing)),
        )


def _create_table_metadata(format: str = "parquet") -> TableMetadata:
    return TableMetadata(format, StructType().jsonValue(), key=[], parts=[], writes=0)


def _sort_by_key(table: TableMetadata, rows: DataFrame) -> DataFrame:
    """Sort each partition by the table's key, if any, to enable data skipping on selective reads."""
    return rows.sortWithinPartitions(table.key) if table.key else rows


def _drop_tombstones(table: TableMetadata, rows: DataFrame) -> DataFrame:
    return (
        rows.where(isnull(TOMBSTONE_COLUMN)).drop(WRITE_SEQ_COLUMN, TOMBSTONE_COLUMN)
        if table.key
        else rows
    )


@contextmanager
def publishing(
    spark: SparkSession, out: str | None, after: int | None = None
) -> Iterator[SnapshotTransaction]:
    """Open a transaction on ``out`` and commit it if the block and all its writes succeed.

    No snapshot is published if the block writes no tables.
    Pass the latest version as ``after``, if known, to avoid listing the folder.
    """
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        draft = SnapshotTransaction(
            spark, out or create_scratch_folder(spark), after, pool
        )
        yield draft
        draft._commit()


def publish(
    rows: DataFrame, out: str | None, name: str, format: str = "parquet"
) -> DataFrame:
    """Overwrite one table in ``out`` and return the published rows."""
    with publishing(rows.sparkSession, out) as draft:
        draft.replace(name, rows, format)
    return draft.read(name)


def retry_on_conflict(operation: Callable[[], T], max_attempts: int = 5) -> T:
    """Run an operation that builds and commits a snapshot, retrying it on commit conflicts."""
    for _ in range(max_attempts - 1):
        with suppress(ConflictError):
            return operation()
    return operation()


def split_location(location: str) -> tuple[str, str]:
    """Split ``<output folder>/<table>`` into the output folder and table name."""
    out, _, name = location.rstrip("/").rpartition("/")
    return out, name
