"""Expose a snapshot's tables to Spark SQL without copying data or modifying published files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from teamscore.sources import files
from teamscore.sources.snapshots import (
    TOMBSTONE_COLUMN,
    WRITE_SEQ_COLUMN,
    Snapshot,
    SnapshotError,
)

# Identifies catalog entries that this module created and can therefore safely replace.
_COMMENT = "teamscore snapshot"


@dataclass(frozen=True)
class TempViews(AbstractContextManager):
    """Temporary view ``names``, keyed by table name. When used as a context manager, drops the views on exit."""

    spark: SparkSession
    names: dict[str, str]

    def __exit__(self, *error: object) -> None:
        for view_name in self.names.values():
            self.spark.catalog.dropTempView(view_name)


def create_temp_views(
    snapshot: Snapshot, tables: Iterable[str] | None = None, prefix: str = ""
) -> TempViews:
    """Create temporary views for ``tables`` (default: all). They stay pinned to this snapshot until recreated."""
    dfs = {name: snapshot.read(name) for name in tables or snapshot.folders()}
    for name, df in dfs.items():
        df.createOrReplaceTempView(prefix + name)
    return TempViews(snapshot.spark, {name: prefix + name for name in dfs})


def register_tables(
    snapshot: Snapshot, database: str, tables: Iterable[str] | None = None
) -> list[str]:
    """Register ``tables`` (default: all) in a database, visible to every session that shares the catalog.

    ``<database>.<table>`` is a view of the current rows of an external table backed by the published files.
    Registering a later snapshot repoints the views one at a time; to switch them all at once, use
    a new database. Catalog entries that this module did not create are never replaced.
    """
    spark = snapshot.spark
    table_columns = {
        name: snapshot.read(name).columns for name in tables or snapshot.folders()
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    table_comments = {
        entry.name: entry.description
        for entry in spark.catalog.listTables(database)
        if not entry.isTemporary
    }
    if conflicts := [
        name for name in table_columns if table_comments.get(name, _COMMENT) != _COMMENT
    ]:
        raise SnapshotError(
            f"the database {database} already has another {', '.join(conflicts)}"
        )

    for name in table_columns:
        # Sessions cache file listings by table name, so a new set of files needs a new name.
        layout, external_table = snapshot.layout(name), _quote_identifier(
            database, f"{name}_files_{uuid.uuid4().hex[:12]}"
        )
        part_names = ",".join(part.rpartition("/")[2] for part in layout.parts)
        location = f"{files.qualify_path(spark, snapshot.out)}/{name}/{{{part_names}}}"
        spark.catalog.createTable(
            external_table,
            location,
            layout.format,
            StructType.fromJson(layout.schema),
            _COMMENT,
        )
        from_clause = (
            _build_latest_rows_sql(external_table, layout.key)
            if layout.key
            else external_table
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} COMMENT '{_COMMENT}' "
            f"AS SELECT {', '.join(map(_quote_identifier, table_columns[name]))} FROM {from_clause}"
        )
        for existing_table, comment in table_comments.items():
            if existing_table.rpartition("_files_")[0] == name and comment == _COMMENT:
                spark.sql(f"DROP TABLE {_quote_identifier(database, existing_table)}")
    return [f"{database}.{name}" for name in table_columns]


def _build_latest_rows_sql(table: str, key: list[str]) -> str:
    """Build a SQL fragment that selects the rows of each key's latest write, excluding tombstones.

    The first write supersedes nothing, so only later writes are aggregated.
    """
    key_cols = ", ".join(map(_quote_identifier, key))
    latest_writes_sql = f"SELECT {key_cols}, max({WRITE_SEQ_COLUMN}) AS _newest FROM {table} WHERE {WRITE_SEQ_COLUMN} > 1 GROUP BY {key_cols}"
    is_current = f"(_newest IS NULL OR {WRITE_SEQ_COLUMN} = _newest) AND {TOMBSTONE_COLUMN} IS NULL"
    return (
        f"{table} LEFT JOIN ({latest_writes_sql}) USING ({key_cols}) WHERE {is_current}"
    )


def _quote_identifier(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)
