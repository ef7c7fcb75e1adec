"""Helpers for comparing results with Python values and DuckDB reference queries."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from teamscore.crosscheck import statement
from teamscore.sources.schemas import SCHEMAS

# A batch job's reference query is named after the job; a streaming job's is named after the table it maintains.
STREAM_STATEMENTS = {
    "ledger_stream": "accumulate_ledger",
    "hold_penalties_stream": "held_penalties",
    "rescore_stream": "live_matches",
    "live_results_stream": "live_results",
    "live_standings_stream": "live_standings",
    "overdue_rooms_stream": "overdue_rooms",
    "entry_activity_stream": "entry_activity",
}


def get_expected_rows(archive: str, job: str) -> pa.Table:
    """Return the result of running a job's reference query against an archive."""
    return query(archive, statement(STREAM_STATEMENTS.get(job, job)))


def query(archive: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Register an archive's tables as DuckDB views and run a query against them."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(archive) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    columns = columns or df.columns
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows are equal, ignoring row order. Doubles must match exactly."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_counts, expected_counts = (
        Counter(map(repr, table.to_pylist())) for table in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; {len(missing)} lacking, such as {missing[:3]}"
