"""Row factories for the archive tables, with defaults for fields a test does not specify."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from teamscore.sources.schemas import SCHEMAS

Row = dict[str, Any]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MATCH_START = datetime(2025, 9, 1, 18, tzinfo=UTC)

_DEFAULT_MATCH_KEY = {"tournament_id": 1, "rnd": 1, "tabl": 1}


def minutes_after_start(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after the default match starts."""
    return MATCH_START + timedelta(minutes=minutes)


def make_settings(
    mode: str | None = "IMP", boards: int | None = 4, **overrides: Any
) -> Row:
    return {
        "tournament_id": 1,
        "scoring_mode": mode,
        "boardspersegment": boards,
        **overrides,
    }


def match(**overrides: Any) -> Row:
    return {
        **_DEFAULT_MATCH_KEY,
        "home_team_id": 1,
        "visitor_team_id": 2,
        "starts_at": MATCH_START,
        **overrides,
    }


def score(board: int, room: int, points: int | None, **overrides: Any) -> Row:
    return {
        **_DEFAULT_MATCH_KEY,
        "segment": 1,
        "board": board,
        "room": room,
        "score": points,
        "mecz": 1,
        **overrides,
    }


def make_board_scores(
    *boards: tuple[int | None, int | None], **overrides: Any
) -> list[Row]:
    """Build score rows for boards 1, 2, ... from (open room, closed room) score pairs."""
    return [
        score(board, room, points, **overrides)
        for board, room_scores in enumerate(boards, 1)
        for room, points in enumerate(room_scores, 1)
    ]


def make_score_event(
    seq: int, board: int, room: int, points: int | None, **overrides: Any
) -> Row:
    return score(
        board,
        room,
        points,
        **{
            "seq": seq,
            "entered_at": MATCH_START,
            "received_at": MATCH_START,
            **overrides,
        },
    )


def change(
    seq: int, old_corrh: float | None, new_corrh: float | None, **overrides: Any
) -> Row:
    """Build a match_changes row for a manual edit of the home team's correction."""
    corrections = {
        "old_corrh": old_corrh,
        "new_corrh": new_corrh,
        "old_corrv": 0.0,
        "new_corrv": 0.0,
    }
    timestamps = {"changed_at": MATCH_START, "received_at": MATCH_START}
    return {
        **_DEFAULT_MATCH_KEY,
        "seq": seq,
        "suppressed": 0,
        **corrections,
        **timestamps,
        **overrides,
    }


def make_opening_ledger_row(
    home_adj: float | None, visitor_adj: float | None = 0.0, **overrides: Any
) -> Row:
    return {**_DEFAULT_MATCH_KEY, "h_adj": home_adj, "v_adj": visitor_adj, **overrides}


def upload(upload_id: int, body: str | None, **overrides: Any) -> Row:
    return {
        "upload_id": upload_id,
        "tournament_id": 1,
        "uploaded_at": MATCH_START,
        "body": body,
        **overrides,
    }


def frame(spark: SparkSession, table_name: str, rows: Iterable[Row] = ()) -> DataFrame:
    """Create a DataFrame from the rows using the given table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_archive(root: Path, **tables: Iterable[Row]) -> str:
    """Write an archive with one directory per table. Omitted tables are written empty."""
    return append_rows(root, **{**dict.fromkeys(SCHEMAS, ()), **tables})


def append_rows(root: Path, **tables: Iterable[Row]) -> str:
    """Atomically append a Parquet file to each given table, so a running stream never reads a partial file."""
    for table_name, rows in tables.items():
        table_dir = root / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / ".pending"
        pq.write_table(_to_arrow_table(table_name, rows), staging_path)
        staging_path.rename(table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet")
    return str(root)


def _to_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Convert rows to an Arrow table, keeping columns outside the table's schema as strings."""
    rows, schema = list(rows), to_arrow_schema(SCHEMAS[table_name])
    for column in sorted(
        {column for row in rows for column in row} - set(schema.names)
    ):
        schema = schema.append(pa.field(column, pa.string()))
    return pa.Table.from_pylist(rows, schema)
