"""Helpers for testing output directories shared by multiple jobs."""

import duckdb

from teamscore.crosscheck import statement
from teamscore.keys import BOARD_KEY, MATCH_KEY
from teamscore.operators.matches import STORED_VALUE_COLUMNS
from teamscore.plans import table_names
from teamscore.sources.archive import load_table
from tests.support.compare import assert_same_rows
from tests.support.rows import match, make_board_scores, make_settings, write_archive


def write_single_match_archive(root, **tables):
    """Write an archive with one single-board match whose stored score is 100 in both rooms."""
    tables |= dict(
        tournament_settings=[make_settings()],
        team_matches=[match()],
        scores=make_board_scores((100, 100)),
    )
    return write_archive(root, **tables)


def assert_snapshot_consistent(snapshot, archive):
    """Assert that reference SQL over a snapshot's scores and ledger reproduces its rescored matches and audit rows."""
    rescored_df = snapshot.read(table_names.TEAM_MATCHES).where(
        "rescored_as IS NOT NULL"
    )
    inputs = {
        "scores": snapshot.read(table_names.SCORES),
        "ledger": snapshot.read(table_names.LEDGER).drop("scoring_mode"),
        "team_matches": rescored_df,
        "tournament_settings": load_table(
            snapshot.spark, archive, "tournament_settings"
        ),
    }
    stage_outputs = {
        "rescored_matches": rescored_df.select(*MATCH_KEY, *STORED_VALUE_COLUMNS),
        "complete_boards": snapshot.read(table_names.COMPLETE_BOARDS).select(BOARD_KEY),
        "board_scores": snapshot.read(table_names.BOARD_SCORES),
        "segment_balances": snapshot.read(table_names.BALANCES),
        "segment_adjustments": snapshot.read(table_names.ADJUSTMENTS),
    }
    with duckdb.connect() as connection:
        for name, df in inputs.items():
            connection.register(name, df.toArrow())
        for name, df in stage_outputs.items():
            from_clause = f"FROM ({statement(name)}) SEMI JOIN team_matches USING ({', '.join(MATCH_KEY)})"
            assert_same_rows(
                df,
                connection.sql(
                    f"SELECT {', '.join(df.columns)} {from_clause}"
                ).to_arrow_table(),
            )
