"""Jobs that update and inspect an output folder shared by all rescoring jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from teamscore.functions.scoring import COUNTED_SEGMENT
from teamscore.keys import MATCH_KEY
from teamscore.operators.amendments import SOURCES, get_slot_lineage
from teamscore.operators.matches import STORED_VALUE_COLUMNS
from teamscore.plans import table_names
from teamscore.plans.rescoring import (
    rescore_archive,
    rescore_incremental,
    rescore_tournaments,
)
from teamscore.plans.table_names import AMENDED_SLOTS, SCORES, TEAM_MATCHES
from teamscore.sources.archive import Source
from teamscore.sources.catalog import create_temp_views
from teamscore.sources.scratch import create_scratch_folder
from teamscore.sources.snapshots import Snapshot

SLOT_COUNT_COLUMNS = {f"{source}_slots": source for source in SOURCES}

_TRACED_TABLES = (
    TEAM_MATCHES,
    table_names.COMPLETE_BOARDS,
    table_names.BOARD_SCORES,
    table_names.BALANCES,
    table_names.ADJUSTMENTS,
    table_names.LEDGER,
)

_TRACE_SQL = """
WITH completed AS (
    SELECT tournament_id, rnd, tabl, count(*) AS complete_boards FROM {complete_boards} GROUP BY ALL
), paired AS (
    SELECT tournament_id, rnd, tabl, count(*) AS paired_boards, sum(h_bam) FILTER (WHERE segment = :counted) AS h_bam
    FROM {board_scores}
    GROUP BY ALL
)
SELECT tournament_id, rnd, tabl, coalesce(complete_boards, 0) AS complete_boards,
       coalesce(paired.paired_boards, 0) AS paired_boards, h_bam, h_saldo, v_saldo, h_points, h_total, v_total,
       h_adj, v_adj, corrh, corrv
FROM (SELECT tournament_id, rnd, tabl, corrh, corrv FROM {team_matches} WHERE rescored_as IS NOT NULL)
LEFT JOIN completed USING (tournament_id, rnd, tabl)
LEFT JOIN paired USING (tournament_id, rnd, tabl)
LEFT JOIN (SELECT * FROM {balances} WHERE segment = :counted) USING (tournament_id, rnd, tabl)
LEFT JOIN (SELECT * FROM {adjustments} WHERE segment = :counted) USING (tournament_id, rnd, tabl)
LEFT JOIN {ledger} USING (tournament_id, rnd, tabl)
"""


def rescore_shared_archive(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Rescore the pending tournaments, then the whole archive, then matches with new feed events, in one folder.

    Each job publishes a snapshot and starts from the slots and ledger written by the previous jobs, so the result
    does not depend on their order. Returns :func:`summarize_match_sources` for the last snapshot.
    """
    out = out or create_scratch_folder(spark)
    for job in (rescore_tournaments, rescore_archive, rescore_incremental):
        job(spark, source, out)
    return summarize_match_sources(Snapshot(spark, out))


def inspect_snapshot(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Trace every published correction through the audit tables and the ledger, using Spark SQL.

    A folder that already has results is not modified. Otherwise it is first populated by rescoring the archive
    and then its pending tournaments.
    """
    return trace_corrections(Snapshot(spark, ensure_results_folder(spark, source, out)))


def ensure_results_folder(spark: SparkSession, source: Source, out: str | None) -> str:
    """Return the output folder, first rescoring the archive and its pending tournaments if it has no results."""
    out = out or create_scratch_folder(spark)
    if not Snapshot(spark, out).has(TEAM_MATCHES):
        rescore_archive(spark, source, out)
        rescore_tournaments(spark, source, out)
    return out


def read_published_slots(snapshot: Snapshot) -> DataFrame:
    """Return the source and version of every slot in the published scores."""
    return get_slot_lineage(
        snapshot.read(SCORES),
        snapshot.read(AMENDED_SLOTS) if snapshot.has(AMENDED_SLOTS) else None,
    )


def summarize_match_sources(snapshot: Snapshot) -> DataFrame:
    """Return each rescored match's published values and slot count per source."""
    return with_slot_counts(
        snapshot.read(TEAM_MATCHES).where(isnotnull("rescored_as")),
        read_published_slots(snapshot),
    )


def with_slot_counts(rescored: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the values of the given matches with a count of their ``slots`` per source."""
    count_exprs = (
        count_if(col("source") == source).alias(name)
        for name, source in SLOT_COUNT_COLUMNS.items()
    )
    with_counts = rescored.select(*MATCH_KEY, *STORED_VALUE_COLUMNS).join(
        slots.groupBy(MATCH_KEY).agg(*count_exprs), MATCH_KEY, "left"
    )
    return with_counts.fillna(0, list(SLOT_COUNT_COLUMNS)).select(
        *MATCH_KEY, *SLOT_COUNT_COLUMNS, *STORED_VALUE_COLUMNS
    )


def trace_corrections(snapshot: Snapshot) -> DataFrame:
    """Return each rescored match with the boards, balance, computed totals and ledger row behind its corrections."""
    with create_temp_views(
        snapshot, _TRACED_TABLES, prefix=f"traced_{uuid.uuid4().hex}_"
    ) as views:
        return snapshot.spark.sql(
            _TRACE_SQL.format(**views.names), {"counted": COUNTED_SEGMENT}
        )
