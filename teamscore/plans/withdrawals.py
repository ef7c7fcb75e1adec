"""Jobs that withdraw and reinstate correction sheets.

Paper scores take precedence over the feed and the stored scores, so later events cannot override a sheet uploaded by
mistake. Each output folder therefore tracks its withdrawn sheets, and every job that publishes there excludes them.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from teamscore.keys import MATCH_KEY, TOURNAMENT_KEY
from teamscore.operators import paper
from teamscore.operators.amendments import (
    get_feed_amendments,
    get_paper_amendments,
    get_slot_lineage,
)
from teamscore.operators.boards import complete_boards
from teamscore.operators.matches import (
    STORED_VALUE_COLUMNS,
    rescore_segments,
    join_match_rules,
)
from teamscore.operators.paper import SHEET_KEY
from teamscore.plans import published
from teamscore.plans.ingest import PAPER_LINES, SCORE_SOURCES, publish_paper
from teamscore.plans.rescoring import RESULT_TABLES
from teamscore.plans.shared_archive import SLOT_COUNT_COLUMNS, with_slot_counts
from teamscore.plans.table_names import AMENDED_SLOTS, WITHDRAWN_SHEETS
from teamscore.sources.archive import Source, Tables, load_tables
from teamscore.sources.scratch import materialize, short_lived_scratch
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import SnapshotTransaction, publishing

# The matches rescored by the last withdrawal or reinstatement.
LAST_SHEET_RULING = "last_sheet_ruling"


def withdraw_paper_sheets(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    sheets: DataFrame | Collection[int] | None = None,
) -> DataFrame:
    """Withdraw correction sheets and rescore the affected matches as if the sheets had never been uploaded.

    ``sheets`` holds the ``upload_id`` values and defaults to sheets with a malformed line, since a partial ruling can
    be worse than none. Each slot falls back to an earlier paper line, then to the feed, then to its stored rows.
    An unknown id is recorded, so that sheet is excluded if it arrives later. The job is idempotent.

    Returns the rescored matches with the number of ``sheet_lines`` that gave them a score or an award, their
    updated slot count per source, and their new values.
    """
    tables = load_tables(spark, source, *{*RESULT_TABLES, *SCORE_SOURCES})
    with short_lived_scratch(spark), publishing(spark, out) as draft:
        requested = _to_sheet_selection(
            spark,
            (
                paper.find_malformed_sheets(tables.correction_uploads)
                if sheets is None
                else sheets
            ),
        )
        draft.replace(
            WITHDRAWN_SHEETS,
            requested.keys.union(requested.rest_of(_read_withdrawn_or_empty(draft))),
        )
        _rescore_affected_matches(draft, tables, requested)
    return draft.read(LAST_SHEET_RULING)


def reinstate_paper_sheets(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    sheets: DataFrame | Collection[int] | None = None,
) -> DataFrame:
    """Reinstate withdrawn sheets, by default all of them, and rescore the affected matches.

    A sheet regains its original precedence among the uploads. It must still be in the archive, unless
    ``apply_paper_sheets`` has saved its lines in the folder. Returns the same columns as :func:`withdraw_paper_sheets`.
    """
    tables = load_tables(spark, source, *{*RESULT_TABLES, *SCORE_SOURCES})
    with short_lived_scratch(spark), publishing(spark, out) as draft:
        withdrawn = _read_withdrawn_or_empty(draft)
        requested = _to_sheet_selection(spark, withdrawn if sheets is None else sheets)
        draft.replace(WITHDRAWN_SHEETS, requested.rest_of(withdrawn))
        _rescore_affected_matches(draft, tables, requested)
    return draft.read(LAST_SHEET_RULING)


def _to_sheet_selection(
    spark: SparkSession, sheets: DataFrame | Collection[int]
) -> KeySelection:
    if not isinstance(sheets, DataFrame):
        sheets = spark.createDataFrame(list(zip(sheets)), "upload_id long")
    return KeySelection.of(sheets.select(col("upload_id").cast("long")), SHEET_KEY)


def _read_withdrawn_or_empty(draft: SnapshotTransaction) -> DataFrame:
    return (
        draft.read(WITHDRAWN_SHEETS)
        if draft.has(WITHDRAWN_SHEETS)
        else draft.spark.range(0).toDF(*SHEET_KEY)
    )


def _find_affected_matches(
    draft: SnapshotTransaction, tables: Tables, sheets: KeySelection
) -> DataFrame:
    """Count the sheets' lines per match, also reading the output folder to cover sheets no longer in the archive."""
    line_dfs = [
        paper.filter_lines_with_values(
            paper.sheet_lines(sheets.rows_of(tables.correction_uploads))
        )
    ]
    if draft.has(PAPER_LINES):
        line_dfs.append(
            sheets.rows_of(
                paper.filter_lines_with_values(draft.read(PAPER_LINES)).where(
                    "is_sheet"
                )
            )
        )
    if draft.has(AMENDED_SLOTS):
        line_dfs.append(sheets.rows_of(draft.read(AMENDED_SLOTS).where("is_sheet")))
    distinct_lines = reduce(
        DataFrame.union,
        (df.select(*MATCH_KEY, *SHEET_KEY, "line_no") for df in line_dfs),
    ).distinct()
    return distinct_lines.groupBy(MATCH_KEY).agg(count("*").alias("sheet_lines"))


def _rescore_affected_matches(
    draft: SnapshotTransaction, tables: Tables, sheets: KeySelection
) -> None:
    line_counts = materialize(_find_affected_matches(draft, tables, sheets))
    affected = KeySelection.of(line_counts, MATCH_KEY)
    changes = affected.rows_of(
        published.union_captured_changes(draft, tables.match_changes)
    )
    ledger_future = draft.alongside(published.update_ledger, draft, tables, changes)
    amendments = _rebuild_amendments(draft, tables, affected)

    settings = affected.narrow(tables.tournament_settings)
    scores = published.publish_scores(
        draft, affected.rows_of(tables.scores), settings, affected
    )
    boards = published.publish_boards(draft, complete_boards(scores), affected)
    segments = published.publish_audit(draft, boards, settings, affected)
    matches_with_rules = join_match_rules(
        affected.rows_of(tables.team_matches), settings
    )
    results = published.upsert_results(
        draft,
        rescore_segments(
            matches_with_rules, segments, affected.narrow(ledger_future.result())
        ),
    )

    report = with_slot_counts(results, get_slot_lineage(scores, amendments)).join(
        line_counts, MATCH_KEY
    )
    draft.replace(
        LAST_SHEET_RULING,
        report.select(
            *MATCH_KEY, "sheet_lines", *SLOT_COUNT_COLUMNS, *STORED_VALUE_COLUMNS
        ),
    )


def _rebuild_amendments(
    draft: SnapshotTransaction, tables: Tables, affected: KeySelection
) -> DataFrame:
    """Retract amendments from withdrawn sheets, and resolve the affected matches' slots from the remaining sources."""
    if draft.has(PAPER_LINES):
        publish_paper(draft, tables)
    published.retract_slots(draft, affected)
    filter_by_tournament = KeySelection.of(affected.keys, TOURNAMENT_KEY).rows_of
    active_sheets = published.exclude_withdrawn_sheets(
        draft, filter_by_tournament(tables.correction_uploads)
    )
    paper_amendments = affected.rows_of(
        get_paper_amendments(filter_by_tournament(tables.score_uploads), active_sheets)
    )
    return published.amend_slots(
        draft,
        affected,
        get_feed_amendments(affected.rows_of(tables.score_events)),
        paper_amendments,
    )
