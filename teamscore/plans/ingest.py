"""Jobs that ingest scores into an archive and report on its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from teamscore.keys import SLOT_KEY
from teamscore.operators import amendments, feed, paper
from teamscore.operators.boards import pair_rooms
from teamscore.operators.feed import EVENT_COLUMNS
from teamscore.operators.segments import score_segments, segment_balances
from teamscore.operators.settings import build_tournament_inventory
from teamscore.operators.uploads import (
    select_accepted_scores,
    parse_uploads,
    select_rejected_lines,
)
from teamscore.plans.published import exclude_withdrawn_sheets, read_withdrawn_sheets
from teamscore.plans.table_names import OFFERED_SLOTS
from teamscore.sources.archive import (
    SALVAGED_FROM,
    Source,
    Tables,
    as_archive,
    load_table,
    load_tables,
    salvage_table,
    save_table,
)
from teamscore.sources.schemas import SCHEMAS
from teamscore.sources.scratch import (
    materialize,
    materialize_measuring,
    create_scratch_folder,
    short_lived_scratch,
)
from teamscore.sources.selection import KeySelection
from teamscore.sources.snapshots import (
    SnapshotTransaction,
    Snapshot,
    publish,
    publishing,
)

IMPORTED_UPLOADS = "imported_uploads"
UPLOAD_LINES = "upload_lines"
UPLOADED_SCORES = "uploaded_scores"
UPLOAD_QUARANTINE = "upload_quarantine"
MERGED_SCORES_TABLE = "merged_scores"
CONSOLIDATED_SCORES = "consolidated_scores"

# Tables for ingested paper files, their parsed lines, each line's status, and the derived outputs.
PAPER_FILES = "paper_files"
PAPER_LINES = "paper_lines"
PAPER_LINE_STATUS = "paper_account"
CURRENT_SCORES = "current_scores"
APPLIED_AWARDS = "applied_awards"
UNAPPLIED_LINES = "unapplied_lines"

SCORE_SOURCES = ("scores", "score_events", "score_uploads", "correction_uploads")


def archive_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Load the scoring tables and report each tournament's available data and whether it can be rescored."""
    tables = load_tables(
        spark,
        source,
        "scores",
        "team_matches",
        "tournament_settings",
        "opening_ledger",
        "tabvp",
    )
    return build_tournament_inventory(
        tables.scores,
        tables.team_matches,
        tables.tournament_settings,
        tables.opening_ledger,
        tables.tabvp,
    )


def import_score_uploads(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Parse uploaded score files into typed rows and quarantine malformed lines.

    Previously imported uploads are skipped. Returns every line imported so far.
    """
    uploads = load_table(spark, source, "score_uploads")
    with publishing(spark, out) as draft:
        if draft.has(IMPORTED_UPLOADS):
            uploads = uploads.join(
                draft.read(IMPORTED_UPLOADS), "upload_id", "left_anti"
            )
        draft.append(IMPORTED_UPLOADS, uploads.select("upload_id"))
        lines = draft.append(
            UPLOAD_LINES, parse_uploads(uploads).drop("uploaded_at")
        ).result()
        draft.append(UPLOADED_SCORES, select_accepted_scores(lines))
        draft.append(UPLOAD_QUARANTINE, select_rejected_lines(lines))
    return draft.read(UPLOAD_LINES)


def merge_score_events(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Upsert the feed's entries, amendments and withdrawals into the scores and publish the result.

    Conflicts between previously merged rows and feed events are resolved by ``seq``, so the result does not
    depend on batch boundaries and a late-arriving event never overwrites a newer one.
    """
    tables = load_tables(spark, source, "scores", "score_events")
    events = tables.score_events.select(EVENT_COLUMNS)
    with publishing(spark, out) as draft:
        if draft.has(MERGED_SCORES_TABLE):
            events = events.union(
                draft.read(MERGED_SCORES_TABLE)
                .where(isnotnull("seq"))
                .select(EVENT_COLUMNS)
            )
        draft.replace(MERGED_SCORES_TABLE, feed.merge_events(tables.scores, events))
    return draft.read(MERGED_SCORES_TABLE)


def consolidate_scores(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Merge the paper uploads, the terminal feed and the stored scores into one published table.

    Final rounds often exist only on paper or in the feed. Paper uploads include directors' correction sheets, and the
    latest file takes precedence. To use these scores in other jobs, point the archive's ``scores_from`` at this table.
    """
    tables = load_tables(spark, source, *SCORE_SOURCES)
    with short_lived_scratch(spark):
        paper_amendments = amendments.get_paper_amendments(
            tables.score_uploads, get_active_sheets(tables.correction_uploads, out)
        )
        feed_amendments = amendments.get_feed_amendments(tables.score_events)
        deduplicated = materialize(
            amendments.deduplicate_by_source_priority(
                feed_amendments,
                paper_amendments,
                about_rows=tables.score_events.count(),
            )
        )
        return publish(
            amendments.consolidate_scores(
                tables.scores, deduplicated, deduplicated.count()
            ),
            out,
            CONSOLIDATED_SCORES,
        )


def apply_paper_sheets(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Apply score files and correction sheets to the terminal and stored scores, and return each line's status.

    A line is ``applied``, ``superseded``, ``blank``, ``withdrawn`` or rejected with a reason. The snapshot contains
    ``current_scores``, ``applied_awards`` and ``unapplied_lines``. Each file is parsed once and its lines are
    stored, so files may arrive in any order and need not stay in the archive. The next rescore in the folder
    starts from these scores.
    """
    tables = load_tables(spark, source, *SCORE_SOURCES)
    files = paper.union_paper_files(tables.score_uploads, tables.correction_uploads)
    with short_lived_scratch(spark), publishing(spark, out) as draft:
        if draft.has(PAPER_FILES):
            files = files.join(draft.read(PAPER_FILES), paper.FILE_KEY, "left_anti")
        draft.append(PAPER_FILES, files.select(paper.FILE_KEY))
        draft.append(PAPER_LINES, paper.parse_paper_lines(files))
        publish_paper(draft, tables)
    return draft.read(PAPER_LINE_STATUS)


def publish_paper(draft: SnapshotTransaction, tables: Tables) -> None:
    """Write the tables derived from the folder's stored paper lines, without applying withdrawn sheets."""
    feed_future = draft.alongside(
        materialize, amendments.get_feed_amendments(tables.score_events)
    )
    lines = draft.read(PAPER_LINES)
    if withdrawn := read_withdrawn_sheets(draft):
        lines = paper.mark_withdrawn(lines, withdrawn.keys, withdrawn.count)
    applied_lines, metrics = materialize_measuring(
        paper.get_latest_lines(lines), slots=count("*")
    )
    paper_amendments = amendments.to_amendments(applied_lines, amendments.PAPER)
    candidate_count = feed_future.result().count() + metrics["slots"]
    candidates_future = draft.replace(
        OFFERED_SLOTS,
        amendments.deduplicate_by_source_priority(
            feed_future.result(), paper_amendments, about_rows=candidate_count
        ),
    )
    draft.alongside(
        lambda: draft.replace(
            CURRENT_SCORES,
            amendments.upsert_scores(
                tables.scores, candidates_future.result(), candidate_count
            ),
        )
    )
    draft.replace(
        APPLIED_AWARDS,
        applied_lines.where(isnotnull("award")).select(
            *SLOT_KEY, "award", *paper.LINE_KEY
        ),
    )

    filter_to_paper_slots = KeySelection(
        applied_lines.select(SLOT_KEY), metrics["slots"], scattered=True
    ).rows_of
    stored_scores = materialize(filter_to_paper_slots(tables.scores))
    feed_amendments = filter_to_paper_slots(feed_future.result())
    previous_scores = amendments.upsert_scores(
        stored_scores, feed_amendments, metrics["slots"]
    )
    line_status = draft.replace(
        PAPER_LINE_STATUS, paper.with_line_status(lines, applied_lines, previous_scores)
    ).result()
    unapplied_lines = line_status.where(
        col("status") != paper.APPLIED
    ).withColumnRenamed("status", "reason")
    draft.replace(
        UNAPPLIED_LINES,
        unapplied_lines.select(*paper.LINE_KEY, "tournament_id", "reason", "raw_line"),
    )


def get_active_sheets(correction_uploads: DataFrame, out: str | None) -> DataFrame:
    """Return the correction sheets, excluding any withdrawn in the output folder if one is given."""
    if out is None:
        return correction_uploads
    return exclude_withdrawn_sheets(
        Snapshot(correction_uploads.sparkSession, out), correction_uploads
    )


def salvage_text_export(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    table: str = "match_changes",
) -> DataFrame:
    """Load a corrupt CSV or JSON table, publish its valid records as typed rows, and quarantine the rest.

    Returns every record with its source ``file``: ``loaded`` with its values, or ``quarantined`` with its raw text.
    """
    valid_df, corrupt_df = salvage_table(spark, source, table, out)
    columns = SCHEMAS[table].names
    format_column = lit(as_archive(source).format).alias("format")
    loaded_df = valid_df.select(
        format_column,
        lit("loaded").alias("status"),
        *columns,
        col(SALVAGED_FROM).alias("file"),
    )
    quarantined_df = corrupt_df.select(
        format_column, lit("quarantined").alias("status"), "file", "raw_record"
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def bucket_scores(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket scores by match so later jobs can pair and aggregate them without a shuffle, and return their balances.

    Writes to ``<out>/scores.parquet``, which must not exist yet. To use it in other jobs, point the archive's
    ``scores_from`` at it. ``buckets`` defaults to the session's number of shuffle partitions.
    """
    tables = load_tables(spark, source, "scores", "tournament_settings")
    out = out or create_scratch_folder(spark)
    save_table(
        tables.scores,
        out,
        "scores",
        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return segment_balances(
        score_segments(
            pair_rooms(load_table(spark, out, "scores")), tables.tournament_settings
        )
    )
