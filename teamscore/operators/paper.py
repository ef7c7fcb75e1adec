"""Parse and merge paper records: score files and directors' correction sheets.

Each line assigns a score or a director's award to a slot. Later files override earlier ones, a sheet
overrides a score file with the same timestamp, and later lines override earlier ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, struct, when

from teamscore.keys import SLOT_KEY
from teamscore.operators.feed import collect_slot_scores
from teamscore.operators.uploads import ACCEPTED, KEY_FIELDS, parse_uploads
from teamscore.skew.groups import join_skewed_lookup

SCORE_FILES = "score_uploads"
SHEETS = "correction_uploads"
APPLIED = "applied"
SUPERSEDED = "superseded"
BLANK = "blank"
WITHDRAWN = "withdrawn"

# The two tables assign upload IDs independently, so the file key includes the source table.
FILE_KEY = ["source", "upload_id"]
SHEET_KEY = ["upload_id"]
LINE_KEY = [*FILE_KEY, "line_no"]
LINE_ORDER = ["uploaded_at", "is_sheet", "upload_id", "line_no"]
PAPER_VALUE_COLUMNS = ["score", "award", "mecz"]


def union_paper_files(
    score_uploads: DataFrame, correction_uploads: DataFrame
) -> DataFrame:
    """Union both upload tables, recording each file's table name in ``source``."""

    def select_with_source(uploads: DataFrame, source: str) -> DataFrame:
        return uploads.select(
            lit(source).alias("source"),
            "upload_id",
            "tournament_id",
            "uploaded_at",
            "body",
        )

    return select_with_source(score_uploads, SCORE_FILES).union(
        select_with_source(correction_uploads, SHEETS)
    )


def parse_paper_lines(files: DataFrame) -> DataFrame:
    """Parse the output of :func:`union_paper_files` into lines, allowing an ``award`` in the score field."""
    return parse_uploads(files, with_awards=True, file_key=FILE_KEY)


def sheet_lines(correction_uploads: DataFrame) -> DataFrame:
    """Apply :func:`parse_paper_lines` to correction sheets only."""
    return parse_paper_lines(correction_uploads.withColumn("source", lit(SHEETS)))


def find_malformed_sheets(correction_uploads: DataFrame) -> DataFrame:
    """Return the ``upload_id`` of each sheet with a line that fails to parse."""
    return (
        sheet_lines(correction_uploads)
        .where(col("status") != ACCEPTED)
        .select(SHEET_KEY)
        .distinct()
    )


def mark_withdrawn(
    lines: DataFrame, sheets: DataFrame, max_sheets: int | None = None
) -> DataFrame:
    """Set the status to ``withdrawn`` on all lines of the given sheets."""
    withdrawals = sheets.select(
        lit(SHEETS).alias("source"), *SHEET_KEY, lit(WITHDRAWN).alias("mark")
    )
    marked_lines = join_skewed_lookup(lines, withdrawals, FILE_KEY, "left", max_sheets)
    return marked_lines.withColumn("status", coalesce("mark", "status")).drop("mark")


def filter_lines_with_values(lines: DataFrame) -> DataFrame:
    """Keep accepted lines that have a score or an award, and add an ``is_sheet`` flag."""
    lines_with_values = lines.where((col("status") == ACCEPTED) & _has_score_or_award())
    return lines_with_values.withColumn("is_sheet", col("source") == SHEETS)


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line with a score or an award for each slot."""
    latest_line = F.max(struct(*LINE_ORDER, "source", *PAPER_VALUE_COLUMNS))
    return (
        filter_lines_with_values(lines)
        .groupBy(SLOT_KEY)
        .agg(latest_line.alias("last"))
        .select(*SLOT_KEY, "last.*")
    )


def with_line_status(
    lines: DataFrame, applied_lines: DataFrame, original_scores: DataFrame
) -> DataFrame:
    """Set each line's final ``status`` and add the slot's ``previous_scores`` to applied lines.

    ``original_scores`` holds the scores of the affected slots before paper records are applied.
    Lines are joined on the line key, so many lines for one slot do not skew the join.
    """
    overridden_scores = collect_slot_scores(original_scores)
    previous_scores = coalesce("listed", array().cast("array<int>")).alias(
        "previous_scores"
    )
    status = (
        when(col("status") != ACCEPTED, col("status"))
        .when(isnotnull("previous_scores"), APPLIED)
        .when(_has_score_or_award(), SUPERSEDED)
        .otherwise(BLANK)
    )
    return lines.join(
        applied_lines.join(overridden_scores, SLOT_KEY, "left").select(
            *LINE_KEY, previous_scores
        ),
        LINE_KEY,
        "left",
    ).select(
        *LINE_KEY,
        "tournament_id",
        status.alias("status"),
        *KEY_FIELDS,
        *PAPER_VALUE_COLUMNS,
        "previous_scores",
        "raw_line"
    )


def _has_score_or_award() -> Column:
    return isnotnull("score") | isnotnull("award")
