"""Resolve each slot's current score by source priority: paper, then the terminal feed, then the stored scores.

An *amendment* is an update to a slot from paper or the feed, with its ``source`` and its version in that source.
Amendments are totally ordered, so merging them is idempotent and independent of order and batching.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, lit, row_number
from pyspark.sql.types import BooleanType, StructType

from teamscore.keys import SLOT_KEY
from teamscore.operators.feed import get_latest_scores
from teamscore.operators.paper import (
    LINE_ORDER,
    get_latest_lines,
    union_paper_files,
    parse_paper_lines,
)
from teamscore.operators.slot_sets import (
    BLOCK_KEY,
    MASK_COLUMN,
    is_in_mask,
    pack_slots,
    unpack_slots,
    diff_slot_masks,
    with_block_columns,
    drop_block_columns,
)
from teamscore.operators.uploads import VALUE_FIELDS
from teamscore.skew import groups
from teamscore.skew.groups import join_skewed_lookup, spread
from teamscore.sources.schemas import BIGINT, INT, SCHEMAS, STRING, TIMESTAMP
from teamscore.sources.scratch import materialize, materialize_measuring

PAPER, FEED, STORED = SOURCES = ("paper", "feed", "stored")

# Paper lines are versioned by file and line number, feed events by seq. The other source's columns are null.
VERSION_COLUMNS = [*LINE_ORDER, "seq"]

_SCHEMA = (
    StructType(list(SCHEMAS["scores"]))
    .add("award", INT)
    .add("source", STRING)
    .add("uploaded_at", TIMESTAMP)
    .add("is_sheet", BooleanType())
    .add("upload_id", BIGINT)
    .add("line_no", INT)
    .add("seq", BIGINT)
)


def get_feed_amendments(events: DataFrame) -> DataFrame:
    """Return the latest event for each slot as an amendment. A null score clears the stored score."""
    return to_amendments(get_latest_scores(events), FEED)


def get_paper_amendments(
    score_uploads: DataFrame, correction_uploads: DataFrame
) -> DataFrame:
    """Return the latest paper line for each slot, ignoring blank lines. An award leaves the slot's score null."""
    lines = materialize(
        parse_paper_lines(union_paper_files(score_uploads, correction_uploads)).drop(
            "raw_line"
        )
    )
    return to_amendments(get_latest_lines(lines), PAPER)


def deduplicate_by_source_priority(
    *tables: DataFrame, about_rows: int = 0
) -> DataFrame:
    """Keep each slot's latest amendment from its highest-priority source. Each table must have one row per slot.

    ``about_rows`` is the estimated row count across all tables and only affects the number of tasks.
    """
    if len(tables) == 1:
        return tables[0]
    candidates = spread(
        with_block_columns(reduce(DataFrame.unionByName, tables)), BLOCK_KEY, about_rows
    )
    slot_window = Window.partitionBy(*BLOCK_KEY, "board", "room")
    priority_window = slot_window.orderBy(
        desc(col("source") == PAPER), *map(desc, VERSION_COLUMNS)
    )
    ranked = candidates.withColumn("_rank", row_number().over(priority_window))
    return drop_block_columns(ranked.where(col("_rank") == 1).drop("_rank"))


def upsert_scores(
    scores: DataFrame, amendments: DataFrame, max_amendments: int | None = None
) -> DataFrame:
    """Upsert amendments, replacing all rows of each amended slot. Scores are not shuffled if amendments are few."""
    unchanged = _exclude_amended_slots(scores, amendments, max_amendments)
    return unchanged.unionByName(
        amendments.select(*SLOT_KEY, *VALUE_FIELDS), allowMissingColumns=True
    )


def consolidate_scores(
    scores: DataFrame, amendments: DataFrame, max_amendments: int | None = None
) -> DataFrame:
    """Upsert amendments as in :func:`upsert_scores`, adding each row's ``source``."""
    unchanged = _exclude_amended_slots(scores, amendments, max_amendments).withColumn(
        "source", lit(STORED)
    )
    return unchanged.unionByName(
        amendments.select(*SLOT_KEY, *VALUE_FIELDS, "source"), allowMissingColumns=True
    )


def get_slot_lineage(scores: DataFrame, amendments: DataFrame | None) -> DataFrame:
    """Return the source and version of each distinct slot in the amended scores. Stored slots have no version."""
    columns = [*SLOT_KEY, "source", *VERSION_COLUMNS]
    if amendments is None:
        return to_amendments(unpack_slots(pack_slots(scores)), STORED).select(columns)
    amendments = amendments.dropna(subset=SLOT_KEY)
    is_unpublished = col("only_second") != 0
    blocks, metrics = materialize_measuring(
        diff_slot_masks(scores, amendments), unpublished=count_if(is_unpublished)
    )
    stored = to_amendments(
        unpack_slots(blocks.withColumnRenamed("only_first", MASK_COLUMN)), STORED
    )
    unpublished = blocks.where(is_unpublished).select(
        *BLOCK_KEY, col("only_second").alias(MASK_COLUMN)
    )
    joined = join_skewed_lookup(
        with_block_columns(amendments),
        unpublished,
        BLOCK_KEY,
        "left",
        metrics["unpublished"],
    )
    return stored.select(columns).union(joined.where(~is_in_mask()).select(columns))


def to_amendments(df: DataFrame, source: str) -> DataFrame:
    """Convert rows with a slot key, values and their source's version columns to the amendment schema."""
    return df.withColumn("source", lit(source)).to(_SCHEMA)


def _exclude_amended_slots(
    scores: DataFrame, amendments: DataFrame, max_amendments: int | None
) -> DataFrame:
    if max_amendments is None or max_amendments <= groups.MOST_BROADCAST_KEYS:
        return join_skewed_lookup(
            scores, amendments.select(SLOT_KEY), SLOT_KEY, "left_anti", max_amendments
        )
    joined = join_skewed_lookup(
        with_block_columns(scores),
        pack_slots(amendments),
        BLOCK_KEY,
        "left",
        max_amendments,
    )
    return drop_block_columns(joined.where(~is_in_mask()))
