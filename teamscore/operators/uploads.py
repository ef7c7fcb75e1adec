"""Parse and validate score files uploaded for rounds that were scored on paper."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    get,
    greatest,
    isnull,
    posexplode,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from teamscore.functions.parsing import NULL_FIELDS, parse_award, parse_integer
from teamscore.keys import SLOT_KEY

KEY_FIELDS = ["rnd", "segment", "tabl", "board", "room"]
VALUE_FIELDS = ["score", "mecz"]
FIELDS = [*KEY_FIELDS, *VALUE_FIELDS]
HEADER = ",".join(FIELDS)

ACCEPTED = "ok"

# Large files are repartitioned into chunks of this many lines so that they are parsed in parallel.
LINES_PER_RUN = 1_000


def extract_field(name: str, fields: Column) -> Column:
    """Return the named field of a split line with spaces trimmed, or null if the line has too few fields."""
    return trim(get(fields, FIELDS.index(name)))


def split_upload_lines(uploads: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Explode each file into lines numbered from 1, dropping blank lines and headers."""
    lines = split(regexp_replace("body", "\\A\ufeff", ""), "\n")
    return (
        uploads.select(
            *file_key,
            "tournament_id",
            "uploaded_at",
            posexplode(lines).alias("index", "piece"),
        )
        .withColumns(
            {
                "line_no": col("index") + 1,
                "raw_line": regexp_replace("piece", r"\r\z", ""),
            }
        )
        .drop("index", "piece")
        .where(~col("raw_line").isin("", HEADER))
        .repartition(*file_key, floor(col("line_no") / LINES_PER_RUN))
    )


def parse_uploads(
    uploads: DataFrame,
    with_awards: bool = False,
    file_key: Sequence[str] = ("upload_id",),
) -> DataFrame:
    """Parse uploads into one row per line with a ``status``. Typed fields are null unless the status is ``ok``.

    A rejected line reports its first failed check: ``field_count``, ``bad_key`` (a key field
    is not an integer) or ``bad_value`` (``score`` or ``mecz`` is neither an integer nor empty).
    If ``with_awards`` is set, the score field may hold a director's ``award`` instead.
    """
    fields = col("fields")
    raw_values = {name: extract_field(name, fields) for name in FIELDS}
    parsed_values = {name: parse_integer(raw_values[name]) for name in FIELDS}
    is_invalid = {
        name: isnull(name) & ~raw_values[name].isin(*NULL_FIELDS)
        for name in VALUE_FIELDS
    }
    if with_awards:
        parsed_values["award"] = parse_award(raw_values["score"])
        is_invalid["score"] &= isnull("award")
    status = (
        when(size(fields) != len(FIELDS), "field_count")
        .when(greatest(*(isnull(name) for name in KEY_FIELDS)), "bad_key")
        .when(greatest(*is_invalid.values()), "bad_value")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("status") == ACCEPTED
    typed_cols = [when(is_accepted, col(name)).alias(name) for name in parsed_values]
    return (
        split_upload_lines(uploads, file_key)
        .withColumn("fields", split("raw_line", ","))
        .withColumns(parsed_values)
        .withColumn("status", status)
        .select(
            *file_key,
            "line_no",
            "tournament_id",
            "status",
            *typed_cols,
            "raw_line",
            "uploaded_at",
        )
    )


def select_accepted_scores(lines: DataFrame) -> DataFrame:
    """Return the valid lines in the schema of the scores table."""
    return lines.where(col("status") == ACCEPTED).select(*SLOT_KEY, *VALUE_FIELDS)


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location and rejection reason."""
    return lines.where(col("status") != ACCEPTED).select(
        "upload_id",
        "line_no",
        "tournament_id",
        col("status").alias("reason"),
        "raw_line",
    )
