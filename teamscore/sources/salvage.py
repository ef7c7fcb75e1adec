"""Read CSV and JSON files record by record, so that a corrupt record never affects the others.

Records are parsed with Spark's built-in functions, but its multi-line CSV reader cannot be used to find record
boundaries: a record truncated inside quotes would consume the following records and could even parse as valid.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    from_csv,
    from_json,
    is_valid_utf8,
    json_array_length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from teamscore.session import add_package_to_worker_path
from teamscore.sources.columns import file_path
from teamscore.sources.schemas import STRING

_CORRUPT_RECORD_COLUMN = "_damaged_text"
_RECORDS_PER_BATCH = 2_000

# A CSV line either completes its record or ends inside a quoted field. Anything else is malformed.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?"
_COMPLETE_RECORD_RE = re.compile(_RECORD_PATTERN.encode())
_UNCLOSED_QUOTE_RE = re.compile(
    rf"(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}".encode()
)


def read_records(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: StructType,
    options: Mapping[str, object],
) -> DataFrame:
    """Return each record's source ``file`` and either the parsed ``record`` or, if corrupt, its ``raw_record``.

    A record is corrupt if it is invalid UTF-8, is malformed or truncated, has the wrong number of CSV fields, or
    contains a value of the wrong type. Blank lines and CSV headers are skipped. A CSV file whose header
    lists the columns in a different order fails the job, since its records would be parsed incorrectly.
    """
    lines_df = spark.read.text(location, lineSep="\n")
    partition_cols = [name for name in schema.names if name in lines_df.columns[1:]]
    data_schema = StructType(
        [field for field in schema if field.name not in partition_cols]
    )
    partition_values = (
        col(name).cast(schema[name].dataType).alias(name) for name in partition_cols
    )
    origin = struct(file_path(), *partition_values).alias("origin")
    records = (
        _assemble_csv_records(lines_df, origin)
        if options.get("multiLine")
        else lines_df.select(origin, "value")
    )

    text = regexp_replace(make_valid_utf8("value"), "\\A\ufeff|\\r\\z", "").alias(
        "text"
    )
    records = records.select(
        "origin", text, is_valid_utf8("value").alias("legible")
    ).where(trim("text") != "")
    parse_options = {
        name: str(value)
        for name, value in options.items()
        if name not in ("header", "multiLine")
    }
    parse_options |= {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parse = _parse_csv if file_format == "csv" else _parse_json
    parsed_df = parse(
        records,
        StructType([*data_schema, StructField(_CORRUPT_RECORD_COLUMN, STRING)]),
        parse_options,
    )

    is_valid = (
        col("legible")
        & col("well_formed")
        & col("parsed")[_CORRUPT_RECORD_COLUMN].isNull()
    )
    values = (
        col("origin" if name in partition_cols else "parsed")[name].alias(name)
        for name in schema.names
    )
    return parsed_df.select(
        col("origin.path").alias("file"),
        when(is_valid, struct(*values)).alias("record"),
        when(~is_valid, col("text")).alias("raw_record"),
    )


def join_csv_lines(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Assemble the lines of a single file into CSV records.

    A line with an unclosed quote is joined with the following lines only if they close it properly.
    Otherwise it is yielded on its own, and those lines are reprocessed as separate records.
    """
    line_iter, pushback_buffer = iter(lines), deque()

    def read_next_line() -> bytes | None:
        return pushback_buffer.popleft() if pushback_buffer else next(line_iter, None)

    while (first_line := read_next_line()) is not None:
        record_lines = [first_line]
        if b'"' in first_line and _UNCLOSED_QUOTE_RE.fullmatch(first_line):
            while (line := read_next_line()) is not None:
                record_lines.append(line)
                if not _UNCLOSED_QUOTE_RE.fullmatch(b'"' + line):
                    break
            if line is None or not _COMPLETE_RECORD_RE.fullmatch(b'"' + line):
                pushback_buffer.extendleft(reversed(record_lines[1:]))
                del record_lines[1:]
        yield b"\n".join(record_lines)


def _assemble_csv_records(lines_df: DataFrame, origin: Column) -> DataFrame:
    """Assemble a DataFrame of lines into CSV records.

    Record boundaries depend on all preceding lines, so each file streams through one task, as in Spark's reader.
    """
    add_package_to_worker_path(lines_df.sparkSession)
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    indexed_df = lines_df.select(origin, col("value").cast("binary"), line_position)
    sorted_df = (
        indexed_df.repartition("origin")
        .sortWithinPartitions("origin", "place")
        .drop("place")
    )
    return sorted_df.mapInArrow(_join_line_batches, sorted_df.schema).withColumn(
        "value", col("value").cast("string")
    )


def _join_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["origin"].field("path")).run_ends.to_pylist()]
        )
    )
    for origin, file_slices in groupby(slices, lambda lines: lines["origin"][0]):
        records = join_csv_lines(
            line for lines in file_slices for line in lines["value"].to_pylist()
        )
        while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                {
                    "origin": pa.repeat(origin, len(batch_records)),
                    "value": batch_records,
                }
            )


def _parse_csv(
    records: DataFrame, schema: StructType, options: dict[str, str]
) -> DataFrame:
    tokens = split(translate("text", '"', ""), ",")
    expected_header = lit(schema.names[:-1])
    is_header = contains("text", lit(schema.names[0])) & (
        sort_array(tokens) == sort_array(expected_header)
    )
    header_error = raise_error(
        concat("origin.path", lit(": its header differs from that of the other files"))
    )
    is_record = (
        when(~is_header, True)
        .when(tokens == expected_header, False)
        .otherwise(header_error)
    )
    return records.where(is_record).withColumns(
        {
            "parsed": from_csv("text", schema.toDDL(), options),
            "well_formed": col("text").rlike(rf"\A{_RECORD_PATTERN}\z")
            | ~col("text").rlike('(\\A|,)"'),
        }
    )


def _parse_json(
    records: DataFrame, schema: StructType, options: dict[str, str]
) -> DataFrame:
    """Parse JSON lines, marking a line as well-formed only if it contains exactly one object.

    The parser stops after the first value, so it would silently drop a second record on the same line.
    """
    is_single_value = json_array_length(concat(lit("["), "text", lit("]"))).eqNullSafe(
        1
    )
    is_single_object = is_single_value & col("text").rlike(r"\A\s*\{")
    return records.withColumns(
        {"parsed": from_json("text", schema, options), "well_formed": is_single_object}
    )
