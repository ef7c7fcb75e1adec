"""Validate that every file of a table has the declared columns, and discover any extra columns."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    json_object_keys,
    lit,
    replace,
    size,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from teamscore.sources.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP

TYPED_FORMATS = ("parquet", "orc")

# One sentinel per type, unlikely to occur in a file or within its min/max range. The choice only affects performance.
MISSING_COLUMN_SENTINELS = {
    INT: "-2147480321",
    BIGINT: "-9223372036854770321L",
    DOUBLE: "-1.234E300",
    STRING: "'\U0010fffd'",
    TIMESTAMP: "TIMESTAMP '9876-05-04 03:02:01Z'",
}


class ArchiveError(ValueError):
    """Raised when a table is missing, already exists, or does not match its declared schema."""


def resolve_schema(
    spark: SparkSession,
    location: str,
    file_format: str,
    options: Mapping[str, object],
    declared_schema: StructType,
) -> StructType:
    """Validate the files against the declared schema and return it extended with any extra columns.

    Partition columns derived from folder names use their declared types.
    """
    try:
        df = (
            spark.read.text(location)
            if file_format == "json"
            else _read_with_merged_schema(spark, location, file_format, options)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared_schema
    paths = df._jdf.inputFiles()
    if not len(paths) or not df.columns:
        return declared_schema

    partition_cols = set(re.findall(r"/([^/=]+)=[^/]*(?=/)", paths[0])) - set(
        re.findall(r"([^/=]+)=", location)
    )
    data_schema = StructType(
        [field for field in declared_schema if field.name not in partition_cols]
    )
    if file_format == "json":
        actual_schema = _resolve_json_schema(df, location, options, data_schema)
    else:
        actual_schema = df.schema
        validate_columns(
            location, actual_schema, data_schema, typed=file_format in TYPED_FORMATS
        )
    if file_format in TYPED_FORMATS and len(paths) > 1:
        for (path,) in _find_suspect_files(
            spark, location, file_format, data_schema
        ).toLocalIterator():
            validate_columns(
                path, spark.read.load(path, file_format).schema, data_schema, typed=True
            )

    if file_format == "csv":
        # CSV fields are matched by position, so the schema must follow the header order.
        return StructType(
            [
                declared_schema[f.name] if f.name in declared_schema.names else f
                for f in actual_schema
            ]
        )
    return StructType(
        [
            *declared_schema,
            *(
                field
                for field in actual_schema
                if field.name not in declared_schema.names
            ),
        ]
    )


def validate_columns(
    location: str, actual_schema: StructType, declared_schema: StructType, typed: bool
) -> None:
    """Raise :class:`ArchiveError` if a declared column is missing or, when ``typed``, has an incompatible type."""
    errors = []
    for field in declared_schema:
        if field.name not in actual_schema.names:
            errors.append(f"column {field.name} is missing")
        elif typed and not _is_compatible_type(
            actual_schema[field.name].dataType, field.dataType
        ):
            actual = actual_schema[field.name].dataType.simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise ArchiveError(f"{location}: {'; '.join(errors)}")


def _is_compatible_type(actual_type: DataType, declared_type: DataType) -> bool:
    """Return whether the types match. A timestamp without a time zone is accepted as a UTC timestamp."""
    return actual_type == declared_type or (
        actual_type == TimestampNTZType() and declared_type == TIMESTAMP
    )


def _read_with_merged_schema(
    spark: SparkSession, location: str, file_format: str, options: Mapping[str, object]
) -> DataFrame:
    try:
        return spark.read.load(location, file_format, mergeSchema=True, **options)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise ArchiveError(
            f"{location}: its files give a column different types: {error.java_exception}"
        ) from error


def _find_suspect_files(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> DataFrame:
    """Find files that may be missing a column, using a distributed scan.

    Schema merging hides such files by reading the missing column as null. Here it defaults to a sentinel
    instead. Files that have the column are skipped using min/max statistics, or dictionary filtering where
    integers span the whole range. Either mechanism must rule out an entire predicate, so there are two scans.
    """
    sentinel_fields = [
        StructField(
            f.name,
            f.dataType,
            metadata={"EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[f.dataType]},
        )
        for f in schema
    ]
    df = spark.read.load(location, file_format, StructType(sentinel_fields))
    scans = []
    for is_int_scan in (True, False):
        predicates = [
            col(f.name) == expr(MISSING_COLUMN_SENTINELS[f.dataType])
            for f in schema
            if (f.dataType == INT) == is_int_scan
        ]
        scans.append(
            df.where(reduce(operator.or_, predicates, lit(False))).select(file_path())
        )
    return reduce(DataFrame.union, scans).distinct()


def file_path() -> Column:
    """Return each row's URL-decoded source file path as a column named ``path``."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "path"
    )


def _resolve_json_schema(
    lines_df: DataFrame,
    location: str,
    options: Mapping[str, object],
    declared_schema: StructType,
) -> StructType:
    """Validate the JSON keys of each file. Schema inference runs only if there are undeclared keys."""
    declared_cols = lit(declared_schema.names)
    keys_df = lines_df.select(
        file_path(), explode(json_object_keys("value")).alias("key")
    )
    file_keys_df = keys_df.groupBy("path").agg(collect_set("key").alias("keys"))
    first_invalid_expr = F.min(
        when(size(array_except(declared_cols, "keys")) > 0, struct("path", "keys"))
    )
    invalid_file, has_extra_keys = file_keys_df.select(
        first_invalid_expr, bool_or(size(array_except("keys", declared_cols)) > 0)
    ).first()
    if invalid_file:
        validate_columns(
            invalid_file.path,
            StructType([StructField(key, STRING) for key in invalid_file[1]]),
            declared_schema,
            typed=False,
        )
    return (
        lines_df.sparkSession.read.load(location, "json", **options)
        if has_extra_keys
        else lines_df.drop("value")
    ).schema
