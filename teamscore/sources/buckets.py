"""Tables bucketed by match key, so that aggregations by board, segment or match need no shuffle.

Spark reads bucketing metadata only from its catalog. The bucket count is stored in a small sidecar file, and
the table is registered in the catalog just long enough to write or open it.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from teamscore.keys import MATCH_KEY
from teamscore.skew.groups import find_large_groups
from teamscore.sources import files

_LAYOUT_FILE = "_buckets.json"

logger = logging.getLogger(__name__)


def write_bucketed(
    df: DataFrame, location: str, file_format: str, num_buckets: int
) -> None:
    """Write a table bucketed by match key, with one sorted file per bucket.

    Each bucket is read by a single task, so fall back to an unbucketed write if a match is too large for one task.
    """
    spark = df.sparkSession
    if find_large_groups(df, MATCH_KEY):
        logger.warning(
            "writing %s without buckets, because a match is too large for one task",
            location,
        )
        df.write.save(location, file_format)
        return
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.repartition(num_buckets, *MATCH_KEY)
            .write.bucketBy(num_buckets, *MATCH_KEY)
            .sortBy(*MATCH_KEY)
        )
        writer.saveAsTable(
            table_name, file_format, path=files.qualify_path(spark, location)
        )
    file_count, total_bytes, _ = files.get_location_stats(spark, location)
    layout = {"buckets": num_buckets, "files": file_count, "bytes": total_bytes}
    files.create_text(spark, f"{location}/{_LAYOUT_FILE}", json.dumps(layout))


def read_bucketed(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> DataFrame | None:
    """Read a bucketed table. Return None if it is not bucketed or files were added or removed since the write."""
    if not files.is_folder(spark, location) or not files.exists(
        spark, f"{location}/{_LAYOUT_FILE}"
    ):
        return None
    layout_json = files.read_text(spark, f"{location}/{_LAYOUT_FILE}")
    layout = json.loads(layout_json)
    if files.get_location_stats(spark, location)[:2] != (
        layout["files"] + 1,
        layout["bytes"] + len(layout_json),
    ):
        logger.warning(
            "reading %s without its buckets, because its files have changed", location
        )
        return None
    escaped_path = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING {file_format} "
            f"CLUSTERED BY ({', '.join(MATCH_KEY)}) INTO {int(layout['buckets'])} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    table_name = f"teamscore_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
