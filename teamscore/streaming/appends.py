"""Read published append-only tables as streaming sources.

Table folders cannot be streamed directly because they also contain uncommitted parts from running or failed
jobs. Snapshot manifests are safe to stream because each is written atomically after its data. The stream carries
a commit notification per snapshot, checkpointed like any other file, and each batch resolves these to appended rows.

Delivery is at least once: rows are redelivered when small parts are compacted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, substring_index

from teamscore.sources.archive import stream_options
from teamscore.sources.snapshots import SNAPSHOT_FOLDER, Snapshot, split_location

_TABLE = "_followed_table"
_VERSION = "_followed_version"

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def with_commit_notifications(
    df: DataFrame, locations: Sequence[str], files_per_batch: int | None = None
) -> DataFrame:
    """Union ``df`` with commit notifications for each ``<output folder>/<table>`` location, which need not exist yet.

    If ``df`` is not a streaming DataFrame, only its schema is used.
    """
    reader = df.sparkSession.readStream.options(
        **stream_options(files_per_batch), pathGlobFilter="*.json"
    )
    version = (
        substring_index("_metadata.file_name", ".", 1).cast("long").alias(_VERSION)
    )
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]

    def stream_notifications(location: str) -> DataFrame:
        # Use a glob because, unlike a literal path, it does not require the folder to exist yet.
        manifests = reader.text(f"{split_location(location)[0]}/{{{SNAPSHOT_FOLDER}}}")
        return manifests.select(*null_columns, lit(location).alias(_TABLE), version)

    return reduce(
        _union,
        [*([df] if df.isStreaming else []), *map(stream_notifications, locations)],
    )


def resolve_batch_rows(batch: DataFrame) -> DataFrame | None:
    """Replace the notifications in a :func:`with_commit_notifications` batch with the appended rows.

    Return None if the batch contains only notifications for snapshots that appended nothing.
    """
    data_df = batch.where(isnull(_TABLE)).drop(_TABLE, _VERSION)
    dfs = []
    for location, min_version, max_version in (
        batch.groupBy(_TABLE).agg(F.min(_VERSION), F.max(_VERSION)).collect()
    ):
        if location is None:
            dfs.append(data_df)
            continue
        out, table_name = split_location(location)
        appended_df = Snapshot(batch.sparkSession, out, max_version).appended_since(
            table_name, min_version
        )
        if appended_df is not None:
            dfs.append(appended_df.to(data_df.schema.toNullable()))
    return reduce(_union, dfs) if dfs else None
