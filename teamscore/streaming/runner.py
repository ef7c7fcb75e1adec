"""Run a streaming query that publishes one snapshot of the output directory per micro-batch."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from teamscore.sources import files
from teamscore.sources.archive import Source, Tables, load_tables
from teamscore.sources.scratch import create_scratch_folder, short_lived_scratch
from teamscore.sources.snapshots import (
    SnapshotTransaction,
    Snapshot,
    retry_on_conflict,
    publishing,
)
from teamscore.streaming.appends import resolve_batch_rows, with_commit_notifications

# Late data is never dropped, so state is never evicted and must be stored off the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes the available files and stops. Set ``every`` to an interval such as
    ``"30 seconds"`` to keep it running. ``files_per_batch`` splits a backlog across micro-batches.
    After ``idle_seconds`` without a batch, the runner checks whether new matches or settings require a refresh.
    """

    every: str | None = None
    files_per_batch: int | None = None
    idle_seconds: int = 60


AVAILABLE_NOW = TriggerConfig()


def make_static_table_loader(
    spark: SparkSession,
    source: Source,
    trigger_config: TriggerConfig,
    *table_names: str,
) -> Callable[[], Tables]:
    """Validate the static tables of a stream-static join and return a loader to call for each batch.

    Long-running queries reload the tables on every call to pick up new tournaments and matches.
    """
    initial_tables = load_tables(spark, source, *table_names)
    return lambda: (
        load_tables(spark, source, *table_names)
        if trigger_config.every
        else initial_tables
    )


def run_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[SnapshotTransaction, DataFrame], None],
    output_dir: str | None,
    trigger_config: TriggerConfig,
    needs_refresh: Callable[[SnapshotTransaction], bool] = lambda txn: False,
    upstream_paths: Sequence[str] = (),
) -> Snapshot:
    """Write each micro-batch to a new snapshot with ``process_batch`` and return the final snapshot.

    The checkpoint is stored in the output directory, so a rerun resumes from it. A batch that was in
    flight when the query stopped is replayed, so ``process_batch`` must be idempotent.

    A change to a static table can also make the output stale. An idle stream therefore calls
    ``needs_refresh`` and, if it returns true, passes an empty batch to ``process_batch``.

    Batches also include rows appended to the published tables at ``upstream_paths``.
    If another job publishes to the directory during a batch, the batch is retried on top of that snapshot.
    """
    spark = stream_df.sparkSession
    output_dir = output_dir or create_scratch_folder(spark)
    upstream_paths = sorted(
        {files.qualify_path(spark, path) for path in upstream_paths}
    )
    last_txn, write_lock = None, threading.Lock()

    def publish(df: DataFrame | None = None, batch_id: int | None = None) -> None:
        """Publish a batch, or any pending refresh if no batch is given."""
        nonlocal last_txn
        with write_lock:
            known_version = (
                last_txn.version if last_txn and last_txn.is_latest() else None
            )
            with short_lived_scratch(spark), publishing(
                spark, output_dir, after=known_version
            ) as txn:
                if df is not None:
                    process_batch(txn, df)
                    txn.marks[name] = batch_id
                elif name not in txn.marks or needs_refresh(txn):
                    # If no data has arrived yet, an empty batch creates the tables.
                    process_batch(
                        txn, spark.createDataFrame([], stream_df.schema).where("false")
                    )
                    txn.marks.setdefault(name, None)
            last_txn = txn

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved_df = resolve_batch_rows(batch_df) if upstream_paths else batch_df
        if resolved_df is not None:
            retry_on_conflict(lambda: publish(resolved_df, batch_id))

    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    input_df = (
        with_commit_notifications(
            stream_df, upstream_paths, trigger_config.files_per_batch
        )
        if upstream_paths
        else stream_df
    )
    with _apply_default_conf(spark, STATE_STORE_DEFAULTS):
        query = (
            input_df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option(
                "checkpointLocation",
                _get_checkpoint_location(output_dir, name, stream_df, upstream_paths),
            )
            .trigger(**trigger_kwargs)
            .start()
        )
    try:
        last_seen_txn, terminated = None, False
        while not terminated:
            terminated = query.awaitTermination(trigger_config.idle_seconds)
            if last_txn is last_seen_txn and (
                terminated or not query.status["isDataAvailable"]
            ):
                retry_on_conflict(publish)
            last_seen_txn = last_txn
    finally:
        query.stop()
    return Snapshot(spark, output_dir, last_txn.version)


def _get_checkpoint_location(
    output_dir: str, name: str, stream_df: DataFrame, upstream_paths: Sequence[str]
) -> str:
    """Return the checkpoint path for this list of sources. Changing the list reprocesses the input idempotently."""
    if not upstream_paths:
        return f"{output_dir}/_checkpoints/{name}"
    output_prefix = files.qualify_path(stream_df.sparkSession, output_dir) + "/"
    sources = [
        stream_df.isStreaming,
        *(path.removeprefix(output_prefix) for path in upstream_paths),
    ]
    return f"{output_dir}/_checkpoints/{name}-{hashlib.sha256(repr(sources).encode()).hexdigest()[:12]}"


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
