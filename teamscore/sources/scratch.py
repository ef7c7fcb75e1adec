"""Materialize intermediate tables on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from teamscore.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Parquet updates these optional histograms for every value, but Spark never reads them. Min/max statistics are kept.
PARQUET_OPTIONS = {"parquet.size.statistics.enabled": False}

_scratch_folder_override: ContextVar[str | None] = ContextVar(
    "own_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="teamscore-")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage for the lifetime of the application."""
    return files.TemporaryFolder(spark, get_shared_folder(spark)).location


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[files.TemporaryFolder]:
    """Write all tables materialized in this context to one folder, leaving cleanup to the caller."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scratch_folder_override.set(folder.location)
    try:
        yield folder
    finally:
        _scratch_folder_override.reset(token)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit, so long-running streams do not accumulate them."""
    with own_scratch(spark) as folder:
        try:
            yield
        finally:
            folder.remove()


def materialize(rows: DataFrame, **write_options: Any) -> DataFrame:
    """Write rows to a scratch table and read them back to truncate lineage and avoid recomputation."""
    spark = rows.sparkSession
    location = f"{_scratch_folder_override.get() or create_scratch_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.options(**PARQUET_OPTIONS | write_options).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_measuring(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in measures.items())
    )
    return materialize(observed_df), observation.get
