"""Spark session setup with the recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # One league can make up much of an archive, so split skewed partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A score row takes under two bytes in Parquet, so file size underestimates the cost of a broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # One micro-batch generates more classes than the default codegen cache holds, so the next would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each session, and so each stream, its own class loader, which recompiles the same classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive execution regenerates the full plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("teamscore")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Default the workers' ``PYTHONPATH`` to this package's location in local mode. Clusters must install the package."""
    context = spark.sparkContext
    if context.master.startswith("local"):
        context.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
