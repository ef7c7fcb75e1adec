"""File utilities for any Hadoop-compatible file system that the Spark session can access."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path (scheme and absolute path), so that equivalent locations compare equal."""
    fs, path = _resolve_hadoop_path(spark, str(location))
    return fs.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location, which must exist, is a folder."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Fails if the path already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def get_location_stats(spark: SparkSession, location: str) -> tuple[int, int, int]:
    """Return a location's file count, total bytes and modification time, for change detection."""
    fs, path = _resolve_hadoop_path(spark, location)
    summary = fs.getContentSummary(path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(path).getModificationTime(),
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the path, size and modification time of every data file that Spark lists at a location."""
    files_df = spark.read.format("binaryFile").load(location)
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent.rstrip('/')}/teamscore-{uuid.uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
