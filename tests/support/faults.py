"""Context managers for fault injection and temporary Spark session config overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from teamscore.sources import files

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_publishing() -> Iterator[None]:
    """Fail the job after it writes all its tables but before it writes the snapshot file. The job must reach that point."""
    with patch.object(
        files, "create_text", side_effect=OSError(_INJECTED_FAILURE_MESSAGE)
    ), pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
        yield


@contextmanager
def stopped_after_publishing() -> Iterator[None]:
    """Fail the stream after it publishes one batch but before the checkpoint commit. The stream must reach that point."""
    original_create_text = files.create_text

    def create_then_fail(*args: object) -> None:
        original_create_text(*args)
        raise OSError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(files, "create_text", create_then_fail), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, times: int, every_seconds: float
) -> Iterator[None]:
    """Periodically unregister all shuffle output while the block runs, simulating the loss of every executor."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            tracker.removeOutputsOnHost(host)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
