import os
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from teamscore.session import build_session
from teamscore.skew import groups, histories
from teamscore.skew.groups import GROUP_ROWS_SETTING
from tests.support.faults import session_settings
from tests.support.messy import write_messy_archive
from tests.support.rows import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession with a time zone far from UTC, to catch jobs that depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample archive {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """A realistic archive of a few thousand matches."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    """A realistic archive with enough matches to measure the accuracy of a model."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def messy_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small archive with many edge-case rows of every kind."""
    return write_messy_archive(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An archive whose tables have no rows."""
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans on small data by limiting broadcasts to three rows and tasks to five."""
    with session_settings(
        spark, {GROUP_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with patch.object(histories, "MAX_STRETCHES", 24), patch.object(
            groups, "MOST_BROADCAST_KEYS", 3
        ):
            yield


@pytest.fixture
def root(tmp_path: Path) -> Path:
    """The root directory for a per-test archive."""
    return tmp_path / "archive"


@pytest.fixture
def out(tmp_path: Path) -> str:
    """The output directory for published snapshots."""
    return str(tmp_path / "out")
