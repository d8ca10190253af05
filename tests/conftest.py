"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reviewlens.session import BLOCK_BYTES, BROADCAST_BYTES, TASK_ROWS, build_session
from tests import odd_tables

# Thresholds low enough that a few hundred rows trigger the query plans meant for terabytes.
_LOW_LIMITS = {
    BROADCAST_BYTES: "600",
    BLOCK_BYTES: "20000",
    TASK_ROWS: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def low_limits(configure: Callable[[dict[str, str]], None]) -> None:
    configure(_LOW_LIMITS)


@pytest.fixture(params=["small_data_plan", "large_data_plan"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "large_data_plan":
        request.getfixturevalue("low_limits")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """A dataset of about 5,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """A dataset of about 50,000 reviews, enough to evaluate a trained model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset with questions and an encoder, but no reviews, raw input lines or requests."""
    empty_tables = dict.fromkeys(
        ["reviews", "dump_lines", "rating_lines", "search_requests"], []
    )
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), odd_tables.build() | empty_tables
    )
