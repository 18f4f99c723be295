"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from recoup.runtime.session import build_session
from recoup.sources.stored import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.cluster import LARGE_SCALE_CONF, EventLog
from tests.support.tables import write_tables

SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "4",
    # Test tasks process only a few rows each, so startup overhead dominates.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "256k",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    # Skew detection uses byte sizes, and a few thousand duplicate rows compress to almost nothing.
    "spark.shuffle.compress": "false",
    # Executor loss is far more frequent in these tests than Spark expects on a real cluster.
    "spark.stage.maxConsecutiveAttempts": "1000",
}


@pytest.fixture(scope="session")
def event_log(tmp_path_factory: pytest.TempPathFactory) -> EventLog:
    return EventLog(tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def spark(
    event_log: EventLog, tmp_path_factory: pytest.TempPathFactory
) -> SparkSession:
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session(
        "recoup-tests", "local[*]", SPARK_CONF | catalog_conf | event_log.settings()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of the test."""
    original_conf = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small plans", "cluster plans"])
def either_plan(request: pytest.FixtureRequest, configure) -> None:
    """Run a test twice: with query plans for small data, then for large, skewed data."""
    if request.param == "cluster plans":
        configure(LARGE_SCALE_CONF)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_folder(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory, leaving the rest empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", **tables)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
