"""Shared pytest fixtures for Spark sessions and source tables."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heatgrade.operators import ordering
from heatgrade.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.stages import EVENT_LOG_SETTINGS
from tests.support.tables import write_tables

# The tests run thousands of tiny queries, all too short to benefit from full JIT optimization.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            **EVENT_LOG_SETTINGS,
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing off, in a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["whole groups", "sliced groups"])
def group_handling(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the default skew threshold, then with zero so small groups can be hot."""
    if request.param == "sliced groups":
        monkeypatch.setattr(ordering, "HARMLESS_GROUP_ROWS", 0)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def source(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes source tables from the given rows; see `write_tables`."""
    return partial(write_tables, tmp_path / "source")


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")
