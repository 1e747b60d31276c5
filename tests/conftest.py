"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from beatbook.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import LARGE_DATA_SETTINGS, settings, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "beatbook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Generated code runs too briefly in tests to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/Denver",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Return the sample data folder: about 17,000 reports for a fictional city, plus lookup tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a folder of small tables with invalid values, ties, hot keys and boundary coordinates."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
