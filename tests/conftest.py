"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from shoptally.session import build_session, scoped_settings
from tests.odd_rows import odd_tables
from tests.rows import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shoptally-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_lake(spark, tmp_path_factory) -> str:
    """Return a data lake directory populated with the edge-case rows from ``odd_tables``."""
    return write_lake(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to exercise shuffle joins, hot key detection and skew handling."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
