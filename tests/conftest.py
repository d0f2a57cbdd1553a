"""Shared fixtures for the SparkSession and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import rough_fleet

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone where small inputs exercise the same code paths as large ones.

    Partition coalescing is disabled and Arrow batches are tiny, so keys span slices, tasks and
    batches. The JVM's optimizing JIT compiler is disabled because these jobs are too short to benefit.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    yield session
    session.stop()


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Directory of sample tables with about 15 vehicles."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with about 150 vehicles."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of sample tables with about 1,500 vehicles, enough to evaluate model quality."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with edge cases and dirty data."""
    return rough_fleet.write(tmp_path_factory.mktemp("rough"), seed=1)
