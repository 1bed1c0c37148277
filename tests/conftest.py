"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import generated
from tickstrata.operators import slicing
from tickstrata.session import session_builder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session with a large, fractional-hour UTC offset so that time zone dependencies fail tests."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        # Test inputs are too small to benefit from the optimizing JIT compiler or large memory pages.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return generated.write_tables(
        tmp_path_factory.mktemp("awkward"), generated.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return generated.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_slices(monkeypatch) -> None:
    """Treat groups of a few hundred rows as skewed so that small inputs exercise slice boundary handling."""
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(slicing, "SAMPLES_PER_SLICE", 4)
