"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from moodmill.models.bundle import Bundle, read_bundle
from moodmill.plans import running
from moodmill.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST and a half-hour offset to expose time zone bugs."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("moodmill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a sample dataset large enough for model training."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of a sample dataset at ten times the scale of ``sample_dir``."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with ties, boundary cases, hot keys and malformed rows."""
    return odd_tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which only the model tables are populated."""
    model_tables = {
        name: rows
        for name, rows in odd_tables.make_edge_case_tables().items()
        if "model" in name
    }
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("empty"), model_tables)


@pytest.fixture(scope="session")
def bundle(spark: SparkSession, odd_dir: str) -> Bundle:
    """Load a small model that scores "good" and "great" positive, "bad" and "awful" negative."""
    return read_bundle(spark, odd_dir)


@pytest.fixture
def tiny_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force running totals to split small key groups, as they do for hot keys in production."""
    monkeypatch.setattr(running, "MIN_SLICE_ROWS", 1)
