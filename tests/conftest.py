"""Shared Spark session and test data fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from millrace.execution import create_small_dataframe
from millrace.session import build_session
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone; results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session(local_cores=4, settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the directory of the smallest test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory) -> str:
    """Return a data directory with injected nulls, NaNs, empty strings, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(os.environ["TEST_DATA_DIR"], "sf0.01"), data_dir)
    return str(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
