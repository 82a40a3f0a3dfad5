"""Shared fixtures for the Spark session and landing directories."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dealerlake import Lake, build_session
from tests.dirty_data import land_dirty_data
from tests.support import NARROW_RANGE_LAYOUT, land


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> str:
    return land_dirty_data(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return land(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def narrow_lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "narrow"), NARROW_RANGE_LAYOUT)
