"""Shared fixtures for the local Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from staffcast.session import get_session
from tests.awkward_data import write_edge_case_tables
from tests.support import Dataset, override_size_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Test inputs are small, so a small heap and page size run fastest.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=240m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with override_size_limits(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small():
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def medium():
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def large():
    return Dataset(f"{os.environ['TEST_DATA_DIR']}/sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Dataset(str(data_dir))


@pytest.fixture
def fixed_partitions(spark):
    """Prevent AQE from coalescing the shuffle partitions of a small input into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
