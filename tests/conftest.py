"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import market
from tests.support import write_tables
from tickloom import runtime


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder under TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--default-sizes", action="store_true", help="use full-size blocks and chunks"
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    """Yield a session with a half-hour time zone offset and small blocks, so short series cross many boundaries."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler: test runs are too short to amortise its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    if not request.config.getoption("--default-sizes"):
        spark_conf |= {runtime.BLOCK_SLOTS: "100", runtime.CHUNK_ROWS: "170"}
    session = runtime.get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_tables(request) -> str:
    """Return the directory containing the pre-generated test tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def built_tables(spark, tmp_path_factory) -> str:
    """Write synthetic market tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("market"), **market.tables())


@pytest.fixture(scope="session", params=["built", "shared"])
def tables(request) -> str:
    """Parametrize a test over the synthetic and pre-generated table directories."""
    return request.getfixturevalue(f"{request.param}_tables")
