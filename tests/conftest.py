"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pumpcast import Warehouse, build_session
from tests.worlds import write_history_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Tests run many small plans once each, so limiting the JIT to the C1 compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "2g",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session", params=["built", "sample"])
def history_dir(request, sample_dir, tmp_path_factory):
    """Return a directory of location, weather and price tables: generated edge cases, then the sample."""
    if request.param == "sample":
        return sample_dir
    output_dir = str(tmp_path_factory.mktemp("histories"))
    write_history_tables(output_dir)
    return output_dir


@pytest.fixture
def data_dir(tmp_path):
    """Create an empty directory for a test's input tables."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def target(tmp_path, monkeypatch):
    """Return a warehouse root that does not exist yet. Uses two buckets to limit the file count."""
    monkeypatch.setattr("pumpcast.sources.warehouse.DEFAULT_BUCKETS", 2)
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, target, data_dir):
    return Warehouse(spark, target, upstream=data_dir)
