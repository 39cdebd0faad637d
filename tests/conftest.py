"""Shared fixtures for the Spark session, source data and a temporary warehouse."""

import os
from pathlib import Path

import pytest

from larder.session import build_session
from larder.storage import table
from larder.storage.warehouse import Warehouse
from tests.made_up import generate_edge_case_rows
from tests.support import settings, write_sources

# Test data is too small to benefit from the JVM's optimising compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, spark):
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths: filtered table scans, shuffle joins and multiple partitions."""
    monkeypatch.setattr(table, "SMALL_TABLE_BYTES", 0)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
