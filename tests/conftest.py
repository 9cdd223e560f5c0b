"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from tallyfolio.schemas import INPUT_TABLES
from tallyfolio.session import build_session
from tests.builders import write_tables
from tests.odd_tables import make_boundary_value_tables, make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # A zone with a large UTC offset and daylight saving time exposes any dependency on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, object]):
        original_conf = spark.conf.getAll
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)

    return override_conf


@pytest.fixture
def many_blocks(settings):
    """Spread small inputs over many partitions, so that groups span partition boundaries as they do at scale."""
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 13,
        }
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def absurd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("absurd"), **make_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, ())
    )
