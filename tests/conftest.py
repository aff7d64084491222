"""Shared fixtures for the Spark session and the raw table directories."""

from __future__ import annotations

import os

import pytest

from tests.awkward_fleet import generate_edge_case_tables
from tests.tables import write_tables
from voltwarden.session import LOCAL_MODE_SETTINGS, build_session
from voltwarden.sources.inputs import RawInputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone far from UTC, to verify that no result depends on the session time zone."""
    settings = {
        **LOCAL_MODE_SETTINGS,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(samples_dir):
    return f"{samples_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def raw_inputs(spark, tmp_path_factory):
    """Return a factory that builds RawInputs from lists of dicts. Omitted tables are empty; omitted fields are null."""
    return lambda **tables: RawInputs(
        spark, write_tables(tmp_path_factory.mktemp("raw"), **tables)
    )
