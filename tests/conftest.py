"""Shared fixtures for the Spark session and the staging table folders."""

from __future__ import annotations

import os

import pytest

from tests.awkward_bank import write_edge_case_tables
from tests.helpers import session_settings
from tillwatch.operators.skew import MIN_SLICE_ROWS_SETTING
from tillwatch.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST and a half-hour offset to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_folder():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_slices(spark):
    """Treat every frequent key as skewed so that small tables exercise the skew-handling path."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield
