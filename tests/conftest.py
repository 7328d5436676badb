"""Fixtures for a shared local Spark session and isolated per-test output locations."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from loadquay.operators.skew import HOT_KEY_ROWS_KEY
from loadquay.scratch import create_scratch_dataset
from loadquay.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "loadquay-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def dataset(spark):
    return create_scratch_dataset(spark, "test")


@pytest.fixture
def large(spark):
    """Force the large-data code paths: disable broadcast joins and treat repeated keys as hot."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_KEY: "2"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("large")
