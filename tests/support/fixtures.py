"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from postlens.scale.limits import SHARD_ROWS, SMALL_BYTES, STRIP_PIXELS, TILE_ROWS
from postlens.scale.scratch import SHARED_FOLDER_SETTING, clear_scratch
from postlens.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import write_tables

# Lower the thresholds so a few hundred rows trigger the execution plans intended for billions.
SPLIT_SETTINGS = {
    SMALL_BYTES.key: "0",
    SHARD_ROWS.key: "32",
    TILE_ROWS.key: "4",
    STRIP_PIXELS.key: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "postlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
    yield session
    clear_scratch(session)


@pytest.fixture
def split_plans(spark: SparkSession):
    """Force every operator to use its execution plan for large, skewed data."""
    for key, value in SPLIT_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in SPLIT_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(params=["plain", "split"])
def plan(request):
    """Run a test with both the small-data and large-data execution plans."""
    if request.param == "split":
        request.getfixturevalue("split_plans")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
