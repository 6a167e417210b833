"""Shared fixtures: a Spark session, the sample tables, and synthetic tables of edge cases."""

import os
from pathlib import Path

import pytest

from tapewatch import settings
from tapewatch.plans.training import save_default_filter
from tapewatch.session import build_session
from tests.support.folders import DataFolder
from tests.support.made_up import generate_tables, write_tables

# Low enough that a few hundred rows exercise the code paths for skewed keys and very large inputs.
TINY_LIMITS = {
    settings.SKEW_THRESHOLD_ROWS: 64,
    settings.MAX_BROADCAST_ROWS: 0,
    settings.MAX_EDGES_PER_TASK: 60,
    settings.SCENARIO_BLOCK_SIZE: 5,
    settings.PAGE_ITEMS: 16,
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to use as sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark, request):
    return DataFolder(
        spark,
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--sample", "sf0.001"),
    )


@pytest.fixture(scope="session")
def made_up(spark, tmp_path_factory):
    return DataFolder(
        spark, write_tables(tmp_path_factory.mktemp("made_up"), generate_tables())
    )


@pytest.fixture(scope="session")
def split_up(spark, made_up):
    """The synthetic tables, queried with ``TINY_LIMITS``."""
    return DataFolder(spark, made_up.path, TINY_LIMITS)


@pytest.fixture(scope="session")
def model_dir(spark, made_up):
    return save_default_filter(spark, made_up.path)


@pytest.fixture(params=["sample", "made_up"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample", "made_up", "split_up"])
def any_size(request):
    """Like ``data``, but also exercises a query's code paths for skewed keys or large inputs."""
    return request.getfixturevalue(request.param)
