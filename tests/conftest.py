import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dishworth.session import build_session
from tests import odd_crawl
from tests.support import write_inputs


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder of TEST_DATA_DIR to run on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
        .sparkContext.setLogLevel("OFF")
    )
    return build_session()


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the path to a sample crawl with all input tables."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("sample", "sf0.01"))
    )


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the largest sample's path, for training on thousands of texts or hundreds of images."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small handcrafted crawl in which nearly every row is an edge case."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_crawl.tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
