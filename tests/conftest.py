import logging
import os
from pathlib import Path

import pytest

from reqsieve.session import build_session
from tests.support import hostile as hostile_rows
from tests.support.tables import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to use as sample data",
    )
    parser.addoption(
        "--spark",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further Spark setting",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    """Create a SparkSession with a half-hour time zone offset, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "10g",
    }
    spark_conf.update(
        option.split("=", 1) for option in request.config.getoption("--spark")
    )
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> DataFolder:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data: sf0.001, sf0.01 and sf0.1",
            False,
        )
    return DataFolder(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory) -> DataFolder:
    return DataFolder(tmp_path_factory.mktemp("hostile")).add(
        **hostile_rows.generate_all_tables()
    )


@pytest.fixture(scope="session", params=["hostile", "sample"])
def data(request) -> DataFolder:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    """Return an empty data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def reports(caplog):
    """Capture the library's log records at INFO level and above."""
    caplog.set_level(logging.INFO, "reqsieve")
    return caplog
