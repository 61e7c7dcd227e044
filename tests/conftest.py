"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from airtally.session import get_spark_session, session_settings
from tests import awkward
from tests.support import LOW_THRESHOLD_CONF, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a large, fractional-hour UTC offset to expose any dependence on the session time zone."""
    session = get_spark_session(
        "airtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root) -> str:
    """Path to a dataset of about 50 sensors over nine days."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_fleet_dir(data_root) -> str:
    """Path to a dataset with ten times as many sensors as `fleet_dir`, enough to train on rare faults."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def spiked_dir(tmp_path_factory, spark) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("spiked"), awkward.make_tables_with_outliers()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tight_limits(spark):
    with session_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=[{}, LOW_THRESHOLD_CONF], ids=["whole keys", "cut keys"])
def either_plan(spark, request):
    """Run a test twice: once with the plan for unskewed keys and once with the plan for hot keys."""
    with session_settings(spark, request.param):
        yield


@pytest.fixture
def narrow_shuffles(spark):
    """Use fewer shuffle partitions: writing a state file per partition and batch dominates the cost of test streams."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
