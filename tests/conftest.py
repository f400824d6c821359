"""Shared fixtures: a single Spark session for all tests, and the warehouses that queries are tested against."""

import os

import pytest

from surgewatch.operators.timeline import PAGE_SIZE_SETTING
from surgewatch.session import build_session
from tests.helpers import session_settings
from tests.odd_warehouse import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # The tests run thousands of tiny query plans, for which the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
            ),
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a DST transition during the week of the test data, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_warehouse(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tiny_pages(spark):
    """Reduce the page size so that almost every key spans many pages."""
    with session_settings(spark, {PAGE_SIZE_SETTING: "7"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
