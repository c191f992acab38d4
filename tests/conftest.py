"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderlake.session import HOT_KEY_ROWS_SETTING, build_session, with_settings
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import CHECKPOINT_DIR_SETTING
from tests import exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session with one task retry, in a non-UTC zone to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            CHECKPOINT_DIR_SETTING: f"{temp_dir}/shared",
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force large-scale plans: no auto-broadcast, no partition coalescing, a low hot-key threshold."""
    settings = {
        HOT_KEY_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request) -> None:
    """Run a test twice: with the default settings and with :func:`at_scale`."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


def _get_export_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_export() -> str:
    return _get_export_path("sf0.001")


@pytest.fixture(scope="session")
def medium_export() -> str:
    return _get_export_path("sf0.01")


@pytest.fixture(scope="session")
def large_export() -> str:
    return _get_export_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_export(spark, tmp_path_factory) -> str:
    return exports.write(
        tmp_path_factory.mktemp("awkward"), exports.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory) -> str:
    return exports.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, f"{tmp_path}/lake")


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, f"{tmp_path}/landing")
