"""Shared fixtures for the Spark session and the sample tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from floorwave.session import build_session
from floorwave.settings import ACCESS_POINT_ENV_VAR, NETWORK_ENV_VAR
from tests.odd_tables import write_edge_case_tables
from tests.support import HOME_ACCESS_POINT, HOME_NETWORK


@pytest.fixture(autouse=True)
def default_names(monkeypatch) -> None:
    monkeypatch.setenv(NETWORK_ENV_VAR, HOME_NETWORK)
    monkeypatch.setenv(ACCESS_POINT_ENV_VAR, HOME_ACCESS_POINT)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small data is planned like large data."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
