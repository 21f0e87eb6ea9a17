"""Shared SparkSession fixture for all tests."""

import pytest

from lullcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Far from UTC, with half-hour offsets and its own DST, to expose time zone dependencies.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("lullcast-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session
