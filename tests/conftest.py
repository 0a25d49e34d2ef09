"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from feedpulse.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", "feedpulse-tests",
                          {"spark.sql.shuffle.partitions": "8",
                           "spark.driver.memory": "4g"})
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        base = tempfile.mkdtemp(prefix="feedpulse-tests-")
        session.sparkContext.setCheckpointDir(base)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
