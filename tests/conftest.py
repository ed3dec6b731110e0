"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01, sf0.1 and odd is read from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from doseflow.session import WORK_DIR_CONF, build_session



def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="doseflow-test-")
    session = build_session("doseflow-tests", master="local[4]", shuffle_partitions=8,
                            extra={WORK_DIR_CONF: work,
                                   "spark.checkpoint.dir": work + "/checkpoints",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
