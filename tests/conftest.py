"""Shared fixtures: one local Spark session (UTC, AQE on, UI off) and the test
data folder, taken from TEST_DATA_DIR (the folder holding sf0.001, sf0.01 and
sf0.1)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cellmeter import session as cellmeter_session


@pytest.fixture(scope="session")
def scratch_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_root):
    builder = SparkSession.builder.master("local[4]").appName("cellmeter-tests")
    for key, value in cellmeter_session.settings(shuffle_partitions=8).items():
        builder = builder.config(key, value)
    session = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", f"{scratch_root}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch_root}/warehouse")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"
