"""Shared fixtures: one local Spark session and DuckDB comparisons over the test tables.

Test tables live in the folder named by the environment variable
``TEST_DATA_DIR`` (holding ``sf0.001``, ``sf0.01`` and ``sf0.1``).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import data_root
from dugout.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dugout-tests-")
    session = build_session(
        master="local[4]", app_name="dugout-tests", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")
