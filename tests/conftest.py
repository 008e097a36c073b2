"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from edulake import session as sess


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = (sess.builder("edulake-tests", master="local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if s.conf.get(sess.CHECKPOINT_CONF, None) is None and s.conf.get(sess.FALLBACK_CONF, None) is None:
        s.conf.set(sess.FALLBACK_CONF, tempfile.mkdtemp(prefix="edulake-tests-"))
    yield s
    s.stop()


@pytest.fixture()
def fresh_dir(spark) -> str:
    """A new folder for one test's tables."""
    return sess.scratch_dir(spark, "test")
