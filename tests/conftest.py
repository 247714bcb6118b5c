"""Test session: one local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

TESTS = os.path.dirname(os.path.abspath(__file__))
REPO = os.path.dirname(TESTS)
sys.path.insert(0, TESTS)
# Python workers start from the JVM's environment; let them import the test helpers.
os.environ["PYTHONPATH"] = os.pathsep.join([TESTS, REPO, os.environ.get("PYTHONPATH", "")])


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="presswire-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("presswire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_folder() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="presswire-run-")
