from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR, which must be set."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01, sf0.1 and odd tables")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("playtrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playtrace-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return str(data_dir() / "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="playtrace-test-")
