"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    """Folder that holds the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoint = tempfile.mkdtemp(prefix="inspectra-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("inspectra-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_dir() / "odd")
