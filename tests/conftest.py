"""Shared fixtures: a local Spark session, input folders and an SQL engine.

The input folders come from ``TEST_DATA_DIR``, which holds ``sf0.001``,
``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession
from support import data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    folder = tempfile.mkdtemp(prefix="gridlake-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("gridlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{folder}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{folder}/warehouse")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


