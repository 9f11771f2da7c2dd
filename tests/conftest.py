"""Shared fixtures: one local Spark session for the whole run and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(tables_root(), scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="skylark-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("skylark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return tables("sf0.001")


@pytest.fixture(scope="session")
def mid_tables() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return tables("odd")
