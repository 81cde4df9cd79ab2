"""Shared fixtures: one local Spark session, the test-table folders, DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="bizframes-tests-")
    session = (SparkSession.builder.master("local[4]").appName("bizframes-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.01")


def odd_dir() -> str | None:
    """The folder of tables with nulls, repeated rows and repeated keys, when it is available."""
    candidate = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    return str(candidate) if candidate.exists() else None


def scratch(prefix: str = "run-") -> str:
    return tempfile.mkdtemp(prefix=prefix)
