"""Shared fixtures: one local Spark session and the input-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from starlathe.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "starlathe-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": work,
              "spark.sql.warehouse.dir": f"{work}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
