"""Shared fixtures: one local Spark session and the folder of bundled test tables.

The tables' root folder (holding sf0.001, sf0.01, sf0.1 and odd) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from callboard.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("callboard-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(work / "checkpoints"),
        "spark.local.dir": str(work / "local"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
