"""Shared fixtures: one local session for the run and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from geotrack.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "geotrack-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="geotrack-test-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
