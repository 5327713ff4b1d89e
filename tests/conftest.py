"""Shared fixtures: one local Spark session and the bundled table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from arrears.settings import MESSAGE_KEY_KEY, RUN_DATE_KEY, build_session

# Published demonstration key under which the bundled message tables are encrypted.
DEMO_MESSAGE_KEY = "chave-sintetica-32bytes-demo-k01"


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="arrears-test-")
    session = build_session(
        "local[4]",
        app="arrears-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.showConsoleProgress": "false",
            MESSAGE_KEY_KEY: DEMO_MESSAGE_KEY,
            RUN_DATE_KEY: "2024-06-28",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    return str(path)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="arrears-run-")
