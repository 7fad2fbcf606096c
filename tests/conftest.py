"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lendlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(
        "local[4]",
        shuffle_partitions=8,
        **{
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir / "odd")
