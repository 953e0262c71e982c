"""Fixtures for a shared local Spark session, test datasets and per-test stores."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from quotelake.session import build_session
from quotelake.sources.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, settings, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quotelake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Results must not depend on the time zone; this one has a DST shift in the sample data.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def oversized(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
