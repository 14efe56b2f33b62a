"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from skyledger.plans.warehouse import Warehouse
from skyledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST, neither of which should affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse partitioned by day."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
