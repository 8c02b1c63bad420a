from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.operators.sizing import BROADCAST_LIMIT_SETTING
from skyledger.session import RECOMMENDED_SETTINGS
from skyledger.warehouse.layout import Warehouse
from tests.awkward import write_edge_case_snapshot
from tests.builders import LandingZoneWriter, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with a time zone far from UTC, to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Marquesas")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Paths to the provided snapshots and two generated ones, keyed by name."""
    return {
        "realistic": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "odd": str(data_root / "odd"),
        "awkward": write_edge_case_snapshot(tmp_path_factory.mktemp("awkward")),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark) -> Warehouse:
    """An empty warehouse with daily partitions."""
    return Warehouse.scratch(spark)


@pytest.fixture
def sender(spark, tmp_path) -> LandingZoneWriter:
    return LandingZoneWriter(spark, tmp_path / "landing zone")


@pytest.fixture
def without_broadcasts(spark):
    """Treat every table as too large to broadcast."""
    settings = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)
