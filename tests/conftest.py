"""Fixtures shared by all tests."""

import os
import time
from pathlib import Path

import pytest

from playtally.session import CHECKPOINT_SETTING, build_session, release_scratch
from playtally.sources.lake import Lake
from tests.awkward import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark collects timestamps as naive local datetimes, so run the process in UTC. The session
    # uses a different time zone to verify that results do not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("playtally-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    release_scratch()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["realistic", "awkward"])
def snapshot(request, data_dir, awkward) -> Path:
    return awkward if request.param == "awkward" else data_dir / "sf0.01"


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.sandbox(spark)
