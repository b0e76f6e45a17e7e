from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_data
from tests.support import append_to_tables
from txforge.session import build_session, overriding

# The tests run thousands of tiny jobs, where the optimising JIT compiler costs more than it saves.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("txforge-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample datasets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a realistic dataset of about 50,000 transactions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small edge-case dataset with hot keys, nulls and boundary values."""
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a dataset of empty tables."""
    return append_to_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Run a test on each of the three datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def fixed_tasks(spark):
    """Disable AQE so that a test can inspect partitions without them being coalesced or split."""
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcast")
