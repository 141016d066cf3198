import os
from pathlib import Path

import pytest

from nadirflow.session import build_session
from tests import awkward, builders

# JVM options that favour many short queries over a few long ones.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a non-UTC time zone with DST, since results must not depend on the zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "nadirflow-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {FAST_STARTUP_JVM_OPTIONS}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of edge-case tables, each shuffled and split across three files."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
