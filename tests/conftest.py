"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tests import extracts
from wardhouse import build_session
from wardhouse.sources.raw import RawTables
from wardhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler: it doesn't pay off for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_extract():
    return str(Path(_data_dir(), "sf0.001"))


@pytest.fixture(scope="session")
def medium_extract():
    return str(Path(_data_dir(), "sf0.01"))


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return extracts.write(
        tmp_path_factory.mktemp("awkward"), extracts.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return extracts.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_extract", "awkward_extract", "empty_extract"])
def any_extract(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def raw_tables(spark, tmp_path):
    return RawTables(spark, str(tmp_path / "raw"))
