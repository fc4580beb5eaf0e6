import os
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.support import write_tables
from tillcast.session import get_session
from tillcast.sources import schemas


@pytest.fixture(scope="session")
def spark():
    # Table timestamps are in local time. A session time zone with DST exposes code that assumes otherwise.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write the synthetic edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write all tables with zero rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLES, [])
    )


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
