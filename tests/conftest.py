import os
from pathlib import Path

import pytest

from meterhouse.session import create_local_session
from tests.awkward import generate_edge_case_exports
from tests.support import LARGE_TABLE_SETTINGS, settings, write_exports

SETTINGS = {
    # Retry a failed task once, to mimic task retries on a cluster.
    "spark.master": "local[*,2]",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse"))
    }
    session = create_local_session(8, SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force shuffle joins and multi-partition range sorts, as on large tables."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_exports()


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, awkward_rows) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))
