import os

import pytest

from boomgate.session import build_session
from boomgate.storage.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "2g",
        # The tests run thousands of tiny jobs, which benefit from a small heap and from caching generated code.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any step that converts a wall-clock time through the session time zone.
        "spark.sql.session.timeZone": "America/Mexico_City",
    }
    # Use eight threads and retry a failed task once, to mimic a cluster.
    session = build_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample inputs sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir
