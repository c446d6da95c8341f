import os
from pathlib import Path

import pytest

from tests.support.archives import Archive
from tests.support.awkward import build_edge_case_archive
from tiffin.session import build_session, map_concurrently
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.tiffin.keys.buckets": "3",
    "spark.driver.memory": "6g",
    # The tests run many stages on few rows, where the optimising JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that uses all cores and retries failed tasks, as a cluster would."""
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session("local[*,2]", SPARK_CONF | catalog_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample archive, which contains fifteen days of realistic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return build_edge_case_archive(tmp_path_factory.mktemp("awkward")).path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return Archive(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def on_every_archive(spark, sample_dir, awkward_dir, empty_dir):
    """Run a check on the sample, edge-case and empty archives, concurrently to save time."""
    return lambda check: map_concurrently(
        spark, check, [sample_dir, awkward_dir, empty_dir]
    )


@pytest.fixture
def archive(tmp_path) -> Archive:
    return Archive(tmp_path / "archive")


@pytest.fixture
def raw(spark, archive) -> RawTables:
    return RawTables(spark, archive.path)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
