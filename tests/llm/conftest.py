import pytest

from tests.llm.corpus import edge_case_documents, edge_case_pages, write_tables
from tiffin.llm.queries import read_documents
from tiffin.operators.joins import BROADCAST_SETTING
from tiffin.session import map_concurrently


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), edge_case_documents(), edge_case_pages()
    )


@pytest.fixture(scope="session")
def no_rows_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no-rows"), files=1)


@pytest.fixture
def odd_docs(spark, odd_dir):
    return read_documents(spark, odd_dir)


@pytest.fixture
def on_every_corpus(spark, sample_dir, odd_dir, no_rows_dir):
    """Run a check on the sample, edge-case and empty corpora, concurrently to save time."""
    return lambda check: map_concurrently(
        spark, check, [sample_dir, odd_dir, no_rows_dir]
    )


@pytest.fixture
def nothing_broadcast(spark):
    """Disable broadcast joins to simulate joining two large tables."""
    conf_keys = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)
