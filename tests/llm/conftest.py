import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame

from laneledger.llm.queries import read_documents
from tests.llm.corpora import make_edge_case_rows, write_corpus

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over realistic, edge-case and empty directories of documents and pages."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark, odd_corpus) -> DataFrame:
    return read_documents(spark, odd_corpus)
