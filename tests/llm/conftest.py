"""Fixtures for a small edge-case corpus and a Spark session whose Python workers can import the operators."""

import pytest

from reelkin.session import prepare_workers
from tests.llm.made_up import write_edge_case_corpus


@pytest.fixture(scope="session")
def spark(spark):
    prepare_workers(spark)
    return spark


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("empty_corpus"), rows=0)
