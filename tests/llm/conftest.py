"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from spendscape.functions.frames import create_local_df
from spendscape.llm.vocabulary import read_ranks
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows, tiktoken_encoding


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_local_df(spark, edge_case_rows(), DOCUMENT_SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def corpus_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents keyed by ``doc_id``."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def corpus_labels(corpus_dir):
    return pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks):
    return tiktoken_encoding(ranks)
