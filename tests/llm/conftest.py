"""Fixtures for the sample corpus."""

import pytest

from tests.support.data_sets import sample_folder
from transitloom.llm.queries import read_table


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the 1,000-document sample corpus."""
    return str(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def sample_docs(spark, sample) -> dict:
    """Return the sample documents keyed by ``doc_id``."""
    return {row.doc_id: row for row in read_table(spark, sample, "documents").collect()}
