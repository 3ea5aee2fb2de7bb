"""Document fixtures for the corpus operator tests."""

import pytest

from staycast.llm.tables import read_corpus


@pytest.fixture(scope="session")
def documents(table):
    """Build a ``doc_id, text`` DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: table("doc_id bigint, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def sample_texts(spark, medium_dir) -> list[str]:
    """Return the texts of the medium sample as a list indexed by ``doc_id``."""
    return [
        row.text
        for row in sorted(read_corpus(spark, medium_dir, "documents").collect())
    ]
