"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(small) -> dict[int, str]:
    """Return the document texts of the smallest sample dataset, keyed by doc_id."""
    table = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
