"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(shared_tables) -> dict[int, str | None]:
    """Return the pre-generated document texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{shared_tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
