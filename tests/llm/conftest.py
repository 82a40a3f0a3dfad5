"""Shared sample corpus fixture for the LLM tests."""

import pytest

from tests.support import read_landed_rows


@pytest.fixture(scope="session")
def documents(sample) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_landed_rows(sample, "documents")}
