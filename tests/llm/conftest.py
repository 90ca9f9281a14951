import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Factory that builds a documents DataFrame from texts (ids start at 0) or tuples (padded with trailing nulls)."""

    def build(rows):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return frame(
            [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
        )

    return build
