from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document, read_table_rows


@pytest.fixture(scope="session")
def mixed_bag(test_data) -> list[dict]:
    """Return the smallest sample corpus plus the edge-case texts, which get negative ids."""
    edge_case_docs = [
        make_document(-1 - i, text, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return read_table_rows(test_data / "sf0.001") + edge_case_docs


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs still span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
