from __future__ import annotations

import pytest

from feedmill.expected import expected_sql
from feedmill.llm.queries import (
    exact_duplicate_documents,
    near_duplicate_documents,
    nearest_embeddings,
)
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query", [nearest_embeddings, exact_duplicate_documents, near_duplicate_documents]
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(
        query(spark, tables), run_sql(tables, expected_sql(query.__name__))
    )
