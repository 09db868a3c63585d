"""Check that every query with reference SQL matches DuckDB's result on the same tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from feedmill.cli import get_table_queries
from feedmill.expected import expected_sql, statement_names
from feedmill.operators import lookup
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, session_settings

QUERIES = get_table_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(QUERIES.keys() & statement_names())


def compare_selected_queries(request, spark, tables_dir) -> dict[str, Future]:
    """Compare the queries of all tests using the calling fixture against DuckDB, concurrently as each is small."""

    def compare_query(name: str) -> int:
        expected = run_sql(tables_dir, expected_sql(name))
        assert_same_rows(QUERIES[name](spark, tables_dir), expected)
        return expected.num_rows

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_ordinary_tables(request, spark, small_tables):
    return compare_selected_queries(request, spark, small_tables)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_tables):
    with session_settings(spark, LARGE_DATA_CONF):
        return compare_selected_queries(request, spark, awkward_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_typical_data(on_ordinary_tables, name):
    on_ordinary_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_on_edge_cases_with_many_partitions(on_awkward_tables, name):
    assert on_awkward_tables[name].result() > 0


@pytest.mark.parametrize(
    "name",
    [
        "quake_csv_to_avro",
        "quake_sequences",
        "telemetry_split",
        "engagement_incremental_load",
        "resent_files",
    ],
)
def test_matches_reference_when_lookups_exceed_broadcast_limit(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(
        lookup, "_size_in_bytes", lambda df: lookup.BROADCAST_LIMIT_BYTES + 1
    )
    assert_same_rows(
        QUERIES[name](spark, awkward_tables),
        run_sql(awkward_tables, expected_sql(name)),
    )


def test_queries_leave_nothing_cached(spark):
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
