"""Test every query with an exact result against its reference SQL or brute-force implementation."""

import pytest

from surgewatch.queries.catalog import get_all_queries
from surgewatch.queries.statements import has_sql_statement, load_sql_statement
from tests import expected
from tests.helpers import assert_same_rows, connect_duckdb_warehouse

QUERIES = get_all_queries()
EXACT_QUERIES = [
    name for name in QUERIES if has_sql_statement(name) or hasattr(expected, name)
]


def check_result(result_df, query_name, warehouse_dir):
    """Assert that a query's result matches the reference result, and return the row count."""
    if has_sql_statement(query_name):
        sql_result = connect_duckdb_warehouse(warehouse_dir).sql(
            load_sql_statement(query_name)
        )
        assert result_df.columns == sql_result.columns
        expected_rows = sql_result.fetchall()
    else:
        expected_rows = list(
            getattr(expected, query_name)(expected.InMemoryWarehouse(warehouse_dir))
        )
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_on_edge_cases(spark, odd_dir, tiny_pages, name):
    assert check_result(QUERIES[name](spark, odd_dir), name, odd_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "enriched_events",
        "control_updates",
        "source_breaches",
        "breach_episodes",
        "late_events",
        "watermark_delay_sweep",
        "control_apply",
        "stream_breach_episodes",
    ],
)
def test_query_matches_reference_without_broadcast_joins(
    spark, odd_dir, tiny_pages, no_broadcast, name
):
    assert check_result(QUERIES[name](spark, odd_dir), name, odd_dir) > 0
