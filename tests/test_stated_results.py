"""Test every deterministic query against its reference SQL."""

import pytest

from moodmill.catalog import named_queries, reference_sql_queries
from tests.comparison import assert_matches_sql

QUERIES = named_queries()
STATEMENTS = reference_sql_queries()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, tiny_slices, name):
    result_df = QUERIES[name](spark, odd_dir)
    assert assert_matches_sql(result_df, STATEMENTS[name], odd_dir) > 0
