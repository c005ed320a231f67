"""Check every query with an exact result against its reference SQL definition."""

import pytest

from spendscape.queries.definitions import list_sql_queries, load_query_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(query_result, data_dir, name):
    expected = run_sql(data_dir, load_query_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(query_result(name), expected)
