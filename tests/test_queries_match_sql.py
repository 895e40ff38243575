"""Check that each query returns the same columns and rows as its SQL equivalent, if it has one."""

import pytest

from tests.support import assert_matches_sql
from tillstone.registry import equivalent_sql, get_named_queries

QUERIES_WITH_SQL = {
    name: query for name, query in get_named_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, folder, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, folder), equivalent_sql(query), folder)
