"""Tests comparing each catalogue query with its SQL definition."""

import pytest

from tests.comparison import assert_matches_sql
from tests.plans import assert_scalable_plan
from tillhouse.catalogue import discover_queries, load_sql_definition

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if load_sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_sample_data(spark, sample_dir, written, name):
    result_df = QUERIES_WITH_SQL[name](spark, sample_dir)
    assert_matches_sql(
        result_df, load_sql_definition(QUERIES_WITH_SQL[name]), sample_dir
    )
    assert_scalable_plan(result_df, *written)
