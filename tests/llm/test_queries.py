"""Test that the corpus queries match their reference SQL definitions."""

import pytest

from orderlake.definitions import get_sql_definition
from orderlake.llm import queries
from tests.support import assert_matches_sql

SQL_DEFINED_JOBS = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.phrase_collocations,
]


@pytest.mark.parametrize("query", SQL_DEFINED_JOBS)
def test_query_matches_sql_definition(spark_at_scale, sample, query):
    assert_matches_sql(query(spark_at_scale, sample), get_sql_definition(query), sample)
