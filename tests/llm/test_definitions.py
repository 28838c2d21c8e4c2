"""Compare the queries that can be expressed in SQL against their reference SQL."""

import pytest

from clinilake.llm import queries
from tests.llm.support import run_reference_sql
from tests.support.comparing import assert_same_rows

QUERIES_WITH_SQL = [
    queries.exact_duplicate_groups,
    queries.repeated_passage_removals,
    queries.benchmark_overlaps,
    queries.near_duplicate_components,
    queries.filter_interactions,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    result = query(spark, corpus).toArrow()
    expected = run_reference_sql(query, corpus)
    assert list(zip(result.column_names, result.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(result, expected)
