"""Compare queries that can be fully expressed in SQL with their reference SQL."""

import pytest

from salesmill.llm import queries
from tests.comparison import assert_same_rows, run_sql

REFERENCE_QUERIES = {
    queries.substring_dedup: "words_left_without_repeats",
    queries.benchmark_decontamination: "benchmark_hits",
    queries.jaccard_join: "near_duplicate_classes",
    queries.line_dedup: "lines_left_without_common",
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, larger_data, query):
    assert_same_rows(
        query(spark, larger_data),
        run_sql(larger_data, queries.sql_definition(REFERENCE_QUERIES[query])),
    )
