"""Test corpus queries against their SQL equivalents run in DuckDB."""

import pytest

from tapewatch.llm import queries, queries_sql
from tests.support.folders import assert_rows_equal

STATEMENTS = {
    queries.repeated_words: queries_sql.WORDS_OUTSIDE_REPEATS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.near_duplicate_groups: queries_sql.SIMILARITY_COMPONENTS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_equivalent(sample, query):
    assert_rows_equal(sample.run(query), sample.sql(STATEMENTS[query]), "doc_id")
