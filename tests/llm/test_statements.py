import pytest

from leadlake.llm import queries, statements
from tests.support import assert_same, run_sql

SQL_BY_QUERY = {
    queries.exact_dedup: statements.EXACT_DUPLICATE_GROUPS_SQL,
    queries.jaccard_groups: statements.JACCARD_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_same(
        query(spark, corpus), run_sql(SQL_BY_QUERY[query], corpus, tables=["documents"])
    )
