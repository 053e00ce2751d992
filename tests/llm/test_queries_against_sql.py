import pytest

from legwork.llm import queries, statements
from tests.support import assert_same_rows, get_data_dir, create_duckdb_connection

SQL_BY_QUERY = {
    queries.exact_duplicates: statements.EXACT_DUPLICATES_SQL,
    queries.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    expected = (
        create_duckdb_connection(get_data_dir("sf0.01"))
        .sql(SQL_BY_QUERY[query])
        .to_arrow_table()
    )
    assert_same_rows(query(spark, get_data_dir("sf0.01")), expected)
