"""Compare the corpus queries that can be expressed in SQL against their reference SQL, run on DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from giftloom.llm import queries, queries_sql
from tests.support import assert_same_rows, sample_data_dir

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicate_texts: queries_sql.NEAR_DUPLICATE_TEXTS,
    queries.near_duplicate_vectors: queries_sql.NEAR_DUPLICATE_VECTORS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_sample_tables(spark, query):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_rows(query(spark, data_dir), expected)
