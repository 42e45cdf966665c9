import duckdb
import pytest

from buysignal.llm import queries, queries_sql
from tests.llm.support import sample_folder
from tests.support import collect_sorted_rows

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES_SQL,
    queries.embedding_codes: queries_sql.EMBEDDING_CODES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{sample_folder()}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result = query(spark, sample_folder())
    assert result.columns == expected.column_names and collect_sorted_rows(
        result
    ) == collect_sorted_rows(expected)
