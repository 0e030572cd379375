import duckdb
import pytest

from tests.support.datasets import assert_same_rows, rows_of
from touchline.llm import queries, sql

STATEMENTS = {
    queries.jaccard_join: sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_decontamination: sql.BENCHMARK_HITS,
    queries.warc_revisits: sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(STATEMENTS[query]).to_arrow_table().to_pylist()
    assert_same_rows(rows_of(query(spark, str(data_dir))), expected)
