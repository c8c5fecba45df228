import duckdb

from laudaria.llm import queries, sql
from tests.llm.corpus import sort_rows, collect_sorted_tuples


def test_contamination_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        relation = connection.sql(sql.CONTAMINATION_SQL)
        expected_columns = relation.columns
        expected_rows = relation.fetchall()

    result_df = queries.contamination(spark, sample_dir)

    assert result_df.columns == expected_columns
    assert collect_sorted_tuples(result_df, "*") == sort_rows(expected_rows)
