"""Tests that each query with a reference SQL statement returns the same rows as DuckDB."""

import duckdb
import pytest

from laudaria.queries.catalog import all_queries
from laudaria.queries.sql import load_statements
from laudaria.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, collect_dicts

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        relation = conn.sql(STATEMENTS[name])
        columns = relation.columns
        expected = relation.fetchall()

    result_df = all_queries()[name](spark, data_dir)

    assert result_df.columns == columns
    assert_same_rows(
        collect_dicts(result_df), [dict(zip(columns, row)) for row in expected]
    )


@pytest.mark.parametrize(
    "name", ["birads_counts", "birads_distribution", "acr_distribution"]
)
def test_labels_are_sorted_ascending_with_nulls_first(spark, awkward_dir, name):
    first_label, *labels = (
        row[0] for row in all_queries()[name](spark, awkward_dir).collect()
    )
    assert first_label is None and labels == sorted(labels)


@pytest.mark.parametrize("name", ["finding_distribution", "error_breakdown"])
def test_groups_are_sorted_by_count_descending(spark, awkward_dir, name):
    counts = [
        row["quantidade"] for row in all_queries()[name](spark, awkward_dir).collect()
    ]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)
