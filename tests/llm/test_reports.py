"""Compare the built-in corpus reports with their reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from skyledger.llm import queries
from tests.comparing import assert_same_rows

SQL_DEFINITIONS = queries.sql_definitions()


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_report_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(SQL_DEFINITIONS[name]).to_arrow_table()
    report_df = getattr(queries, name)(spark, sample_dir)
    assert report_df.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(report_df.select(*expected.column_names), expected)
