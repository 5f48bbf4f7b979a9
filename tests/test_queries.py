"""Compare the results of each catalog query with its reference SQL."""

from __future__ import annotations

import pytest

from skyledger.queries.catalog import all_queries, sql_definitions
from tests.awkward_data import write_empty_dataset
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()
DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_dataset(data_dir)
    return data_dir


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    expected = run_sql(DEFINITIONS[name], sample_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_edge_cases_with_large_input_plans(
    spark, awkward_dir, as_if_huge, away_from_utc, name
):
    expected = run_sql(DEFINITIONS[name], awkward_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "batch_quality_report",
        "calendar_drilldown",
        "clipped_temperature_baseline",
        "forecast_bias_model",
        "hourly_etl_run",
        "load_star_schema",
        "report_freshness",
        "report_overview",
        "schema_contract_report",
        "stream_daily_summary",
        "verify_warehouse",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_sql(DEFINITIONS[name], empty_dir)
    )
