"""Tests for the physical plan properties that queries need to scale on a cluster."""

from __future__ import annotations

import re
from datetime import date

import pytest

from skyledger.operators import clean, dumps
from skyledger.operators.star import Slicers
from skyledger.operators.views import register_views
from skyledger.queries.catalog import all_queries
from skyledger.sources.datasets import read_star, read_table
from tests.builders import make_fact, star

QUERIES = all_queries()
DASHBOARD_QUERIES = [
    name for name, query in QUERIES.items() if ".dashboard." in query.__module__
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", DASHBOARD_QUERIES)
def test_no_unbounded_broadcasts_cross_joins_or_python_udfs(
    spark, sample_dir, as_if_huge, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|collect_list", plan)
    assert "BroadcastExchange" not in plan or "_chunk" in plan


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("daily_city_summary", 1),
        ("base_measures", 1),
        ("daily_cycle_model", 1),
        ("moving_avg_temp_7d", 2),
        ("temp_anomaly_flag", 2),
        ("report_city_comparison", 2),
        ("report_overview", 3),
        ("report_freshness", 3),
        ("report_temperature_trend", 4),
        ("local_hour_profile", 1),
        ("orphan_facts", 0),
        ("latest_records", 1),
        ("latest_city_snapshot", 1),
        ("slice_facts", 0),
    ],
)
def test_facts_are_scanned_once_within_shuffle_limit(
    spark, sample_dir, plan_of, name, most_shuffles
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("fact_weather_metrics.parquet") == 1
    assert count_shuffles(plan) <= most_shuffles


@pytest.mark.parametrize(
    ("name", "places"), [("latest_city_snapshot", 1), ("latest_records", 10)]
)
def test_per_city_window_limit_is_applied_before_shuffle_or_join(
    spark, sample_dir, as_if_huge, plan_of, name, places
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("fact_weather_metrics.parquet") == 1
    assert plan.index(f"{places}, Partial") < plan.index("Arguments: hashpartitioning")


def test_registering_views_triggers_no_spark_jobs(spark, sample_dir):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "offering views")
    register_views(read_star(spark, sample_dir))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not tracker.getJobIdsForGroup("offering views")


def test_measure_query_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["avg_temp_ytd"](spark, sample_dir))
    assert (
        "ReadSchema: struct<city_id:string,date_key:bigint,temperature_c:double>"
        in plan
    )


def test_date_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, warehouse):
    plan = plan_of(QUERIES["slice_facts"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(date_key,2025" in plan
        and "LessThanOrEqual(date_key,2025" in plan
    )
    assert "GreaterThanOrEqual(timestamp_utc" in plan_of(
        QUERIES["recent_trend"](spark, sample_dir)
    )

    source_star = star(
        spark, [make_fact("LON", "2024-06-14"), make_fact("LON", "2024-06-15")]
    )
    stored_star = warehouse.fill(source_star).star()
    plan = plan_of(stored_star.sliced(Slicers(start=date(2024, 6, 15))).joined())
    assert re.search(r"PartitionFilters: .*day#\d+L >= 20240615", plan)


def test_cleaning_does_not_shuffle_and_dumps_are_parsed_once(
    spark, sample_dir, plan_of
):
    assert (
        count_shuffles(
            plan_of(
                clean.clean_payloads(read_table(spark, sample_dir, "forecast_payloads"))
            )
        )
        == 0
    )
    parsed_df = dumps.parse_dumps(read_table(spark, sample_dir, "archive_files"))
    # The second from_json call is the fallback for dumps that fail the first parse.
    assert plan_of(parsed_df).count("from_json(") == 2


def test_offenders_are_limited_to_five_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["temperature_offenders"](spark, sample_dir))
    assert "row_number(), 5, Partial" in plan
