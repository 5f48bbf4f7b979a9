"""End-to-end tests for the main ETL job."""

from __future__ import annotations

import pytest

from skyledger.plans import etl
from skyledger.plans.metrics import add_metric
from skyledger.plans.replay import load_archived_runs
from skyledger.plans.vetting import LoadRules
from skyledger.schemas import METRICS, PAYLOADS, RESPONSES, UV_INDEX
from skyledger.sources.archive import payload_archive
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    CITIES,
    create_df,
    make_hourly,
    make_payload,
    registry,
    make_response,
    collect_tuples,
    utc,
    local_time_range,
)
from tests.faults import Stopped, stopped_at_commit

HOURS = local_time_range("2024-06-15T10:00", 2)
NOW = utc("2024-06-16")
BACKLOG = [
    make_response(1, 1, "LON", make_hourly(HOURS, 1.0)),
    make_response(2, 2, "LON", make_hourly(HOURS[1:], 2.0)),
    make_response(3, 3, "LON", make_hourly(HOURS, 3.0)),
    make_response(4, 3, "NYC", http_status=404),
    make_response(5, 4, "LON", make_hourly(HOURS, 4.0)),
    make_response(6, 4, "NYC", make_hourly(HOURS, "n/a")),
    make_response(7, 5, "LON", make_hourly(HOURS, 5.0)),
    make_response(8, 5, "NYC", make_hourly(HOURS, 99.0)),
]


def run_etl_job(warehouse, rows, now=NOW, **options):
    spark = warehouse.spark
    archive_path = f"{warehouse.path}/archive"
    responses_df = create_df(spark, rows, RESPONSES)
    result = etl.load_responses(
        responses_df, registry(spark), archive_path, warehouse.path, now, **options
    )
    return result, payload_archive(spark, archive_path).read()


def test_job_is_idempotent_after_interrupted_commits(spark, warehouse, tmp_path):
    warehouse.create()
    for table in ("archive", "dim_city", "fact_weather_metrics", "alerts"):
        with stopped_at_commit(table), pytest.raises(Stopped):
            run_etl_job(warehouse, BACKLOG)
    for _ in range(2):
        result, archived_df = run_etl_job(warehouse, BACKLOG)
        assert collect_tuples(warehouse.facts.read(), "temperature_c") == [
            (1.0,),
            (2.0,),
        ]
        assert collect_tuples(warehouse.dim_city.read(), "city_id") == [("LON",)]
        assert collect_tuples(warehouse.dim_date.read(), "date_key") == [(20240615,)]
        assert collect_tuples(archived_df, "run_id") == [
            (1,),
            (2,),
            (4,),
            (4,),
            (5,),
            (5,),
        ]
        assert collect_tuples(result.run_log, "run_id", "outcome", "fact_rows") == [
            (1, "loaded", 2),
            (2, "loaded", 1),
            (3, "extract_failed", 0),
            (4, "clean_failed", 0),
            (5, "check_failed", 0),
        ]
        assert collect_tuples(result.alerts, "run_id", "error") == [
            (3, "request for city NYC ended as refused with status 404"),
            (4, "unreadable_value in the payload of city NYC"),
            (5, "check temperature_range failed: bad_temperatures=2"),
        ]

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    rejected_df = load_archived_runs(archived_df, registry(spark), rebuilt_warehouse)
    assert collect_tuples(rebuilt_warehouse.facts.read()) == collect_tuples(
        warehouse.facts.read()
    )
    assert collect_tuples(rejected_df, "run_id") == [(4,), (5,)]


def test_small_run_stays_within_spark_job_limit(spark, warehouse):
    run_etl_job(warehouse, BACKLOG[:1])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "small run")
    run_etl_job(
        warehouse, [make_response(n, 2, city_id) for n, city_id in enumerate(CITIES)]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small run")) <= 16
    assert warehouse.facts.read().count() == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") != "1"


def test_retention_deletes_expired_payloads_after_load(warehouse):
    result, archived_df = run_etl_job(
        warehouse, BACKLOG[:2], now=utc("2024-07-15T02:00")
    )
    assert result.retention == (1, 1)
    assert collect_tuples(archived_df, "run_id") == [(2,)]
    assert warehouse.facts.read().count() == 2


def test_dst_key_collision_rejects_run_unless_merge_is_enabled(warehouse):
    dst_hourly = make_hourly(
        local_time_range("2024-03-10T01:00", 3), temperature_2m=[1.0, 2.0, 3.0]
    )
    rows = [make_response(1, 1, "NYC", dst_hourly)]
    result, _ = run_etl_job(warehouse, rows)
    assert collect_tuples(result.run_log, "failed_check") == [("key_unique",)]
    result, _ = run_etl_job(
        warehouse, rows, rules=LoadRules(merge_colliding_hours=True)
    )
    assert collect_tuples(result.run_log, "outcome") == [("loaded",)]
    assert collect_tuples(warehouse.facts.read(), "temperature_c") == [(1.0,), (3.0,)]


def test_new_metric_is_backfilled_then_loaded_incrementally(spark, warehouse):
    def collect_hourly_uv():
        return [
            uv
            for _, uv in collect_tuples(
                warehouse.facts.read(), "timestamp_utc", "uv_index"
            )
        ]

    run_etl_job(warehouse, BACKLOG[:1])
    backfill_payloads = [
        make_payload(1, "LON", make_hourly(HOURS, uv_index=[1.0, 2.0])),
        make_payload(2, "LON", make_hourly(HOURS, uv_index=[3.0])),
        make_payload(3, "LON", make_hourly(HOURS)),
        make_payload(4, "NYC", make_hourly(HOURS, uv_index=[9.0, 9.0])),
    ]
    add_metric(warehouse, UV_INDEX, create_df(spark, backfill_payloads, PAYLOADS))
    assert collect_hourly_uv() == [3.0, None]

    new_response = make_response(2, 2, "LON", make_hourly(HOURS[1:], uv_index=[5.0]))
    run_etl_job(
        warehouse, [new_response], rules=LoadRules(metrics=[*METRICS, UV_INDEX])
    )
    assert collect_hourly_uv() == [3.0, 5.0]
