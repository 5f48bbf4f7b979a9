"""Test catalog queries on small synthetic datasets against hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from skyledger.queries.catalog import all_queries
from skyledger.sources.datasets import TABLES, table_path
from tests import builders as b
from tests.builders import (
    city,
    make_fact,
    make_metric_id,
    make_payload,
    make_response,
    make_staged_row,
    collect_tuples,
    utc,
)

NOON = "2024-06-15T12:00"
ONE = "2024-06-15T13:00"
TWO = "2024-06-15T14:00"
NEXT_DAY = "2024-06-16"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner. Dimension tables are derived from the facts unless provided."""

    def run_query(
        query_name: str, *columns: str, facts=(), rows=(), **table_overrides
    ) -> list[tuple]:
        fact_dates = {row["timestamp_utc"].date() for row in facts}
        defaults = {
            "fact_weather_metrics": facts,
            "staged_observations": rows,
            "city_registry": map(city, b.CITIES),
            "dim_city": map(city, {row["city_id"] for row in facts}),
            "dim_date": map(b.calendar_row, fact_dates),
        }
        for table_name, schema in TABLES.items():
            arrow_table = b.to_arrow_table(
                (defaults | table_overrides).get(table_name, ()), schema
            )
            pq.write_table(arrow_table, table_path(str(tmp_path), table_name))
        return collect_tuples(all_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def test_payload_shape_audit(answer):
    times = b.local_time_range(NOON, 3)
    ragged_hourly = b.make_hourly(
        times, temperature_2m=[1.0, math.nan], precipitation=[0.0] * 3 + [None]
    )
    payloads = [
        make_payload(1, "LON", ragged_hourly, hourly_units={"wind_speed_10m": "mph"}),
        make_payload(2, "LON", b.make_hourly(times, surface_pressure=None)),
        make_payload(3, "LON", b.make_hourly([])),
    ]
    assert [
        row[1:] for row in answer("payload_shape_audit", forecast_payloads=payloads)
    ] == [
        ("precipitation", 2, 0, 0, 1, 0, 0),
        ("relative_humidity_2m", 2, 0, 0, 0, 0, 0),
        ("surface_pressure", 2, 1, 0, 0, 3, 0),
        ("temperature_2m", 2, 0, 1, 0, 2, 0),
        ("wind_speed_10m", 2, 0, 0, 0, 0, 1),
    ]


def test_fetch_reliability(answer):
    attempts = zip(range(4), [None, 429, 503, 200], [None, 10, 20, 90])
    responses = [
        make_response(i, 1, "LON", http_status=status, elapsed_ms=ms)
        for i, status, ms in attempts
    ]
    responses += [
        responses[1],
        make_response(9, 1, "NYC", http_status=404, elapsed_ms=40),
    ]
    assert answer("fetch_reliability", forecast_responses=responses) == [
        (utc("2024-06-15T01:00"), 2, 5, 1, 1, 1, 1, 1, 40.0, 90)
    ]


def test_fact_change_feed(answer, as_if_huge):
    old_timestamp = "2020-01-01T00:00"
    facts = [make_fact("LON", NOON, 1.0), make_fact("TYO", old_timestamp, 7.0)]
    facts.append(
        make_fact("DXB", old_timestamp, 8.0, metric_id=make_metric_id("DXB", NOON))
    )
    rows = [
        make_staged_row(1, "LON", NOON, 1.0),
        *[make_staged_row(2, "LON", NOON, math.nan, wind_speed_kmh=1.0)] * 9,
        make_staged_row(3, "LON", NOON, None, wind_speed_kmh=1.0),
        make_staged_row(4, "NYC", NOON, 4.0),
        make_staged_row(
            5, "TYO", NOON, 5.0, metric_id=make_metric_id("TYO", old_timestamp)
        ),
        make_staged_row(6, "DXB", NOON, 6.0),
    ]
    assert [
        (row[0], *row[3:]) for row in answer("fact_change_feed", facts=facts, rows=rows)
    ] == [
        (2, "update", 2, 1.0, None),
        (4, "insert", None, None, 4.0),
        (5, "update", 1, 7.0, 5.0),
        (6, "update", 1, 8.0, 6.0),
    ]


def test_reconcile_raw_with_facts(answer):
    times = [NOON, ONE, TWO]
    payloads = [
        make_payload(1, "A", b.make_hourly(times, 9.0)),
        make_payload(2, "A", b.make_hourly(times, 1.0)),
    ]
    facts = [make_fact("A", NOON, 1.0), make_fact("A", ONE, 9.0), make_fact("B", NOON)]
    actual = answer("reconcile_raw_with_facts", facts=facts, forecast_payloads=payloads)
    assert actual == [("A", 20240615, 3, 1, 1, 1)]


def test_collapse_revisions(answer):
    latest_row = make_staged_row(2, "LON", NOON, None, date_key=1)
    rows = [
        latest_row,
        latest_row,
        make_staged_row(1, "LON", NOON, 5.0),
        make_staged_row(3, "LON", NOON, metric_id=""),
    ]
    actual = answer(
        "collapse_revisions", "date_key", "temperature_c", "versions", rows=rows
    )
    assert actual == [(20240615, None, 2)]


def test_build_dim_city(answer):
    rows = [
        make_staged_row(2, "LON", NOON),
        make_staged_row(1, "LON", NOON, country=None),
        make_staged_row(3, "lon", NOON),
    ]
    assert answer(
        "build_dim_city", rows=[*rows, make_staged_row(4, "A", NOON, city_id=None)]
    ) == [
        ("LON", "London", None, "Europe/London"),
        ("lon", "lon town", "Avrenland", "UTC"),
    ]


def test_unknown_cities(answer):
    rows = [make_staged_row(0, "lon", NOON)] * 2 + [
        make_staged_row(3600, "lon", NOON, run_id=2)
    ]
    rows += [
        make_staged_row(1, "LON", NOON),
        make_staged_row(7200, "LON", NOON, city_id=None),
    ]
    assert answer("unknown_cities", rows=rows) == [
        (None, 1, 1, utc(TWO), utc(TWO)),
        ("lon", 3, 2, utc(NOON), utc(ONE)),
    ]


def test_temperature_offenders(answer):
    temperatures = [60.0, math.nan, 61.0, -61.0, math.inf, None, 62.0, 63.0, 64.0]
    rows = [
        make_staged_row(i, "LON", NOON, temp) for i, temp in enumerate(temperatures)
    ]
    actual = answer(
        "temperature_offenders", "offender_no", "row_id", "offender_count", rows=rows
    )
    assert actual == [(1, 2, 6), (2, 3, 6), (3, 4, 6), (4, 6, 6), (5, 7, 6)]


def test_duplicate_keys(answer):
    keys = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("", 1),
        ("", 2),
        ("b", 1),
        (None, 1),
        (None, 1),
    ]
    rows = [
        make_staged_row(i, "LON", NOON, metric_id=key, run_id=run_id)
        for i, (key, run_id) in enumerate(keys)
    ]
    assert answer("duplicate_keys", rows=rows) == [("", 2, 2, 1), ("a", 3, 2, 2)]


def test_batch_quality_report(answer):
    rows = [
        make_staged_row(1, "LON", "2025-11-03T00:00", 60.0, metric_id=None),
        make_staged_row(2, "A", "2025-11-03T00:01", 61.0, metric_id=None),
        make_staged_row(3, "A", NOON, math.nan, precipitation_mm=-0.1),
    ]
    assert answer(
        "batch_quality_report", "check_name", "violations", "passed", rows=rows
    ) == [
        ("forecast_horizon", 1, False),
        ("key_empty", 0, True),
        ("key_null", 2, False),
        ("key_unique", 1, False),
        ("known_cities", 1, False),
        ("precipitation", 1, False),
        ("temperature_range", 1, False),
    ]


TABLES_WITH_ORPHAN_KEYS = {
    "facts": [
        make_fact("LON", NOON),
        make_fact("LON", NEXT_DAY),
        make_fact("NYC", NOON),
        make_fact("A", NEXT_DAY),
    ],
    "dim_city": [city("LON"), city("TYO"), city("DXB")],
    "dim_date": [b.calendar_row(date(2024, 6, day)) for day in (14, 15)],
}


def test_verify_warehouse(answer):
    assert answer("verify_warehouse", **TABLES_WITH_ORPHAN_KEYS) == [
        ("dim_city", 3, 0, 2),
        ("dim_date", 2, 0, 1),
        ("fact_weather_metrics", 4, 0, 3),
    ]


def test_orphan_facts(answer):
    actual = answer(
        "orphan_facts",
        "city_id",
        "missing_city",
        "missing_date",
        **TABLES_WITH_ORPHAN_KEYS,
    )
    assert actual == [("A", True, True), ("LON", False, True), ("NYC", True, False)]


def test_repair_missing_dimensions(answer):
    assert answer("repair_missing_dimensions", **TABLES_WITH_ORPHAN_KEYS) == [
        ("dim_city", 4, 0, 2),
        ("dim_date", 3, 0, 1),
        ("fact_weather_metrics", 4, 0, 1),
    ]


def test_fact_key_audit(answer):
    facts = [
        make_fact("A", NOON),
        make_fact("A", NOON, metric_id="old"),
        make_fact("A", ONE, date_key=20240616),
    ]
    columns = ("date_key", "expected_date_key", "expected_metric_id", "same_hour_rows")
    assert answer("fact_key_audit", *columns, facts=[*facts, make_fact("A", TWO)]) == [
        *[(20240615, 20240615, make_metric_id("A", NOON), 2)] * 2,
        (20240616, 20240615, make_metric_id("A", ONE), 1),
    ]


def test_coverage_gaps(answer):
    timestamps = [NOON, ONE, "2024-06-15T16:00", "2024-06-15T17:30"]
    assert answer(
        "coverage_gaps", facts=[make_fact("A", ts, None) for ts in timestamps]
    ) == [
        ("A", utc(ONE), utc(timestamps[2]), 2),
        ("A", utc(timestamps[2]), utc(timestamps[3]), 1),
    ]


def test_registry_drift(answer):
    dim_city_rows = [
        city("LON", city_name="london", country=None),
        city("NYC"),
        city("TYO"),
        city("A"),
    ]
    assert answer("registry_drift", dim_city=dim_city_rows) == [
        ("A", "retired", None, "A town"),
        ("DXB", "not_loaded", "Dubai", None),
        ("LON", "city_name", "London", "london"),
        ("LON", "country", "United Kingdom", None),
    ]


def test_latest_records(answer):
    facts = [
        make_fact("B", ts, float(i))
        for i, ts in enumerate(b.local_time_range(NOON, 12))
    ]
    facts += [
        make_fact("A", "2024-06-15T22:00", 99.0),
        make_fact("orphan", "2025-01-01"),
    ]
    columns = ("row_no", "temperature_c")
    cities = [city("A"), city("B")]
    actual = answer("latest_records", *columns, facts=facts, dim_city=cities)
    assert actual == list(enumerate([11, 99, 10, 9, 8, 7, 6, 5, 4, 3], 1))


LOCAL_TIME_FACTS = [
    make_fact(
        "A", NOON, 1.0, timestamp_local="2024-06-15T23:00:00+1100", precipitation_mm=2.0
    ),
    make_fact(
        "A", ONE, 2.0, timestamp_local="2024-06-16T00:00:00+1100", precipitation_mm=0.5
    ),
    make_fact("A", TWO, 6.0, timestamp_local="2024-06-16T00:00:00+1000"),
    make_fact("A", "2024-06-15T15:00", 50.0, timestamp_local="2024-06-16T01:00"),
]


def test_local_day_summary(answer):
    columns = (
        "local_date",
        "min_temp_c",
        "max_temp_c",
        "avg_temp_c",
        "total_precipitation_mm",
    )
    assert answer("local_day_summary", *columns, facts=LOCAL_TIME_FACTS) == [
        (date(2024, 6, 15), 1.0, 1.0, 1.0, 2.0),
        (date(2024, 6, 16), 2.0, 6.0, 4.0, 0.5),
    ]


def test_local_hour_profile(answer):
    assert answer("local_hour_profile", facts=LOCAL_TIME_FACTS) == [
        ("Avrenland", 0, 2, 4.0, 60.0, 12.0, 0.5),
        ("Avrenland", 23, 1, 1.0, 60.0, 12.0, 1.0),
    ]


def test_anomaly_episodes(answer):
    temperatures = [30.0, 35.0, 0.0, 30.0, -40.0, *[0.0] * 40]
    facts = [
        make_fact("A", ts, temp)
        for ts, temp in zip(b.local_time_range(NOON, 45), temperatures)
    ]
    three_pm = utc("2024-06-15T15:00")
    four_pm = utc("2024-06-15T16:00")
    assert answer("anomaly_episodes", facts=facts) == [
        ("A", "high", utc(NOON), utc(ONE), 2, 35.0),
        ("A", "high", three_pm, three_pm, 1, 30.0),
        ("A", "low", four_pm, four_pm, 1, -40.0),
    ]


TABLES_WITH_DUPLICATE_CITY_NAMES = {
    "facts": [
        make_fact("A", "2025-10-01", 10.0, precipitation_mm=0.1),
        make_fact("A", "2025-10-02", 20.0),
        make_fact("A abroad", "2025-10-01", 60.0, precipitation_mm=0.2),
        make_fact("B", "2025-10-24", 18.0, precipitation_mm=0.3),
        make_fact("B", "2025-10-25", 99.0),
        make_fact("TYO", "2025-10-01", 25.0, precipitation_mm=9.0),
    ],
    "dim_city": [
        *map(city, ["A", "B", "TYO"]),
        city("A abroad", city_name="A town", country="X"),
    ],
}


def test_city_rain_rank(answer):
    assert answer("city_rain_rank", **TABLES_WITH_DUPLICATE_CITY_NAMES) == [
        (2025, 10, "A town", 0.3, 2),
        (2025, 10, "B town", 0.3, 2),
    ]


def test_report_overview(answer):
    assert answer("report_overview", **TABLES_WITH_DUPLICATE_CITY_NAMES) == [
        (False, "A town", 2, 15.0, 60.0),
        (False, "B town", 1, 18.0, 60.0),
        (True, None, 3, 16.0, 60.0),
    ]


def test_report_temperature_trend(answer):
    facts = [
        make_fact("A", ts, 4.0) for ts in b.local_time_range("2024-11-30T00:00", 8)
    ]
    facts += [make_fact("A", "2024-12-31", 5.0), make_fact("A", "2025-01-06", 20.0)]
    assert answer("report_temperature_trend", facts=facts) == [
        (date(2024, 12, 31), 5.0, 5.0, approx(37 / 9), 0.25, 0, 0),
        (date(2025, 1, 6), 20.0, 12.5, 20.0, 3.0, 1, 0),
    ]


TWO_WINTER_FACTS = [
    make_fact("A", day, temp)
    for day, temp in {
        "2023-12-01": -2,
        "2024-01-01": 1,
        "2024-12-01": -6,
        "2025-01-01": 3,
    }.items()
]


def test_report_monthly_change(answer):
    assert answer("report_monthly_change", facts=TWO_WINTER_FACTS) == [
        (1, "January", 2.0, -4.0, 1.5),
        (12, "December", -4.0, None, 0.0),
    ]


def test_report_city_month_matrix(answer):
    actual = answer("report_city_month_matrix", facts=TWO_WINTER_FACTS)
    assert actual == [("A town", 2.0, *[None] * 10, -4.0)]


def test_report_freshness(answer):
    facts = [
        make_fact("A", "2025-10-25T10:00"),
        make_fact("B", "2025-10-25T09:30"),
        make_fact("D", "2025-10-26"),
    ]
    assert answer("report_freshness", facts=facts, dim_city=map(city, "ABC")) == [
        (False, "A", 1, utc("2025-10-25T10:00"), 2.0, False),
        (False, "B", 1, utc("2025-10-25T09:30"), 2.5, True),
        (False, "C", 0, None, None, True),
        (True, None, 3, utc("2025-10-26"), -12.0, False),
    ]


def test_calendar_drilldown(answer):
    facts = [make_fact("A", "2024-03-31", 1.0), make_fact("B", "2024-03-31", 2.0)]
    facts.append(make_fact("A", "2024-04-01", 6.0))
    assert [row[:5] for row in answer("calendar_drilldown", facts=facts)] == [
        ("all", "all", 2, 3, 3.0),
        ("day", "2024-03-31", 2, 2, 1.5),
        ("day", "2024-04-01", 1, 1, 6.0),
        ("month", "2024-03", 2, 2, 1.5),
        ("month", "2024-04", 1, 1, 6.0),
        ("quarter", "2024-Q1", 2, 2, 1.5),
        ("quarter", "2024-Q2", 1, 1, 6.0),
        ("year", "2024", 2, 3, 3.0),
    ]


def test_forecast_revision_error(answer):
    temp_by_fetch_time = {
        "10:00": 13.0,
        "10:30": 6.0,
        "11:00": 11.0,
        "12:00": 50.0,
        "13:00": 10.0,
    }
    rows = [
        make_staged_row(i, "LON", NOON, temp, fetched_at=utc(f"2024-06-15T{time}"))
        for i, (time, temp) in enumerate(temp_by_fetch_time.items())
    ]
    assert answer("forecast_revision_error", rows=[*rows, rows[0]]) == [
        (1, 1, 1.0, 1.0, 1.0),
        (2, 2, -0.5, 3.5, approx(math.sqrt(12.5))),
    ]


def test_mom_under_date_slicer(answer):
    temp_by_date = {
        "2024-10-14": 99,
        "2024-10-31": 10,
        "2024-11-14": 2,
        "2024-11-30": 14,
    }
    temp_by_date |= {"2024-12-01": 4, "2025-09-24": -8, "2025-09-25": 20}
    temp_by_date |= {"2025-10-24": -4, "2025-10-25": 99}
    facts = [
        make_fact(city_id, day, temp)
        for day, temp in temp_by_date.items()
        for city_id in ("A", "TYO")
    ]
    assert [row[:6] for row in answer("mom_under_date_slicer", facts=facts)] == [
        ("A town", 2024, 11, 14.0, 10.0, 0.4),
        ("A town", 2024, 12, 4.0, 8.0, -0.5),
        ("A town", 2025, 9, 6.0, None, 0.0),
        ("A town", 2025, 10, -4.0, -8.0, 0.5),
    ]


def test_fetch_freshness(answer):
    earlier_ts = utc("2025-11-03T21:00")
    later_ts = utc("2025-11-03T22:00")
    future_ts = utc("2025-11-05")
    rows = [
        make_staged_row(1, "LON", future_ts, fetched_at=earlier_ts),
        make_staged_row(2, "LON", "2025-11-06", 99.0, fetched_at=later_ts, run_id=2),
        make_staged_row(3, "NYC", earlier_ts, fetched_at=later_ts, run_id=3),
    ]
    assert answer(
        "fetch_freshness", rows=rows, city_registry=map(city, ["LON", "NYC", "TYO"])
    ) == [
        (False, "LON", later_ts, earlier_ts, future_ts, 3.0, True, True),
        (False, "NYC", later_ts, later_ts, earlier_ts, 2.0, False, False),
        (False, "TYO", None, None, None, None, True, False),
        (True, None, later_ts, later_ts, future_ts, 2.0, False, False),
    ]


def test_replay_payload_archive(answer):
    responses = [
        make_response(i, i, "LON", b.make_hourly([ONE], temp))
        for i, temp in enumerate([1, 2, 99])
    ]
    columns = ("timestamp_utc", "temperature_c", "run_id", "fetched_at")
    assert answer(
        "replay_payload_archive", *columns, forecast_responses=responses * 2
    ) == [(utc(NOON), 2.0, 1, utc("2024-06-15T01:00"))]


def test_align_utc_hours(answer):
    temp_by_time = {
        "09:15": 10.0,
        "10:15": 14.0,
        "12:00": 6.0,
        "18:01": 1.0,
        "20:00": math.nan,
    }
    facts = [
        make_fact("A", f"2024-06-15T{time}", temp)
        for time, temp in temp_by_time.items()
    ]
    assert answer(
        "align_utc_hours", facts=[*facts, make_fact("A", NOON, 8.0, metric_id="old")]
    ) == [
        ("A", utc("2024-06-15T10:00"), 13.0, True),
        ("A", utc("2024-06-15T11:00"), 11.0, True),
        ("A", utc(NOON), 7.0, False),
    ]


def test_explore_measures(answer):
    readings = {NOON: (1.0, 70.0), ONE: (3.0, 50.0), TWO: (math.inf, 90.0)}
    facts = [
        make_fact("A", ts, temp, relative_humidity=humidity)
        for ts, (temp, humidity) in readings.items()
    ]
    actual = [
        row
        for row in answer("explore_measures", facts=facts)
        if row[2] == "temperature_c"
    ]
    expected_stats = (
        "temperature_c",
        2,
        1,
        1.0,
        3.0,
        2.0,
        1.0,
        1.0,
        -1.0,
        None,
        None,
        None,
    )
    assert actual == [
        (False, "Avrenland", *expected_stats),
        (True, None, *expected_stats),
    ]
