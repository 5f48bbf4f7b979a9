"""Tests for payload flattening: keys, timestamps, ragged arrays and rejected payloads."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest

from skyledger.operators import clean, monitoring
from skyledger.schemas import MEASURES, PAYLOADS
from tests.builders import (
    create_df,
    make_hourly,
    make_metric_id,
    make_payload,
    collect_tuples,
    utc,
    local_time_range,
)

pytestmark = pytest.mark.usefixtures("away_from_utc")


def payloads(spark, *rows):
    return create_df(spark, rows, PAYLOADS)


def test_explodes_hours_into_rows_with_key_and_utc_and_local_timestamps(spark):
    hourly = make_hourly(
        local_time_range("2024-06-01T08:00", 2), temperature_2m=[21.5, 22.0]
    )
    cleaned_df = clean.clean_payloads(payloads(spark, make_payload(1, "TYO", hourly)))
    assert collect_tuples(
        cleaned_df, "timestamp_utc", "timestamp_local", "date_key", "temperature_c"
    ) == [
        (utc("2024-05-31T23:00"), "2024-06-01T08:00:00+0900", 20240531, 21.5),
        (utc("2024-06-01T00:00"), "2024-06-01T09:00:00+0900", 20240601, 22.0),
    ]
    assert collect_tuples(cleaned_df, "hour_index", "metric_id") == [
        (0, make_metric_id("TYO", "2024-05-31T23:00")),
        (1, "2d1311b86482b0d40557ab657be58bf2"),
    ]


def test_dst_overlap_uses_later_instant_and_gap_uses_previous_offset(spark):
    times = ["2024-11-03T01:00", "2024-03-10T02:00", "2024-03-10T03:00"]
    source_df = payloads(spark, make_payload(1, "NYC", make_hourly(times)))
    assert collect_tuples(
        clean.clean_payloads(source_df),
        "hour_index",
        "timestamp_utc",
        "timestamp_local",
    ) == [
        (0, utc("2024-11-03T06:00"), "2024-11-03T01:00:00-0500"),
        (1, utc("2024-03-10T07:00"), "2024-03-10T02:00:00-0500"),
        (2, utc("2024-03-10T07:00"), "2024-03-10T03:00:00-0400"),
    ]
    transitions = collect_tuples(
        monitoring.find_clock_change_hours(source_df), "hour_index", "kind", "collides"
    )
    assert transitions == [(0, "repeated", False), (1, "skipped", True)]


@pytest.mark.parametrize("year", [2011, 2024])
def test_utc_conversion_matches_zoneinfo_for_every_half_hour_of_year(spark, year):
    zones = """Europe/London Europe/Dublin America/St_Johns America/Santiago Australia/Lord_Howe
    Asia/Kathmandu Africa/Casablanca Pacific/Apia Antarctica/Troll ROC EST""".split()
    times = local_time_range(f"{year}-01-01", 366 * 48, minutes=30)
    rows = [
        make_payload(start, "LON", {"time": times[start : start + 96]}, timezone=zone)
        for zone in zones
        for start in range(0, len(times), 96)
    ]
    source_df = payloads(spark, *rows)
    cleaned = collect_tuples(
        clean.clean_payloads(source_df), "timezone", "timestamp_local", "timestamp_utc"
    )
    assert len(cleaned) == len(zones) * len(times)

    expected_transitions = []
    for zone, local_ts, utc_ts in cleaned:
        wall_time = datetime.fromisoformat(local_ts[:16]).replace(tzinfo=ZoneInfo(zone))
        utc_fold0, utc_fold1 = (
            wall_time.replace(fold=fold).astimezone(timezone.utc) for fold in (0, 1)
        )
        assert (
            utc_ts
            == max(utc_fold0, utc_fold1)
            == datetime.strptime(local_ts, "%Y-%m-%dT%H:%M:%S%z")
        )
        if utc_fold0 != utc_fold1:
            expected_transitions.append(
                (
                    zone,
                    local_ts[:16],
                    "repeated" if utc_fold0 < utc_fold1 else "skipped",
                )
            )
    assert (
        collect_tuples(
            monitoring.find_clock_change_hours(source_df),
            "timezone",
            "local_time",
            "kind",
        )
        == expected_transitions
    )


def test_time_array_length_determines_row_count(spark):
    hourly = make_hourly(
        local_time_range("2024-06-01", 3),
        temperature_2m=[1.0],
        relative_humidity_2m=[1.0, 2.0, 3.0, 4.0, 5.0],
        precipitation=None,
        wind_speed_10m=[math.nan, None, math.inf],
        surface_pressure=[],
    )
    empty_payloads = (
        make_payload(2, "LON", None),
        make_payload(3, "LON", make_hourly([])),
        make_payload(4, "LON", {}),
    )
    cleaned_df = clean.clean_payloads(
        payloads(spark, make_payload(1, "LON", hourly), *empty_payloads)
    )
    assert collect_tuples(cleaned_df, "hour_index", *MEASURES) == [
        (0, 1.0, 1.0, None, None, None),
        (1, None, 2.0, None, None, None),
        (2, None, 3.0, None, math.inf, None),
    ]


def test_rejects_entire_payload_with_first_matching_reason(spark):
    valid_time = "2024-06-01T00:00"
    bad_times = [
        None,
        "2024-06-31T00:00",
        "2024-06-01T24:00",
        f"{valid_time}:00",
        f"{valid_time}\n",
        "٢٠٢٤",
    ]
    bad_zones = [
        "",
        "+01:00",
        "UTC+1",
        "PST",
        "europe/london",
        "SystemV/EST5",
        "Europe/London ",
    ]
    cases = [
        ({"country": None, "timezone": "Nowhere"}, None, ("missing_field", None, None)),
        *(
            ({"timezone": zone}, None, ("unknown_zone", None, None))
            for zone in bad_zones
        ),
        *(({}, time, ("bad_time", 1, time)) for time in bad_times),
    ]
    rows = [
        make_payload(n, "LON", make_hourly([valid_time, t, "x"]), **overrides)
        for n, (overrides, t, _) in enumerate(cases)
    ]
    source_df = payloads(
        spark, *rows, make_payload(99, "LON", make_hourly([valid_time]), country="")
    )
    rejected = collect_tuples(
        clean.get_rejected_payloads(source_df),
        "payload_id",
        "reason",
        "bad_index",
        "bad_value",
    )
    assert rejected == [
        (payload_id, *expected) for payload_id, (*_, expected) in enumerate(cases)
    ]
    assert collect_tuples(clean.clean_payloads(source_df), "payload_id") == [(99,)]


def test_fetch_is_redundant_only_if_all_arrays_are_identical(spark):
    series = [[0.0], [-0.0], [math.nan], [math.nan], [None], [], None, None, [0.0]]
    rows = [
        make_payload(n, "LON", {"precipitation": values})
        for n, values in enumerate(series)
    ]
    counts_df = monitoring.count_redundant_fetches(payloads(spark, *rows))
    assert collect_tuples(counts_df, "payloads", "redundant") == [(9, 3)]
