"""Tests that large finite values, such as sensor sentinels, are aggregated like any other reading."""

from __future__ import annotations

import statistics
from fractions import Fraction
from random import Random

import pytest

from skyledger.operators import anomalies, measures, profile, reports, views
from skyledger.operators.anomalies import TEMPERATURE_FLAGS
from tests.builders import city, star, collect_tuples
from tests.test_measures import HIGH, NORMAL, make_daily_facts, make_hourly_facts


@pytest.mark.parametrize("rank", [measures.rank_by_mean, measures.rank_by_total])
def test_equal_values_share_rank_at_any_magnitude(spark, rank):
    series = [
        *([1e300, 0.0], [5e299, 5e299]),
        *([1e32, 0.0], [5e31, 5e31]),
        *([3e30, 0.000002], [0.000002, 3e30]),
        *([3e30, 0.0], [1e30, 2e30]),
        *([1e7, 0.0], [5e6, 5e6]),
        *([1e15, -999999999999999.9], [0.05, 0.05]),
        *([1e300, -1e300], [0.0, 0.0]),
    ]
    facts = [
        row
        for n, temps in enumerate(series)
        for row in make_hourly_facts(f"{n:02}", "2024-06-01", *temps)
    ]
    ranks = collect_tuples(
        rank(star(spark, facts), "temperature_c"), "city_name", "rank"
    )
    assert [city_rank for _, city_rank in ranks] == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
        6,
        6,
        7,
        7,
    ]


def test_small_variance_around_large_mean_is_numerically_stable(spark):
    star_schema = star(spark, make_daily_facts("A", "2024-06-01", *[1e7] * 9, 1e7 + 50))
    daily_flags_df = anomalies.flag_daily_anomalies(
        star_schema, "temperature_c", TEMPERATURE_FLAGS
    )
    assert collect_tuples(daily_flags_df, "flag") == [(NORMAL,)] * 9 + [(HIGH,)]
    assert collect_tuples(anomalies.flag_reading_anomalies(star_schema), "flag") == [
        (NORMAL,)
    ] * 9 + [(HIGH,)]
    assert collect_tuples(reports.city_comparison(star_schema), "baseline_stddev") == [
        (pytest.approx(15),)
    ]
    anomaly_counts = collect_tuples(
        reports.temperature_trend(star_schema), "high_cities", "low_cities"
    )
    assert anomaly_counts == [(0, 0)] * 9 + [(1, 0)]
    assert collect_tuples(anomalies.sigma_clipped_baseline(star_schema.facts)) == [
        ("A", 10, 9, 1, 1e7, 0.0)
    ]


def test_large_readings_cancel_to_exactly_zero(spark):
    may_facts = make_hourly_facts("A", "2024-05-01", 10000000.1, -1e7, -0.1)
    star_schema = star(spark, may_facts + make_hourly_facts("A", "2024-06-01", 5.0))
    assert (
        collect_tuples(
            measures.month_over_month(star_schema, "temperature_c"), "mom_change"
        )
        == [(0.0,)] * 2
    )
    assert collect_tuples(measures.card_labels(star_schema).drop("year")) == [
        (5, "0.0°C", "▲ 0.0%"),
        (6, "5.0°C", "▲ 0.0%"),
    ]


def test_large_values_round_half_away_from_zero(spark):
    series = {
        "A": [1e7, 10000000.01],
        "B": [-1e12, -1000000000000.01],
        "C": [-0.004999, -0.005],
    }
    facts = [
        row
        for name, temps in series.items()
        for row in make_hourly_facts(name, "2024-06-01", *temps)
    ]
    summary_df = views.daily_city_summary(star(spark, facts))
    assert collect_tuples(summary_df, "city_id", "avg_temp_c") == [
        ("A", 10000000.01),
        ("B", -1000000000000.01),
        ("C", 0.0),
    ]


def test_pooled_mean_and_stddev_match_exact_arithmetic(spark):
    rng = Random(3)
    facts = []
    cities = []
    expected = []
    for magnitude in (0.0, 999_990.0, 1e9, 1e15, 1e24, 9e31, 1e40, 1e300):
        name, values = f"{magnitude:e}", []
        for city_index in range(1, 5):
            readings = [
                round(magnitude + rng.uniform(0, 30 + magnitude / 1e4), 2)
                for _ in range(city_index**2)
            ]
            facts += make_hourly_facts(f"{name} {city_index}", "2024-06-01", *readings)
            cities.append(city(f"{name} {city_index}", city_name=name))
            values += map(Fraction, map(repr, readings))
        moments = float(statistics.mean(values)), statistics.pstdev(values)
        expected.append(
            (name, *(pytest.approx(moment, rel=1e-9) for moment in moments))
        )
    pooled_df = reports.city_comparison(star(spark, facts, cities))
    assert collect_tuples(
        pooled_df, "city_name", "baseline_avg", "baseline_stddev"
    ) == sorted(expected)


def test_profile_computes_correlation_when_squares_overflow(spark):
    facts = make_hourly_facts("A", "2024-06-01", 1e300, 3e300)
    facts[1]["relative_humidity"] = 40.0
    profile_df = profile.profile_measures(star(spark, facts))
    total = profile_df.filter("is_total AND measure = 'temperature_c'").first()
    assert (total.mean_value, total.stddev_value) == pytest.approx((2e300, 1e300))
    assert (total.corr_relative_humidity, total.corr_wind_speed_kmh) == (
        pytest.approx(-1),
        None,
    )
