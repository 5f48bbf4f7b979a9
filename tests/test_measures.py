"""Tests for views, measures and anomaly flags on inputs small enough to verify by hand."""

from __future__ import annotations

import math
import statistics
from datetime import date, timedelta

import pytest

from skyledger.operators import anomalies, cards, measures, reports, views
from skyledger.operators.anomalies import HUMIDITY_FLAGS, TEMPERATURE_FLAGS
from skyledger.operators.star import Slicers
from tests.builders import city, make_fact, star, collect_tuples, utc

HIGH, NORMAL, LOW = (TEMPERATURE_FLAGS[sign] for sign in (1, 0, -1))


def make_hourly_facts(city_id: str, day: str, *temperatures) -> list[dict]:
    return [
        make_fact(city_id, utc(day) + timedelta(hours=n), t)
        for n, t in enumerate(temperatures)
    ]


def make_daily_facts(city_id: str, start: str, *temperatures) -> list[dict]:
    return [
        make_fact(city_id, utc(start) + timedelta(days=n), t)
        for n, t in enumerate(temperatures)
    ]


def test_daily_summary_rounds_half_away_from_zero(spark):
    facts = [
        *make_hourly_facts("A", "2024-06-15", 1.0, 1.01, math.nan, math.inf),
        *make_hourly_facts("B", "2024-06-15", -2.675),
        *make_hourly_facts("C", "2024-06-15", None),
        *make_hourly_facts("D", "2024-06-15", 1e300, 1.0),
    ]
    summary_df = views.daily_city_summary(star(spark, facts))
    assert collect_tuples(
        summary_df, "city_id", "hourly_record_count", "avg_temp_c", "max_temp_c"
    ) == [
        ("A", 4, 1.01, 1.01),
        ("B", 1, -2.68, -2.68),
        ("C", 1, None, None),
        ("D", 2, 5e299, 1e300),
    ]


def test_registered_views_are_queryable_with_sql(spark):
    facts = make_daily_facts("LON", "2024-06-07T23:59", 1.0, 2.0) + make_hourly_facts(
        "LON", "2024-06-16", 3.0, 4.0
    )
    duplicate = facts[-1] | {"metric_id": "old"}
    views.register_views(star(spark, [*facts, duplicate]), today=date(2024, 6, 15))
    trend = spark.sql("SELECT temperature_c FROM vw_last7days_temp_trend").collect()
    assert [row.temperature_c for row in trend] == [4.0, 4.0, 3.0, 2.0]
    assert collect_tuples(spark.table("vw_latest_city_snapshot"), "temperature_c") == [
        (4.0,),
        (4.0,),
    ]
    assert spark.table("vw_daily_city_summary").count() == 3


@pytest.mark.parametrize(
    ("slicers", "records"),
    [
        (Slicers(), 6),
        (Slicers(city_ids=["LON"]), 3),
        (Slicers(city_ids=[]), 0),
        (Slicers(city_names=["Tokyo"], start=date(2024, 6, 2)), 2),
        (Slicers(countries=["Japan", "united kingdom"], end=date(2024, 6, 1)), 1),
        (Slicers(start=date(2030, 1, 1)), 0),
    ],
)
def test_report_filters_select_cities_and_dates(spark, slicers, records):
    facts = make_daily_facts("LON", "2024-06-01", 1.0, 2.0, 3.0) + make_daily_facts(
        "TYO", "2024-06-01", 1.0, 2.0, 3.0
    )
    totals_df = measures.base_measures(star(spark, facts), slicers=slicers)
    assert collect_tuples(totals_df, "total_records") == [(records,)]


def test_windows_weight_by_reading_use_calendar_days_and_look_back_past_date_filter(
    spark,
):
    facts = make_hourly_facts("A", "2023-12-30", 10.0, 10.0, 10.0) + make_daily_facts(
        "A", "2023-12-31", 30.0
    )
    star_schema = star(spark, facts + make_daily_facts("A", "2024-01-06", 0.0))
    date_filter = Slicers(start=date(2023, 12, 31))
    moving_avg_df = measures.moving_mean(
        star_schema, "temperature_c", 7, slicers=date_filter
    )
    assert collect_tuples(moving_avg_df) == [
        (date(2023, 12, 31), 4, 15.0),
        (date(2024, 1, 6), 2, 15.0),
    ]
    ytd_df = measures.mean_to_date(
        star_schema, "temperature_c", "year", slicers=date_filter
    )
    assert collect_tuples(ytd_df) == [
        (date(2023, 12, 31), 4, 15.0),
        (date(2024, 1, 6), 1, 0.0),
    ]


def test_mom_change_is_zero_when_previous_month_is_missing_or_zero(spark):
    temps_by_month = {
        1: [-10.0],
        2: [-5.0],
        4: [0.1, 0.2, -0.3],
        5: [8.0],
        6: [7.996],
        7: [None],
    }
    facts = [
        row
        for month, temps in temps_by_month.items()
        for row in make_hourly_facts("A", f"2024-0{month}-01", *temps)
    ]
    changes_df = measures.month_over_month(star(spark, facts), "temperature_c")
    expected = {1: 0.0, 2: 0.5, 4: 0.0, 5: 0.0, 6: pytest.approx(-0.0005), 7: None}
    assert dict(collect_tuples(changes_df, "month", "mom_change")) == expected
    assert collect_tuples(measures.card_labels(star(spark, facts)).drop("year")) == [
        (1, "-10.0°C", "▲ 0.0%"),
        (2, "-5.0°C", "▲ 50.0%"),
        (4, "0.0°C", "▲ 0.0%"),
        (5, "8.0°C", "▲ 0.0%"),
        (6, "8.0°C", "▼ 0.1%"),
        (7, None, None),
    ]


def test_labels_avoid_negative_zero_separators_and_scientific_notation(spark):
    values = {"A": -0.04, "B": -0.25, "C": 1234567.85, "D": 1e15}
    facts = [
        make_fact(city_id, "2024-06-01", value) for city_id, value in values.items()
    ]
    labels = collect_tuples(measures.card_labels(star(spark, facts), ["city_id"]))
    assert [row[3] for row in labels] == [
        "0.0°C",
        "-0.3°C",
        "1234567.9°C",
        f"1{'0' * 15}.0°C",
    ]


@pytest.mark.parametrize(("last_day", "previous"), [(29, 10.0), (30, 20.0)])
def test_partial_month_is_compared_with_same_days_of_previous_month(
    spark, last_day, previous
):
    march_facts = make_daily_facts("A", "2024-03-29", 10.0, 20.0, 30.0)
    star_schema = star(
        spark, march_facts + make_daily_facts("A", "2024-04-29", 5.0, 5.0)
    )
    april_filter = Slicers(start=date(2024, 4, 1), end=date(2024, 4, last_day))
    mom_df = measures.month_over_month(
        star_schema, "temperature_c", slicers=april_filter
    )
    mtd_df = measures.month_to_date_change(
        star_schema, "temperature_c", slicers=april_filter
    )
    assert collect_tuples(mom_df, "previous_avg") == [(previous,)]
    assert collect_tuples(mtd_df, "full_date", "previous_avg")[-1] == (
        april_filter.end,
        previous,
    )
    card = cards.build_measure_cards(star_schema, april_filter).first()
    assert card.mom_temp_change == (5.0 - previous) / previous


def test_ranks_are_dense_exact_and_independent_of_city_filter(spark):
    series = {
        "A": [0.1, 0.2],
        "B": [0.15],
        "C": [0.0],
        "D": [0.2],
        "E": [None],
        "F": [-0.000001],
    }
    facts = [
        row
        for name, temps in series.items()
        for row in make_hourly_facts(name, "2024-06-01", *temps)
    ]
    star_schema = star(spark, facts, [city("D", city_name="C town")])
    all_ranks_df = measures.rank_by_mean(star_schema, "temperature_c")
    assert [rank for _, rank in collect_tuples(all_ranks_df, "city_name", "rank")] == [
        1,
        1,
        2,
        None,
        3,
    ]
    filtered_ranks_df = measures.rank_by_mean(
        star_schema, "temperature_c", slicers=Slicers(city_ids=["D"])
    )
    assert collect_tuples(filtered_ranks_df) == [("C town", 0.1, 2)]


def test_cards_show_filtered_cities_but_rank_includes_same_name_cities(spark):
    facts = [
        *make_hourly_facts("A", "2024-06-01", 1.0, 3.0),
        make_fact("B", "2024-06-01", 5.0),
    ]
    star_schema = star(
        spark,
        [*facts, make_fact("TYO", "2024-06-01", 50.0)],
        [city("TYO", city_name="A town")],
    )
    country_filter = Slicers(countries=["Avrenland"])
    columns = ("city_name", "total_records", "avg_temperature")
    cards_df = cards.build_measure_cards(star_schema, country_filter)
    assert collect_tuples(cards_df, *columns, "temp_rank") == [
        ("A town", 2, 2.0, 1),
        ("B town", 1, 5.0, 2),
    ]
    assert (
        collect_tuples(cards_df, *columns)
        == collect_tuples(reports.overview(star_schema, country_filter), *columns)[1:]
    )


def test_reading_exactly_two_stddevs_from_mean_is_normal(spark):
    series = {
        "constant": [0.1] * 9,
        "constant sentinel": [99999999.9] * 7,
        "on the edge": [0.1] * 4 + [0.8],
        "over": [0.1] * 5 + [0.100001],
        "sentinel": [0.1] * 5 + [9.97e300],
        "under": [0.1] * 5 + [0.099999],
    }
    facts = [
        row
        for name, temps in series.items()
        for row in make_daily_facts(name, "2024-06-01", *temps)
    ]
    star_schema = star(spark, facts)
    expected = [("over", HIGH), ("sentinel", HIGH), ("under", LOW)]
    daily_flags_df = anomalies.flag_daily_anomalies(
        star_schema, "temperature_c", TEMPERATURE_FLAGS
    )
    for flags_df in (anomalies.flag_reading_anomalies(star_schema), daily_flags_df):
        assert (
            collect_tuples(flags_df.filter(flags_df.flag != NORMAL), "city_id", "flag")
            == expected
        )
    expected_stddevs = {
        name: pytest.approx(statistics.pstdev(temps)) for name, temps in series.items()
    }
    assert (
        dict(collect_tuples(daily_flags_df, "city_id", "baseline_stddev"))
        == expected_stddevs
    )

    one_sided_df = anomalies.flag_daily_anomalies(
        star_schema, "temperature_c", HUMIDITY_FLAGS
    )
    flagged_df = one_sided_df.filter(one_sided_df.flag != NORMAL)
    assert collect_tuples(flagged_df, "city_id") == [("over",), ("sentinel",)]


def test_date_filter_does_not_change_anomaly_flags(spark):
    star_schema = star(
        spark, make_daily_facts("A", "2024-06-01", *[10.0] * 8, 40.0, None)
    )
    date_filter = Slicers(start=date(2024, 6, 9))
    assert collect_tuples(
        anomalies.flag_reading_anomalies(star_schema, date_filter), "flag"
    ) == [(None,), (HIGH,)]
    assert collect_tuples(
        reports.city_comparison(star_schema, date_filter), "flag"
    ) == [(HIGH,)]


def test_sigma_clipping_stops_after_five_iterations(spark):
    facts = make_hourly_facts(
        "spiky", "2024-06-01", *[0.0] * 20, *(10.0**power for power in range(7))
    )
    star_schema = star(
        spark, facts + make_hourly_facts("flat", "2024-06-01", 0.3, 0.3, 0.3, math.nan)
    )
    baselines_df = anomalies.sigma_clipped_baseline(star_schema.facts)
    assert collect_tuples(baselines_df.drop("baseline_stddev")) == [
        ("flat", 3, 3, 0, 0.3),
        ("spiky", 27, 22, 5, 0.5),
    ]
