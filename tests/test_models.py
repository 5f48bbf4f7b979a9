"""Tests for sketches and models, validated against exact NumPy results or held-out data."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.models import climate, daily_cycle, forecast_error, rain
from skyledger.operators import sketches
from skyledger.queries.statistics import estimates, models
from skyledger.schemas import FACTS, MEASURES, STAGED
from skyledger.sources.datasets import table_path
from tests.builders import make_fact, create_df, make_staged_row, collect_tuples, utc

START = utc("2024-06-01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    facts_pdf = table(data_dir, "fact_weather_metrics").merge(
        table(data_dir, "dim_city")
    )
    long_pdf = facts_pdf.fillna({"country": "none"}).melt("country", MEASURES)
    groups = dict(
        list(
            long_pdf[np.isfinite(long_pdf.value)].groupby(["country", "variable"]).value
        )
    )
    result = (
        estimates.approx_measure_percentiles(spark, data_dir).fillna("none").collect()
    )
    assert len(result) == len(groups)
    for row in result:
        values = groups[row.country, row.measure]
        assert row.readings == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    staged_pdf = table(data_dir, "staged_observations").replace(
        {"metric_id": {"": None}}
    )
    fetch_dates = staged_pdf.fetched_at.dt.date
    result = estimates.approx_distinct_keys(spark, data_dir).collect()
    assert {
        row.fetch_date: row.row_count for row in result
    } == fetch_dates.value_counts().to_dict()
    for row in result:
        daily_pdf = staged_pdf[fetch_dates == row.fetch_date]
        cumulative_pdf = staged_pdf[fetch_dates <= row.fetch_date]
        exact_counts = (
            daily_pdf.metric_id.nunique(),
            daily_pdf.city_id.nunique(),
            cumulative_pdf.metric_id.nunique(),
        )
        assert row[2:] == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_distinct_counts_are_zero_for_day_without_keys(spark):
    staged_df = create_df(
        spark, [make_staged_row(1, "LON", START, metric_id="", city_id=None)], STAGED
    )
    assert collect_tuples(sketches.distinct_keys_by_day(staged_df)) == [
        (START.date(), 1, 0, 0, 0)
    ]


def test_daily_cycles_match_least_squares_fit(spark, data_dir):
    facts_pdf = table(data_dir, "fact_weather_metrics")
    min_hours = 12 if facts_pdf.timestamp_utc.dt.hour.nunique() >= 12 else 5
    expected = {}
    for city_id, city_pdf in facts_pdf[np.isfinite(facts_pdf.temperature_c)].groupby(
        "city_id"
    ):
        times = city_pdf.timestamp_utc
        if times.dt.hour.nunique() >= min_hours:
            angle = 2 * np.pi * ((times - times.dt.floor("D")) / pd.Timedelta(days=1))
            design_matrix = np.column_stack(
                [np.ones(len(city_pdf)), np.cos(angle), np.sin(angle)]
            )
            coefficients = np.linalg.lstsq(design_matrix, city_pdf.temperature_c)[0]
            expected[city_id] = pytest.approx(
                (len(city_pdf), *coefficients), rel=1e-7, abs=1e-8
            )
    facts_df = spark.read.parquet(table_path(data_dir, "fact_weather_metrics"))
    fitted_df = daily_cycle.fit_daily_cycles(facts_df, min_hours)
    assert expected and {row[0]: row[1:] for row in fitted_df.collect()} == expected


def test_daily_cycle_is_flat_for_constant_series_and_requires_12_distinct_hours(spark):
    facts = [
        make_fact("flat", START + timedelta(hours=hour), 0.3) for hour in range(12)
    ]
    facts += [
        make_fact("brief", START + timedelta(minutes=30 * step)) for step in range(22)
    ]
    fitted_df = daily_cycle.fit_daily_cycles(create_df(spark, facts, FACTS))
    assert collect_tuples(fitted_df) == [("flat", 12, pytest.approx(0.3), 0.0, 0.0)]


def squared_distances(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    clusters, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(points)), assignments], distances.min(axis=1)


def test_clusters_converge_with_lower_inertia_than_temperature_bands(spark, sample_dir):
    cities_pdf = models.city_climate_clusters(spark, sample_dir).toPandas()
    cities_pdf = cities_pdf.sort_values(["avg_temperature", "city_id"])
    facts_pdf = table(sample_dir, "fact_weather_metrics")
    for name, metric in climate.FEATURES.items():
        valid_pdf = facts_pdf[facts_pdf[metric.column].between(metric.low, metric.high)]
        means = valid_pdf.groupby("city_id")[metric.column].mean()[cities_pdf.city_id]
        assert list(cities_pdf[name]) == pytest.approx(list(means))

    points = cities_pdf[list(climate.FEATURES)].to_numpy()
    points = points / points.std(axis=0)
    assigned_sq_dist, nearest_sq_dist = squared_distances(
        points, cities_pdf.cluster.to_numpy()
    )
    band_sizes = [len(band) for band in np.array_split(points, 5)]
    band_sq_dist, _ = squared_distances(points, np.repeat(range(5), band_sizes))
    assert set(cities_pdf.cluster) == set(range(5))
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98
    assert assigned_sq_dist.sum() < band_sq_dist.sum()


@pytest.mark.parametrize(
    ("temperatures", "clusters"), [([], 0), ([5.0] * 7, 1), ([1.0, 9.0], 2)]
)
def test_clustering_handles_few_or_identical_cities(spark, temperatures, clusters):
    facts = [
        make_fact(f"C{n}", START, value)
        for n, value in enumerate([*temperatures, 99.0, None])
    ]
    labels = [
        row.cluster
        for row in climate.cluster_cities(create_df(spark, facts, FACTS)).collect()
    ]
    assert len(labels) == len(temperatures) and len(set(labels)) == clusters


@pytest.mark.parametrize(
    ("errors", "corrected"),
    [([], 20.0), ([(2, 1.0), (2, 3.0)], 18.0), ([(2, 2.0), (4, 3.0), (6, 4.0)], 14.0)],
)
def test_open_forecasts_are_corrected_by_fitted_error(spark, errors, corrected):
    def make_forecast(row_id, city_id, lead_hours, value):
        return make_staged_row(
            row_id,
            city_id,
            START,
            value,
            fetched_at=START - timedelta(hours=lead_hours),
        )

    rows = [
        make_forecast(n, "LON", lead_hours, 10.0 + error)
        for n, (lead_hours, error) in enumerate(errors)
    ]
    rows += [
        make_forecast(7, "LON", 0, 10.0),
        make_forecast(8, "NYC", 11, 0.0),
        make_forecast(9, "NYC", 10, 20.0),
    ]
    result_df = forecast_error.correct_open_forecasts(
        create_df(spark, rows + rows[:1], STAGED)
    )
    assert collect_tuples(result_df.drop("metric_id")) == [
        (10.0, 20.0, pytest.approx(corrected))
    ]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_all_held_out_examples_are_labelled_and_scored(spark, data_dir):
    facts_pdf = table(data_dir, "fact_weather_metrics")
    valid_pdf = facts_pdf[np.isfinite(facts_pdf.precipitation_mm)]
    rained_by_key = (
        valid_pdf.groupby(["city_id", "timestamp_utc"]).precipitation_mm.max() > 0
    ).to_dict()
    expected = {
        row.metric_id: rained_by_key[label_key]
        for row in facts_pdf[facts_pdf.timestamp_utc >= "2025-10-01"].itertuples()
        if (label_key := (row.city_id, row.timestamp_utc + timedelta(hours=3)))
        in rained_by_key
    }
    scored_pdf = models.rain_ahead_model(spark, data_dir).toPandas()
    assert dict(zip(scored_pdf.metric_id, scored_pdf.rained)) == expected and len(
        scored_pdf
    ) == len(expected)
    assert scored_pdf.rain_probability.between(0, 1).all()


def test_rain_model_beats_persistence_baseline_on_held_out_data(spark, sample_dir):
    scored_pdf = models.rain_ahead_model(spark, sample_dir).toPandas()
    current_precipitation = (
        table(sample_dir, "fact_weather_metrics")
        .set_index("metric_id")
        .precipitation_mm
    )
    persistence_auc = area_under_roc(
        scored_pdf.metric_id.map(current_precipitation).fillna(0), scored_pdf.rained
    )
    assert (
        area_under_roc(scored_pdf.rain_probability, scored_pdf.rained)
        > persistence_auc + 0.03
    )
    assert scored_pdf.rain_probability.mean() == pytest.approx(
        scored_pdf.rained.mean(), abs=0.03
    )


def test_backtest_does_not_leak_held_out_data_into_training(spark):
    split_time = START + timedelta(hours=10)
    facts = [
        make_fact(
            "A", START + timedelta(hours=hour), precipitation_mm=float(hour >= 10)
        )
        for hour in range(14)
    ]
    facts[10] |= dict.fromkeys(MEASURES, math.nan)
    scored_df = rain.backtest(create_df(spark, facts, FACTS), split_time)
    assert collect_tuples(scored_df, "rained", "rain_probability") == [
        (True, pytest.approx(1 / 9))
    ]
