"""Approximate aggregates, robust baselines and city proximity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import anomalies, profile, proximity, sketches
from skyledger.sources.datasets import read_star, read_table


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure per country, to help tune the valid ranges."""
    return sketches.measure_percentiles(read_star(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of staged facts and cities, to size loads."""
    return sketches.distinct_keys_by_day(
        read_table(spark, data_dir, "staged_observations")
    )


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature baseline with up to five iterations of two-sigma clipping."""
    return anomalies.sigma_clipped_baseline(
        read_table(spark, data_dir, "fact_weather_metrics")
    )


def colocated_city_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registry cities into connected components, linking cities at most 2 km apart.

    Cities in the same group could share a single fetch.
    """
    return proximity.find_colocated_groups(read_table(spark, data_dir, "city_registry"))


def explore_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures by country and overall.

    Reports each measure's completeness, range, mean, dispersion and correlations.
    """
    return profile.profile_measures(read_star(spark, data_dir))
