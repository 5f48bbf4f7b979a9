"""Models fitted to the fact table and the forecast history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import climate, daily_cycle, forecast_error, rain
from skyledger.queries.common import BACKTEST_SPLIT
from skyledger.sources.datasets import read_table


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five groups with similar weather, for peer comparison."""
    return climate.cluster_cities(read_table(spark, data_dir, "fact_weather_metrics"))


def daily_cycle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's daily temperature cycle to predict the temperature at any time of day."""
    return daily_cycle.fit_daily_cycles(
        read_table(spark, data_dir, "fact_weather_metrics")
    )


def forecast_revision_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error against the final value, by lead time in hours."""
    return forecast_error.error_by_lead(
        read_table(spark, data_dir, "staged_observations")
    )


def forecast_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-correct forecasts that have no final value yet, using historical error by lead time."""
    return forecast_error.correct_open_forecasts(
        read_table(spark, data_dir, "staged_observations")
    )


def rain_ahead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model that predicts the probability of rain three hours ahead.

    The model is trained on data before October 2025 and scored on data from then on.
    """
    return rain.backtest(
        read_table(spark, data_dir, "fact_weather_metrics"), BACKTEST_SPLIT
    )
