"""Temperature forecast error metrics and bias correction.

An hour's actual (``settled``) value comes from its latest fetch at or after that hour. Earlier
fetches are forecasts, and their lead time is the interval between the fetch and the hour.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_HOUR, micros_between
from skyledger.functions.keys import has_key
from skyledger.operators.quality import with_instant
from skyledger.operators.skew import lookup_join
from skyledger.schemas import TEMPERATURE
from skyledger.storage.scratch import materialize


class BiasModel(NamedTuple):
    """The expected error of a forecast: ``intercept + slope * lead_hours``."""

    intercept: float
    slope: float


def _valid_fetches(staged: DataFrame) -> DataFrame:
    lead = micros_between("fetched_at", "timestamp_utc") / MICROS_PER_HOUR
    is_in_range = F.col("temperature_c").between(TEMPERATURE.low, TEMPERATURE.high)
    return (
        with_instant(staged.filter(has_key() & is_in_range))
        .select(
            "metric_id", "fetched_at", "row_id", lead.alias("lead"), "temperature_c"
        )
        .filter(F.col("lead").isNotNull())
        .distinct()
    )


def _fetch_struct() -> Column:
    return F.struct("fetched_at", "row_id", "lead", "temperature_c")


def error_by_lead(staged: DataFrame) -> DataFrame:
    """Compute ``forecasts``, ``bias_c``, ``mae_c`` and ``rmse_c`` per lead hour, rounded up."""
    fetches = _valid_fetches(staged)
    actuals = (
        fetches.filter(F.col("lead") <= 0)
        .groupBy("metric_id")
        .agg(F.max(_fetch_struct())["temperature_c"].alias("settled"))
    )
    error = F.col("temperature_c") - F.col("settled")
    return (
        lookup_join(
            fetches.filter(F.col("lead") > 0), materialize(actuals), "metric_id"
        )
        .groupBy(F.ceil("lead").alias("lead_hours"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias_c"),
            F.avg(F.abs(error)).alias("mae_c"),
            F.sqrt(F.avg(error * error)).alias("rmse_c"),
        )
    )


def summarize_hours(staged: DataFrame) -> DataFrame:
    """Return the ``last`` fetch, ``settled`` value and forecast statistics for each key.

    The actual value offsets all errors of a key equally, so no join to the forecasts is needed.
    """
    is_forecast = F.col("lead") > 0
    lead = F.when(is_forecast, F.col("lead"))
    return (
        _valid_fetches(staged)
        .groupBy("metric_id")
        .agg(
            F.max(_fetch_struct()).alias("last"),
            F.max(F.when(~is_forecast, _fetch_struct()))["temperature_c"].alias(
                "settled"
            ),
            F.count(lead).alias("forecasts"),
            F.avg(F.when(is_forecast, F.col("temperature_c"))).alias("mean_forecast"),
            F.avg(lead).alias("mean_lead"),
            F.min(lead).alias("least_lead"),
            F.max(lead).alias("greatest_lead"),
            F.var_pop(lead).alias("lead_variance"),
            F.covar_pop(lead, "temperature_c").alias("covariance"),
        )
    )


def fit_bias(hourly_stats: DataFrame) -> BiasModel:
    """Fit an OLS regression of error on lead time over all forecasts in ``summarize_hours``."""
    error = F.col("mean_forecast") - F.col("settled")
    training_df = hourly_stats.filter(error.isNotNull())

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("forecasts")) / F.sum("forecasts")

    mean_lead, mean_error, has_distinct_leads = training_df.agg(
        weighted_mean(F.col("mean_lead")),
        weighted_mean(error),
        F.min("least_lead") < F.max("greatest_lead"),
    ).first()
    if not has_distinct_leads:
        return BiasModel(mean_error or 0.0, 0.0)
    centered_lead = F.col("mean_lead") - mean_lead
    covariance, variance = training_df.agg(
        weighted_mean(F.col("covariance") + centered_lead * (error - mean_error)),
        weighted_mean(F.col("lead_variance") + centered_lead * centered_lead),
    ).first()
    slope = covariance / variance
    return BiasModel(mean_error - slope * mean_lead, slope)


def correct_open_forecasts(staged: DataFrame) -> DataFrame:
    """Return the latest forecast, bias-corrected, for each hour that has no actual value yet."""
    hourly_stats = materialize(summarize_hours(staged))
    bias = fit_bias(hourly_stats)
    lead = F.col("last.lead")
    forecast = F.col("last.temperature_c")
    return hourly_stats.filter(F.col("settled").isNull()).select(
        "metric_id",
        lead.alias("lead_hours"),
        forecast.alias("forecast_c"),
        (forecast - (bias.intercept + bias.slope * lead)).alias("corrected_c"),
    )
