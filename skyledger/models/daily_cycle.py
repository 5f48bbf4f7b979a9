"""Model each city's daily temperature cycle as a sinusoid fitted by least squares."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_HOUR
from skyledger.functions.values import finite_or_null

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPSILON = 1e-9


def fit_daily_cycles(facts: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit ``level_c + cos_c * cos(x) + sin_c * sin(x)``, where x is the UTC time of day in radians.

    A city needs readings in at least ``min_hours`` distinct hours of the day. The closed-form fit
    uses means and covariances, so it takes one aggregation and never loads a city into one task.
    """
    micros_of_day = F.pmod(F.unix_micros("timestamp_utc"), F.lit(_MICROS_PER_DAY))
    angle = micros_of_day * (2 * math.pi / _MICROS_PER_DAY)
    readings = facts.filter(finite_or_null("temperature_c").isNotNull()).select(
        "city_id",
        F.col("temperature_c").alias("t"),
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
        F.floor(micros_of_day / MICROS_PER_HOUR).cast("int").alias("hour"),
    )
    var_c = F.var_pop("c")
    var_s = F.var_pop("s")
    cov_cs = F.covar_pop("c", "s")
    cov_ct = F.covar_pop("c", "t")
    cov_st = F.covar_pop("s", "t")
    determinant = var_c * var_s - cov_cs * cov_cs
    cos_c = F.try_divide(cov_ct * var_s - cov_st * cov_cs, determinant)
    sin_c = F.try_divide(cov_st * var_c - cov_ct * cov_cs, determinant)
    level_c = F.avg("t") - cos_c * F.avg("c") - sin_c * F.avg("s")
    return (
        readings.groupBy("city_id")
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"),
            F.count("*").alias("readings"),
            _zero_if_negligible(level_c).alias("level_c"),
            _zero_if_negligible(cos_c).alias("cos_c"),
            _zero_if_negligible(sin_c).alias("sin_c"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("hours")
    )


def _zero_if_negligible(coefficient: Column) -> Column:
    return F.when(F.abs(coefficient) < _EPSILON, 0.0).otherwise(coefficient)
