"""Per-city time series: hourly resampling and SCD Type 2 attribute history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MICROS_PER_HOUR
from skyledger.functions.sums import (
    MILLION,
    ExactSums,
    rounded_ratio,
    with_aggregation_inputs,
)
from skyledger.functions.values import finite_or_null
from skyledger.operators.ordered import with_lag, with_running_total
from skyledger.schemas import CITY_ATTRIBUTES
from skyledger.storage.scratch import materialize


def resample_hourly(
    facts: DataFrame,
    measure: str = "temperature_c",
    max_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Resample ``measure`` to whole UTC hours for each city using linear interpolation.

    Returns ``city_id``, ``hour_utc``, the ``measure`` to six decimal places and ``interpolated``.
    A city's finite values at the same timestamp are averaged into one point. An hour gets a row if
    it coincides with a point or lies between two points at most ``max_gap`` apart.
    """
    sums = ExactSums("point", finite_or_null(measure))
    point_fields = (
        sums.exact_total.alias("total"),
        sums.count.alias("count"),
        sums.mean.alias("mean"),
    )
    points = materialize(
        with_aggregation_inputs(facts.filter(finite_or_null(measure).isNotNull()), sums)
        .groupBy("city_id", F.unix_micros("timestamp_utc").alias("at"))
        .agg(*sums.of_readings())
        .select("city_id", "at", F.struct("at", *point_fields).alias("to"))
    )
    start = F.col("from")
    end = F.col("to")
    hour = F.col("hour")
    within_max_gap = end["at"] - start["at"] <= max_gap // timedelta(microseconds=1)
    earliest = F.when(within_max_gap, start["at"] + 1).otherwise(end["at"])
    first_hour = earliest + F.pmod(-earliest, F.lit(MICROS_PER_HOUR))

    elapsed = hour - start["at"]
    remaining = end["at"] - hour
    weighted_sum = F.try_add(
        F.try_multiply(F.try_multiply(start["total"], end["count"]), remaining),
        F.try_multiply(F.try_multiply(end["total"], start["count"]), elapsed),
    )
    total_weight = (
        (elapsed + remaining).cast("decimal(38,0)") * start["count"] * end["count"]
    )
    fraction = elapsed / (elapsed + remaining)
    is_interpolated = remaining > 0
    interpolation_cols = {
        "numerator": F.when(is_interpolated, weighted_sum).otherwise(end["total"]),
        "denominator": F.when(is_interpolated, total_weight).otherwise(end["count"]),
        "rough": F.when(
            is_interpolated, start["mean"] * (1 - fraction) + end["mean"] * fraction
        ),
    }
    exact_value = rounded_ratio(F.col("numerator"), F.col("denominator")) / MILLION
    return (
        with_lag(points, ["city_id"], ["at"], "to", "from")
        .filter(first_hour <= end["at"])
        .withColumn(
            "hour", F.explode(F.sequence(first_hour, end["at"], F.lit(MICROS_PER_HOUR)))
        )
        .withColumns(interpolation_cols)
        .select(
            "city_id",
            F.timestamp_micros(hour).alias("hour_utc"),
            F.coalesce(exact_value, "rough", end["mean"]).alias(measure),
            is_interpolated.alias("interpolated"),
        )
    )


def build_attribute_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each city's name, country and time zone.

    Each fetch is represented by its first row with a non-null city name. Reverting to earlier
    attributes starts a new version, and the current version has a null ``valid_to``.
    """
    fetches = materialize(
        staged.dropna(subset=["city_id", "city_name"])
        .groupBy("city_id", "fetched_at")
        .agg(F.min_by(F.struct(*CITY_ATTRIBUTES), "row_id").alias("attributes"))
    )
    window_args = (["city_id"], ["fetched_at"])
    lagged_df = materialize(with_lag(fetches, *window_args, "attributes", "before"))
    is_change = ~F.col("attributes").eqNullSafe(F.col("before"))
    versions = (
        with_running_total(lagged_df, *window_args, is_change.cast("int"), "number")
        .groupBy("city_id", F.col("number").cast("int").alias("version"), "attributes")
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"))
    )
    end_times = versions.select("city_id", F.col("version") - 1, "valid_from")
    return versions.join(
        end_times.toDF("city_id", "version", "valid_to"), ["city_id", "version"], "left"
    ).select("city_id", "version", "attributes.*", "valid_from", "valid_to", "fetches")
