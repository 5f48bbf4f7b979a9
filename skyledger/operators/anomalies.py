"""Detect values more than two standard deviations from their baseline.

A baseline is the mean and population standard deviation of individual readings over all dates. The
date filter only selects which rows are returned, so changing it never changes a flag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sums import VarianceSums, to_decimal6, with_aggregation_inputs
from skyledger.functions.values import finite_or_null
from skyledger.operators.skew import lookup_join
from skyledger.operators.spans import merge_spans
from skyledger.operators.star import Slicers, StarSchema
from skyledger.storage.scratch import materialize

# Dashboard labels for values above, within and below the band. Low humidity is never flagged.
TEMPERATURE_FLAGS = {1: "🔴 High Spike", 0: "✅ Normal", -1: "🔵 Low Drop"}
HUMIDITY_FLAGS = {1: "🔴 High", 0: "✅ Normal", -1: "✅ Normal"}

DIRECTION_LABELS = {1: "high", -1: "low"}
SIGMA_THRESHOLD = 2
BASELINE = VarianceSums("baseline")
BASELINE_COLUMNS = ("baseline_avg", "baseline_stddev")
_BAND_COLUMNS = ("band_low", "band_high")
_ROUNDING_TOLERANCE = 1e-14


def label(side: Column, labels: Mapping[int, str]) -> Column:
    """Map an outlier side to its label, or null if it has none."""
    pairs = (F.lit(item) for pair in labels.items() for item in pair)
    return F.try_element_at(F.create_map(*pairs), side)


def with_band(rows: DataFrame, baseline: VarianceSums = BASELINE) -> DataFrame:
    """Add ``baseline_avg``, ``baseline_stddev``, ``band_low`` and ``band_high`` from sums.

    The band includes a floating-point tolerance. If four of five readings are equal, the fifth is
    exactly two standard deviations from the mean and must not be flagged due to rounding error.
    """
    mean = F.col("baseline_avg")
    stddev = F.col("baseline_stddev")
    half_width = SIGMA_THRESHOLD * stddev + (F.abs(mean) + stddev) * _ROUNDING_TOLERANCE
    return rows.withColumns(
        {"baseline_avg": baseline.mean, "baseline_stddev": baseline.stddev}
    ).withColumns({"band_low": mean - half_width, "band_high": mean + half_width})


def outlier_side(value: Column) -> Column:
    """Return 1 if the value is above the row's band, -1 if below it, and 0 if within it."""
    return (value > F.col("band_high")).cast("int") - (value < F.col("band_low")).cast(
        "int"
    )


def with_outlier_sides(
    periods: DataFrame, sums: VarianceSums, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's band over all its periods, and the ``side`` of each period's mean."""
    group_sums = BASELINE.of_sums(sums, over=Window.partitionBy(*group_cols))
    return with_band(periods.select("*", *group_sums)).withColumn(
        "side", outlier_side(sums.mean)
    )


def flag_daily_anomalies(
    star: StarSchema,
    measure: str,
    flags: Mapping[int, str],
    group_cols: Sequence[str] = ("city_id",),
    filters: Slicers = Slicers(),
) -> DataFrame:
    """Return the daily ``mean``, group baseline and anomaly ``flag`` for each group and date."""
    daily_sums = VarianceSums("day", finite_or_null(measure))
    daily_df = star.sliced(filters.over_all_dates()).aggregate(
        [*group_cols, "full_date"], daily_sums
    )
    flag = label(F.col("side"), flags).alias("flag")
    return (
        with_outlier_sides(daily_df, daily_sums, group_cols)
        .filter(filters.has_date())
        .select(
            *group_cols,
            "full_date",
            daily_sums.mean.alias("mean"),
            *BASELINE_COLUMNS,
            flag,
        )
    )


def compute_city_bands(facts: DataFrame, measure: str = "temperature_c") -> DataFrame:
    """Compute each city's baseline and band over all its facts."""
    sums = VarianceSums(BASELINE.name, finite_or_null(measure))
    cities = with_band(
        with_aggregation_inputs(facts, sums).groupBy("city_id").agg(*sums.of_readings())
    )
    return cities.select("city_id", *BASELINE_COLUMNS, *_BAND_COLUMNS)


def _classify_temperatures(star: StarSchema, filters: Slicers) -> DataFrame:
    history = star.sliced(filters.over_all_dates())
    city_names = history.dim_city.select("city_id", "city_name")
    bands = materialize(
        compute_city_bands(history.with_dates()).join(city_names, "city_id")
    )
    readings = lookup_join(star.sliced(filters).with_dates(), bands, "city_id")
    return readings.withColumn(
        "side", outlier_side(to_decimal6(finite_or_null("temperature_c")))
    )


def flag_reading_anomalies(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Return each selected temperature reading with a ``flag`` relative to its city's baseline."""
    flag = label(F.col("side"), TEMPERATURE_FLAGS).alias("flag")
    return _classify_temperatures(star, filters).select(
        "metric_id", "city_id", "city_name", "timestamp_utc", "temperature_c", flag
    )


def find_anomaly_episodes(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Sessionize flagged readings into heat and cold episodes, with a maximum gap of one hour."""
    flagged = _classify_temperatures(star, filters).filter(F.col("side") != 0)
    spans = flagged.select(
        "city_id",
        "side",
        F.col("timestamp_utc").alias("start"),
        F.col("timestamp_utc").alias("end"),
        F.lit(1).alias("readings"),
        (to_decimal6(F.col("temperature_c")) * F.col("side")).alias("intensity"),
    )
    aggregations = {"readings": F.sum, "intensity": F.max}
    return merge_spans(
        spans, ["city_id", "side"], timedelta(hours=1), aggregations
    ).select(
        "city_id",
        label(F.col("side"), DIRECTION_LABELS).alias("direction"),
        F.col("start").alias("start_utc"),
        F.col("end").alias("end_utc"),
        "readings",
        (F.col("intensity") * F.col("side")).alias("peak_temp_c"),
    )


def sigma_clipped_baseline(
    facts: DataFrame, measure: str = "temperature_c", max_iterations: int = 5
) -> DataFrame:
    """Compute each city's baseline after iteratively removing two-sigma outliers.

    The facts are scanned once and aggregated to a count per city and value. Each iteration then
    runs on those counts, and only for the cities that still have an outlier.
    """
    value = F.col("value")
    counts = facts.groupBy(
        "city_id", to_decimal6(finite_or_null(measure)).alias("value")
    ).count()
    counts = materialize(counts.filter(value.isNotNull()))
    sums = VarianceSums(BASELINE.name, value, weight=F.col("count"))
    aggregates = sums.of_readings()
    state_cols = [
        sums.count.alias("kept"),
        ((outlier_side(sums.least) < 0) | (outlier_side(sums.greatest) > 0)).alias(
            "has_outlier"
        ),
        # The band shifts with the mean. Clamp it so that removed values are not included again.
        F.greatest("band_low", sums.least).alias("band_low"),
        F.least("band_high", sums.greatest).alias("band_high"),
    ]

    states = []
    inliers = counts
    is_inlier = outlier_side(value) == 0
    for iteration in range(max_iterations + 1):
        cities = with_band(
            with_aggregation_inputs(inliers, sums).groupBy("city_id").agg(*aggregates),
            sums,
        )
        state = materialize(cities.select("city_id", *BASELINE_COLUMNS, *state_cols))
        states.append(state.withColumn("passes", F.lit(iteration)))
        bands = state.filter("has_outlier").select("city_id", *_BAND_COLUMNS)
        if iteration == max_iterations or bands.isEmpty():
            break
        inliers = lookup_join(counts, bands, "city_id").filter(is_inlier)

    return (
        reduce(DataFrame.unionByName, states)
        .groupBy("city_id")
        .agg(
            F.max("kept").alias("readings"),
            F.min("kept").alias("kept"),
            F.max("passes").alias("rounds"),
            F.max_by("baseline_avg", "passes").alias("baseline_avg"),
            F.max_by("baseline_stddev", "passes").alias("baseline_stddev"),
        )
    )
