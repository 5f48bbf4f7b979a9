"""Report tables for the dashboard pages. Each page scans the fact table once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import clock
from skyledger.functions.sums import ExactSums, VarianceSums, Sums
from skyledger.functions.values import finite_or_null
from skyledger.operators import anomalies, measures, quality
from skyledger.operators.anomalies import BASELINE, TEMPERATURE_FLAGS
from skyledger.operators.measures import CURRENT, PREVIOUS
from skyledger.operators.skew import lookup_join
from skyledger.operators.star import Slicers, StarSchema, rollup_aggregates
from skyledger.storage.scratch import materialize

MONTHS = (
    "january february march april may june july august september october november december"
).split()


def overview(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Return record count, mean temperature and humidity per city name, always with a total row."""
    sums = measures.base_sums()
    city_sums = star.sliced(filters).aggregate(["city_name"], *sums)
    return (
        _aggregate_with_total(
            city_sums, "city_name", F.lit(True), *rollup_aggregates(*sums)
        )
        .select("is_total", "city_name", *measures.base_values())
        .drop("total_precipitation", "avg_wind_speed")
    )


def _aggregate_with_total(
    df: DataFrame, key: str, is_listed: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate ``is_listed`` rows by ``key`` and add a total of all rows, even for empty input."""
    is_total_flags = F.when(is_listed, F.lit([False, True])).otherwise(F.lit([True]))
    empty_total = df.sparkSession.range(1).select(F.lit(True).alias("is_total"))
    return (
        df.withColumn("is_total", F.explode(is_total_flags))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("is_total", F.when(~F.col("is_total"), F.col(key)).alias(key))
        .agg(*aggregates)
    )


def temperature_trend(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Return daily means, month-over-month change and outlier counts across the selected cities.

    The date range only filters the output rows; their values also use facts outside the range.
    """
    city_day = VarianceSums("city_day", finite_or_null("temperature_c"))
    day = ExactSums("day")
    week = ExactSums("week")
    year = ExactSums("year")
    date_cols = ("full_date", "year", "month")
    city_daily_df = star.sliced(filters.over_all_dates()).aggregate(
        ["city_id", *date_cols], city_day
    )
    daily_df = (
        anomalies.with_outlier_sides(city_daily_df, city_day, ["city_id"])
        .groupBy(*date_cols)
        .agg(
            *day.of_sums(city_day),
            F.count_if(F.col("side") > 0).alias("high_cities"),
            F.count_if(F.col("side") < 0).alias("low_cities"),
        )
    )
    # Only one row per date remains, so these windows need no partitioning.
    window_aggs = (
        *week.of_sums(day, over=measures.trailing_days_window((), 7)),
        *CURRENT.of_sums(day, over=measures.month_lag_window((), 0)),
        *PREVIOUS.of_sums(day, over=measures.month_lag_window((), 1)),
        *year.of_sums(day, over=measures.period_to_date_window((), "year")),
    )
    return (
        daily_df.select("*", *window_aggs)
        .filter(filters.has_date())
        .select(
            "full_date",
            day.mean.alias("avg_temperature"),
            week.mean.alias("moving_avg_7d"),
            year.mean.alias("avg_temp_ytd"),
            measures.relative_change().alias("mom_change"),
            "high_cities",
            "low_cities",
        )
    )


def city_comparison(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Return mean temperature and total precipitation per city name within the date range.

    Temperature outliers are flagged against a baseline computed over all dates.
    """
    in_date_range = filters.has_date()
    facts_in_range = Sums("chosen", F.when(in_date_range, 1))
    temperature = ExactSums(
        "temperature", F.when(in_date_range, finite_or_null("temperature_c"))
    )
    precipitation = ExactSums(
        "rain", F.when(in_date_range, finite_or_null("precipitation_mm"))
    )
    baseline = VarianceSums(BASELINE.name, finite_or_null("temperature_c"))
    return (
        star.sliced(filters.over_all_dates())
        .aggregate(["city_name"], facts_in_range, temperature, precipitation, baseline)
        .filter(facts_in_range.count > 0)
        .transform(anomalies.with_band)
        .select(
            "city_name",
            temperature.mean.alias("avg_temperature"),
            precipitation.total.alias("total_precipitation"),
            *anomalies.BASELINE_COLUMNS,
            anomalies.label(
                anomalies.outlier_side(temperature.mean), TEMPERATURE_FLAGS
            ).alias("flag"),
        )
    )


def city_month_matrix(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Pivot mean temperature to one row per city name and one column per month, across years."""
    sums = Sums("temperature", finite_or_null("temperature_c"))
    return (
        star.sliced(filters)
        .aggregate(["city_name", "month"], sums)
        .groupBy("city_name")
        .pivot("month", list(range(1, 13)))
        .agg(F.max(sums.mean))
        .toDF("city_name", *MONTHS)
    )


def freshness(
    star: StarSchema, now: datetime | None = None, stale_after_hours: float = 2
) -> DataFrame:
    """Return the latest stored hour and its age, per city and in total.

    A row with no facts is marked stale.
    """
    city_stats = star.facts.groupBy("city_id").agg(
        F.count("*").alias("total_records"), F.max("timestamp_utc").alias("latest_utc")
    )
    cities = city_stats.join(
        star.dim_city.withColumn("is_listed", F.lit(True)), "city_id", "full"
    )
    latest = F.max("latest_utc").alias("latest_utc")
    age_hours = (
        clock.micros_between("latest_utc", F.lit(clock.as_utc(now)))
        / clock.MICROS_PER_HOUR
    )
    return _aggregate_with_total(
        cities, "city_id", F.col("is_listed"), *rollup_aggregates(), latest
    ).withColumns(
        {
            "age_hours": age_hours,
            "is_stale": F.coalesce(age_hours > stale_after_hours, F.lit(True)),
        }
    )


def fetch_freshness(
    staged: DataFrame,
    registry: DataFrame,
    now: datetime | None = None,
    stale_after_hours: float = 2,
) -> DataFrame:
    """Return the age of the latest fetch that passed the checks, per registered city and in total.

    ``hidden_by_forecast`` marks stale rows whose forecast timestamps would make them appear fresh.
    """
    check_results = quality.run_checks(staged, registry, ["run_id"])
    run_status = materialize(check_results.select("run_id", "passed"))
    fetches = staged.groupBy("run_id", "city_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max(quality.parse_timestamp_utc(staged)).alias("furthest"),
    )
    timestamps = {
        "last_fetched_at": F.col("fetched_at"),
        "last_accepted_at": F.when(F.col("passed"), F.col("fetched_at")),
        "latest_utc": F.when(F.col("passed"), F.col("furthest")),
    }
    cities = (
        lookup_join(fetches, run_status, "run_id", drawn_from=staged)
        .groupBy("city_id")
        .agg(*(F.max(timestamp).alias(name) for name, timestamp in timestamps.items()))
        .join(
            registry.select("city_id", F.lit(True).alias("is_listed")),
            "city_id",
            "full",
        )
    )

    def hours_since(timestamp_col: str) -> Column:
        return (
            clock.micros_between(timestamp_col, F.lit(clock.as_utc(now)))
            / clock.MICROS_PER_HOUR
        )

    age_hours = hours_since("last_accepted_at")
    is_stale = F.coalesce(age_hours > stale_after_hours, F.lit(True))
    appears_fresh = F.coalesce(
        hours_since("latest_utc") <= stale_after_hours, F.lit(False)
    )
    latest = (F.max(name).alias(name) for name in timestamps)
    return _aggregate_with_total(
        cities, "city_id", F.col("is_listed"), *latest
    ).withColumns(
        {
            "age_hours": age_hours,
            "is_stale": is_stale,
            "hidden_by_forecast": is_stale & appears_fresh,
        }
    )


def calendar_drilldown(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Roll up the base measures and city count by day, month, quarter, year and all time."""
    sums = measures.base_sums()
    levels = ("year", "quarter", "month", "full_date")
    period_by_grain = {
        "day": F.col("full_date").cast("string"),
        "month": F.format_string("%04d-%02d", "year", "month"),
        "quarter": F.format_string("%04d-Q%d", "year", "quarter"),
        "year": F.format_string("%04d", "year"),
        "all": F.lit("all"),
    }
    return (
        star.sliced(filters)
        .aggregate(["city_id", *levels], *sums)
        .rollup(*levels)
        .agg(
            F.bit_count(F.grouping_id()).alias("levels_up"),
            F.count_distinct("city_id").alias("cities"),
            *rollup_aggregates(*sums),
        )
        .select(
            F.get(F.lit(list(period_by_grain)), "levels_up").alias("grain"),
            F.get(F.array(*period_by_grain.values()), "levels_up").alias("period"),
            "cities",
            *measures.base_values(),
        )
    )
