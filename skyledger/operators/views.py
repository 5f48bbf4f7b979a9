"""Warehouse views and other daily and hourly aggregations of the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import clock
from skyledger.functions.sums import ExactSums, to_decimal6, with_aggregation_inputs
from skyledger.functions.values import finite_or_null
from skyledger.operators.columns import with_column_once
from skyledger.operators.skew import lookup_join
from skyledger.operators.star import StarSchema
from skyledger.schemas import CITY_ATTRIBUTES, CITY_COLUMNS, MEASURES

DAILY_SUMMARY_VIEW = "vw_daily_city_summary"
RECENT_TREND_VIEW = "vw_last7days_temp_trend"
LATEST_SNAPSHOT_VIEW = "vw_latest_city_snapshot"


def register_views(star: StarSchema, today: date | None = None) -> None:
    """Register the three tables and the three views as temp views for ``spark.sql``."""
    relations = {
        **star.tables(),
        DAILY_SUMMARY_VIEW: daily_city_summary(star),
        RECENT_TREND_VIEW: recent_trend(star, today),
        LATEST_SNAPSHOT_VIEW: latest_city_snapshot(star),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def daily_city_summary(star: StarSchema) -> DataFrame:
    """Aggregate weather measures per city and UTC date, rounded to two decimal places."""
    sums = {name: ExactSums(name, finite_or_null(name)) for name in MEASURES}
    readings = with_aggregation_inputs(star.facts, *sums.values())
    city_days = readings.groupBy("date_key", "city_id").agg(
        F.count("*").alias("hourly_record_count"),
        F.max(finite_or_null("temperature_c")).alias("warmest"),
        F.min(finite_or_null("temperature_c")).alias("coldest"),
        *(expr for measure in sums.values() for expr in measure.of_readings()),
    )

    def mean(name: str) -> Column:
        return F.coalesce(sums[name].rounded_mean(2), sums[name].mean)

    precip = sums["precipitation_mm"]
    date_cols = (
        "date_key",
        "full_date",
        "year",
        "month",
        "month_name",
        "quarter",
        "is_weekend",
    )
    return (
        lookup_join(city_days, star.dim_date.select(*date_cols), "date_key")
        .join(star.dim_city, "city_id")
        .select(
            *date_cols,
            *CITY_COLUMNS,
            "hourly_record_count",
            mean("temperature_c").alias("avg_temp_c"),
            F.round(to_decimal6(F.col("warmest")), 2).alias("max_temp_c"),
            F.round(to_decimal6(F.col("coldest")), 2).alias("min_temp_c"),
            mean("relative_humidity").alias("avg_humidity_pct"),
            F.coalesce(precip.rounded_total(2), precip.total).alias(
                "total_precipitation_mm"
            ),
            mean("wind_speed_kmh").alias("avg_wind_speed_kmh"),
            mean("surface_pressure_hpa").alias("avg_pressure_hpa"),
        )
    )


def recent_trend(
    star: StarSchema, today: date | None = None, days: int = 7
) -> DataFrame:
    """Return readings since ``days`` UTC days before ``today``, newest first, with forecasts."""
    start_date = (today or clock.as_utc().date()) - timedelta(days=days)
    is_recent = F.col("timestamp_utc") >= clock.as_utc(
        datetime.combine(start_date, time())
    )
    output_cols = (
        "city_name",
        "country",
        "temperature_c",
        "relative_humidity",
        "wind_speed_kmh",
    )
    return (
        replace(star, facts=star.facts.filter(is_recent))
        .with_cities("city_name", "country")
        # All cities share the same timestamps. Adding metric_id lets the sort spread one hour
        # across several tasks.
        .orderBy(F.desc("timestamp_utc"), "metric_id")
        .select("timestamp_utc", *output_cols)
    )


def latest_city_snapshot(star: StarSchema) -> DataFrame:
    """Return each city's readings at its latest stored timestamp, including ties."""
    latest = _top_n_per_city(star, 1, F.desc("timestamp_utc"))
    measure_cols = (
        "temperature_c",
        "relative_humidity",
        "precipitation_mm",
        "wind_speed_kmh",
    )
    return latest.select(
        *CITY_ATTRIBUTES, "timestamp_utc", "timestamp_local", *measure_cols
    )


def latest_records(star: StarSchema, limit: int = 10) -> DataFrame:
    """Return the latest facts, numbered from 1. Break ties by ``city_id``, then ``metric_id``."""
    order_by = (F.desc("timestamp_utc"), "city_id", "metric_id")
    return (
        _top_n_per_city(star, limit, *order_by)
        .select("metric_id", "city_id", "city_name", "timestamp_utc", *MEASURES)
        .orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )


def _top_n_per_city(star: StarSchema, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` facts per city by rank, joined to the city attributes.

    Each scan task sends only its local top ``n`` per city to the shuffle.
    """
    rank = F.rank().over(Window.partitionBy("city_id").orderBy(*order_by))
    top_facts = star.facts.withColumn("place", rank).filter(F.col("place") <= n)
    return top_facts.join(star.dim_city, "city_id")


def daily_weather_aggregates() -> list[Column]:
    """Return the aggregate expressions for an unrounded daily weather summary."""
    temperature = finite_or_null("temperature_c")
    return [
        F.count("*").alias("hourly_record_count"),
        F.avg(temperature).alias("avg_temp_c"),
        F.min(temperature).alias("min_temp_c"),
        F.max(temperature).alias("max_temp_c"),
        F.sum(finite_or_null("precipitation_mm")).alias("total_precipitation_mm"),
    ]


def local_day_summary(facts: DataFrame) -> DataFrame:
    """Aggregate weather per city and local date, skipping facts with an invalid local timestamp."""
    return (
        _with_local_date(facts)
        .groupBy("city_id", "local_date")
        .agg(*daily_weather_aggregates())
    )


def _with_local_date(facts: DataFrame) -> DataFrame:
    df = with_column_once(
        facts, "local_date", clock.local_date(F.col("timestamp_local"))
    )
    return df.filter(F.col("local_date").isNotNull())


def local_hour_profile(star: StarSchema, by: Sequence[str] = ("country",)) -> DataFrame:
    """Compute mean weather and the share of rainy readings per group and local hour of day."""
    return (
        star.with_cities(*(name for name in by if name != "city_id"))
        .transform(_with_local_date)
        .groupBy(
            *by, F.substring("timestamp_local", 12, 2).cast("int").alias("local_hour")
        )
        .agg(
            F.count("*").alias("total_records"),
            F.avg(finite_or_null("temperature_c")).alias("avg_temperature"),
            F.avg(finite_or_null("relative_humidity")).alias("avg_humidity"),
            F.avg(finite_or_null("wind_speed_kmh")).alias("avg_wind_speed"),
            F.avg((finite_or_null("precipitation_mm") > 0).cast("int")).alias(
                "rain_share"
            ),
        )
    )
