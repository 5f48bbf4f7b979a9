"""Warehouse views and other simple queries on the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import series, views
from skyledger.operators.dimensions import select_fact_columns
from skyledger.operators.star import Slicers
from skyledger.queries.common import HOME_COUNTRIES_RECENT, REPORT_DATE
from skyledger.sources.datasets import read_star, read_table


def _register_temp_view(view_name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(view_name)
    return rows


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather summary per city and UTC date; in SQL, ``vw_daily_city_summary``."""
    summary_df = views.daily_city_summary(read_star(spark, data_dir))
    return _register_temp_view(views.DAILY_SUMMARY_VIEW, summary_df)


def recent_trend(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """The past week's readings and all forecast hours; in SQL, ``vw_last7days_temp_trend``."""
    trend_df = views.recent_trend(read_star(spark, data_dir), today)
    return _register_temp_view(views.RECENT_TREND_VIEW, trend_df)


def latest_city_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest stored readings, and register ``vw_latest_city_snapshot``."""
    snapshot_df = views.latest_city_snapshot(read_star(spark, data_dir))
    return _register_temp_view(views.LATEST_SNAPSHOT_VIEW, snapshot_df)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent fact rows as a preview."""
    return views.latest_records(read_star(spark, data_dir))


def slice_facts(
    spark: SparkSession, data_dir: str, slicers: Slicers = HOME_COUNTRIES_RECENT
) -> DataFrame:
    """Filter the fact table to the selected cities and dates."""
    filtered_df = read_star(spark, data_dir).sliced(slicers).joined()
    return select_fact_columns(filtered_df, "city_name", "full_date")


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily weather by each city's local date instead of the UTC date."""
    daily_df = views.local_day_summary(
        read_table(spark, data_dir, "fact_weather_metrics")
    )
    return daily_df.select(
        *("city_id", "local_date", "hourly_record_count"),
        *("min_temp_c", "max_temp_c", "avg_temp_c", "total_precipitation_mm"),
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average weather and rain frequency per country and local hour."""
    return views.local_hour_profile(read_star(spark, data_dir))


def align_utc_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample city temperatures to whole UTC hours, handling fractional offsets and short gaps."""
    return series.resample_hourly(read_table(spark, data_dir, "fact_weather_metrics"))
