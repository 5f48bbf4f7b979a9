"""Queries that back the dashboard pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import anomalies, cards, measures, reports
from skyledger.operators.star import Slicers
from skyledger.queries import common
from skyledger.sources.datasets import read_star, read_table


def report_overview(
    spark: SparkSession, data_dir: str, slicers: Slicers = common.HOME_COUNTRIES_RECENT
) -> DataFrame:
    """Return filtered record count and mean temperature and humidity, overall and per city name."""
    return reports.overview(read_star(spark, data_dir), slicers)


def report_temperature_trend(
    spark: SparkSession, data_dir: str, slicers: Slicers = common.SINCE_LAST_DECEMBER
) -> DataFrame:
    """Return daily, 7-day and YTD averages, monthly change and anomaly counts across all cities."""
    return reports.temperature_trend(read_star(spark, data_dir), slicers)


def report_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly change by month name, pooled across years, for the trend page's chart."""
    return measures.change_by_month_name(read_star(spark, data_dir), "temperature_c")


def report_daily_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and anomaly flag per city name and date, for the trend page's table."""
    star = read_star(spark, data_dir)
    flags = anomalies.TEMPERATURE_FLAGS
    daily_df = anomalies.flag_daily_anomalies(
        star, "temperature_c", flags, ["city_name"]
    )
    return daily_df.select(
        "city_name", "full_date", daily_df["mean"].alias("avg_temperature"), "flag"
    )


def report_measure_cards(
    spark: SparkSession, data_dir: str, slicers: Slicers = common.MONTH_TO_DATE
) -> DataFrame:
    """Return all 17 measures per city name, with the report filters applied."""
    return cards.build_measure_cards(read_star(spark, data_dir), slicers)


def report_city_comparison(
    spark: SparkSession, data_dir: str, slicers: Slicers = common.LAST_THREE_DAYS
) -> DataFrame:
    """Return temperature, precipitation and anomaly flag per city name for the selected dates."""
    return reports.city_comparison(read_star(spark, data_dir), slicers)


def report_city_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot average temperature with city names as rows and months as columns."""
    return reports.city_month_matrix(read_star(spark, data_dir))


def report_freshness(
    spark: SparkSession, data_dir: str, now: datetime = common.FRESHNESS_AS_OF
) -> DataFrame:
    """Return the latest stored hour and a two-hour staleness flag, overall and per city."""
    return reports.freshness(read_star(spark, data_dir), now)


def fetch_freshness(
    spark: SparkSession, data_dir: str, now: datetime = common.RETENTION_AS_OF
) -> DataFrame:
    """Return the latest accepted fetch time and a two-hour staleness flag.

    The flag is based on fetch time, so future forecast hours cannot mask stale data.
    """
    staged_df = read_table(spark, data_dir, "staged_observations")
    return reports.fetch_freshness(
        staged_df, read_table(spark, data_dir, "city_registry"), now
    )


def calendar_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the base measures at every level of the date hierarchy, from day to grand total."""
    return reports.calendar_drilldown(read_star(spark, data_dir))
