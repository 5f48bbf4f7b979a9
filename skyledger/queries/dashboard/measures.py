"""Dashboard measures, each aggregated at its usual reporting grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import anomalies, measures
from skyledger.operators.star import Slicers
from skyledger.queries.common import (
    HOME_COUNTRIES,
    HOME_COUNTRIES_FROM_MID_NOVEMBER,
    MONTH_TO_DATE,
    SINCE_JULY,
)
from skyledger.sources.datasets import read_star


def base_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("city_id", "year", "month"),
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Return record count, mean temperature, humidity and wind, and total precipitation by group."""
    return measures.base_measures(read_star(spark, data_dir), by, slicers)


def avg_temp_ytd(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the year-to-date average temperature per city and date."""
    star = read_star(spark, data_dir)
    averages_df = measures.mean_to_date(
        star, "temperature_c", "year", ["city_id"], slicers
    )
    return averages_df.withColumnRenamed("mean", "avg_temp_ytd")


def avg_temp_mtd(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the month-to-date average temperature per country and date."""
    star = read_star(spark, data_dir)
    averages_df = measures.mean_to_date(
        star, "temperature_c", "month", ["country"], slicers
    )
    return averages_df.withColumnRenamed("mean", "avg_temp_mtd")


def moving_avg_temp_7d(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the 7-day moving average temperature per city and date."""
    star = read_star(spark, data_dir)
    averages_df = measures.moving_mean(star, "temperature_c", 7, ["city_id"], slicers)
    return averages_df.withColumnRenamed("mean", "moving_avg_7d")


def moving_avg_temp_30d(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the 30-day moving average temperature per country and date."""
    star = read_star(spark, data_dir)
    averages_df = measures.moving_mean(star, "temperature_c", 30, ["country"], slicers)
    return averages_df.withColumnRenamed("mean", "moving_avg_30d")


def mom_temp_change(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the month-over-month change in average temperature per city."""
    star = read_star(spark, data_dir)
    monthly_df = measures.month_over_month(star, "temperature_c", ["city_id"], slicers)
    return monthly_df.withColumnRenamed("current_avg", "avg_temperature")


def mom_humidity_change(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the month-over-month change in average humidity per country."""
    star = read_star(spark, data_dir)
    monthly_df = measures.month_over_month(
        star, "relative_humidity", ["country"], slicers
    )
    return monthly_df.withColumnRenamed("current_avg", "avg_humidity")


def mom_partial_month(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compare each city's month-to-date temperature with the same days of the previous month."""
    star = read_star(spark, data_dir)
    return measures.month_to_date_change(star, "temperature_c", ["city_id"], slicers)


def mom_under_date_slicer(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = HOME_COUNTRIES_FROM_MID_NOVEMBER,
) -> DataFrame:
    """Return month-over-month changes for each selected city name.

    A partially selected month is compared with the same days of the previous month.
    """
    return measures.weather_changes(read_star(spark, data_dir), ["city_name"], slicers)


def temp_anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose mean temperature is over two standard deviations from the city's baseline."""
    star = read_star(spark, data_dir)
    daily_df = anomalies.flag_daily_anomalies(
        star, "temperature_c", anomalies.TEMPERATURE_FLAGS
    )
    return daily_df.withColumnRenamed("mean", "avg_temperature")


def humidity_anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose mean humidity is over two standard deviations above the city's baseline."""
    star = read_star(spark, data_dir)
    daily_df = anomalies.flag_daily_anomalies(
        star, "relative_humidity", anomalies.HUMIDITY_FLAGS
    )
    return daily_df.withColumnRenamed("mean", "avg_humidity")


def reading_anomalies(
    spark: SparkSession, data_dir: str, slicers: Slicers = SINCE_JULY
) -> DataFrame:
    """Flag anomalies in the filtered readings against each city's all-time baseline."""
    return anomalies.flag_reading_anomalies(read_star(spark, data_dir), slicers)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's consecutive anomalous hours into heat and cold episodes."""
    return anomalies.find_anomaly_episodes(read_star(spark, data_dir))


def city_temp_rank(
    spark: SparkSession, data_dir: str, slicers: Slicers = MONTH_TO_DATE
) -> DataFrame:
    """Rank all city names by average temperature over the selected dates, hottest first."""
    ranked_df = measures.rank_by_mean(
        read_star(spark, data_dir), "temperature_c", slicers=slicers
    )
    return ranked_df.withColumnsRenamed(
        {"value": "avg_temperature", "rank": "temp_rank"}
    )


def city_rain_rank(
    spark: SparkSession, data_dir: str, slicers: Slicers = HOME_COUNTRIES
) -> DataFrame:
    """Rank the selected city names against all city names by total monthly precipitation."""
    star = read_star(spark, data_dir)
    ranked_df = measures.rank_by_total(
        star, "precipitation_mm", ["year", "month"], slicers
    )
    return ranked_df.withColumnsRenamed(
        {"value": "total_precipitation", "rank": "rain_rank"}
    )


def temperature_card_labels(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Format average temperature and its monthly change as card labels, per city and month."""
    star = read_star(spark, data_dir)
    return measures.card_labels(star, ["city_id"], slicers)
