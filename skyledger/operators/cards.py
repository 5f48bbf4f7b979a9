"""Compute all seventeen dashboard measures in a single pass over the facts.

The measures differ only in their date ranges, so each is a conditional aggregation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sums import ExactSums, VarianceSums, Sums
from skyledger.functions.values import finite_or_null
from skyledger.operators import measures
from skyledger.operators.anomalies import (
    HUMIDITY_FLAGS,
    TEMPERATURE_FLAGS,
    label,
    outlier_side,
    with_band,
)
from skyledger.operators.ordered import with_dense_rank
from skyledger.operators.star import Slicers, StarSchema
from skyledger.schemas import CITY_COLUMNS


def build_measure_cards(star: StarSchema, filters: Slicers = Slicers()) -> DataFrame:
    """Compute every measure for each selected city name that has facts in the date range.

    Period-to-date and moving averages end on the range's end date, or else the last stored date.
    Changes compare the range with the same range one month earlier, and flags compare it with all
    dates. Ranks ignore the city filter; all other measures use only the selected cities.
    """
    end = (
        filters.end or star.dim_date.agg(F.max("full_date")).first()[0] or date.today()
    )
    previous_month = measures.shift_to_previous_month(filters)

    def sums_in_range(
        date_filter: Slicers, sums_cls: type[Sums], name: str, column: str
    ) -> Sums:
        return sums_cls(name, F.when(date_filter.has_date(), finite_or_null(column)))

    records = Sums("chosen", F.when(filters.has_date(), 1))
    temperature = sums_in_range(
        filters, ExactSums, measures.CURRENT.name, "temperature_c"
    )
    previous_temperature = sums_in_range(
        previous_month, ExactSums, measures.PREVIOUS.name, "temperature_c"
    )
    baseline_temperature = sums_in_range(
        Slicers(), VarianceSums, "usual_temperature", "temperature_c"
    )
    humidity = sums_in_range(filters, ExactSums, "humidity", "relative_humidity")
    previous_humidity = sums_in_range(
        previous_month, ExactSums, "earlier_humidity", "relative_humidity"
    )
    baseline_humidity = sums_in_range(
        Slicers(), VarianceSums, "usual_humidity", "relative_humidity"
    )
    rain = sums_in_range(filters, ExactSums, "rain", "precipitation_mm")
    wind = sums_in_range(filters, Sums, "wind", "wind_speed_kmh")
    period_starts = {
        "avg_temp_ytd": end.replace(month=1, day=1),
        "avg_temp_mtd": end.replace(day=1),
        "moving_avg_7d": end - timedelta(days=6),
        "moving_avg_30d": end - timedelta(days=29),
    }
    periods = [
        sums_in_range(Slicers(start=start, end=end), Sums, name, "temperature_c")
        for name, start in period_starts.items()
    ]

    sums = (
        *(records, rain, wind, *periods),
        *(temperature, previous_temperature, baseline_temperature),
        *(humidity, previous_humidity, baseline_humidity),
    )
    ranked_temperature = ExactSums("ranked_temperature")
    ranked_rain = ExactSums("ranked_rain")
    return (
        star.aggregate(CITY_COLUMNS, *sums)
        .groupBy("city_name")
        .agg(
            *(
                agg_expr
                for measure in sums
                for agg_expr in measure.of_sums(where=filters.has_city())
            ),
            *ranked_temperature.of_sums(temperature),
            *ranked_rain.of_sums(rain),
        )
        .transform(with_dense_rank, [], ranked_temperature.mean_order(), "temp_rank")
        .transform(with_dense_rank, [], ranked_rain.total_order(), "rain_rank")
        .filter(records.count > 0)
        .transform(with_band, baseline_temperature)
        .withColumn(
            "temp_flag", label(outlier_side(temperature.mean), TEMPERATURE_FLAGS)
        )
        .transform(with_band, baseline_humidity)
        .withColumn("humidity_flag", label(outlier_side(humidity.mean), HUMIDITY_FLAGS))
        .select(
            "city_name",
            records.count.alias("total_records"),
            temperature.mean.alias("avg_temperature"),
            humidity.mean.alias("avg_humidity"),
            rain.total.alias("total_precipitation"),
            wind.mean.alias("avg_wind_speed"),
            *(period.mean.alias(period.name) for period in periods),
            measures.relative_change(temperature, previous_temperature).alias(
                "mom_temp_change"
            ),
            measures.relative_change(humidity, previous_humidity).alias(
                "mom_humidity_change"
            ),
            *("temp_flag", "humidity_flag", "temp_rank", "rain_rank"),
            *measures.temperature_labels(),
        )
    )
