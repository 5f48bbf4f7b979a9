"""Dashboard measures: base aggregates, time intelligence, rankings and card labels.

Each measure takes the dimension columns to group ``by`` and the active slicers. They differ in
when the slicers are applied: time intelligence reads dates before the selected range, and ranks
are computed across all cities before filtering to the selected ones.

Windows run over daily or monthly aggregates, so partition size is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.sums import ExactSums, Sums, rounded_ratio
from skyledger.functions.values import finite_or_null
from skyledger.operators.ordered import with_dense_rank
from skyledger.operators.skew import lookup_join
from skyledger.operators.star import Slicers, StarSchema

CURRENT = ExactSums("current")
PREVIOUS = ExactSums("previous")


def base_sums() -> tuple[Sums, ...]:
    """Return the aggregates that ``base_values`` is derived from."""
    columns = (
        "temperature_c",
        "relative_humidity",
        "precipitation_mm",
        "wind_speed_kmh",
    )
    return tuple(Sums(name, finite_or_null(name)) for name in columns)


def base_values() -> list[Column]:
    """Return the five base measure columns for rows aggregated with ``base_sums``."""
    return [
        F.col("total_records"),
        Sums("temperature_c").mean.alias("avg_temperature"),
        Sums("relative_humidity").mean.alias("avg_humidity"),
        Sums("precipitation_mm").total.alias("total_precipitation"),
        Sums("wind_speed_kmh").mean.alias("avg_wind_speed"),
    ]


def base_measures(
    star: StarSchema, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute record count, total precipitation and mean temperature, humidity and wind by group."""
    return star.sliced(slicers).aggregate(by, *base_sums()).select(*by, *base_values())


def period_to_date_window(by: Sequence[str], period: str) -> WindowSpec:
    """Return a window from the start of the ``year``, ``quarter`` or ``month`` to the row's date."""
    window = Window.partitionBy(*by, F.trunc("full_date", period)).orderBy("full_date")
    return window.rangeBetween(Window.unboundedPreceding, 0)


def trailing_days_window(by: Sequence[str], days: int) -> WindowSpec:
    """Return a window of ``days`` calendar days ending on the row's date, counting empty days."""
    return (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(1 - days, 0)
    )


def month_lag_window(by: Sequence[str], months: int) -> WindowSpec:
    """Return a window over the calendar month ``months`` before the row's year and month."""
    month_index = F.col("year") * 12 + F.col("month")
    return Window.partitionBy(*by).orderBy(month_index).rangeBetween(-months, -months)


def mean_to_date(
    star: StarSchema,
    measure: str,
    period: str,
    by: Sequence[str] = (),
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Compute the period-to-date ``readings`` count and ``mean`` per group and date."""
    return _windowed_mean(star, measure, period_to_date_window(by, period), by, slicers)


def moving_mean(
    star: StarSchema,
    measure: str,
    days: int,
    by: Sequence[str] = (),
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Compute the ``readings`` count and ``mean`` over the trailing ``days`` per group and date."""
    return _windowed_mean(star, measure, trailing_days_window(by, days), by, slicers)


def _windowed_mean(
    star: StarSchema,
    measure: str,
    window: WindowSpec,
    by: Sequence[str],
    slicers: Slicers,
) -> DataFrame:
    sums = Sums(measure, finite_or_null(measure))
    return (
        star.sliced(slicers.over_all_dates())
        .aggregate([*by, "full_date"], sums)
        .select(*by, "full_date", *sums.of_sums(over=window))
        .filter(slicers.has_date())
        .select(*by, "full_date", sums.count.alias("readings"), sums.mean.alias("mean"))
    )


def relative_change(current: Sums = CURRENT, previous: Sums = PREVIOUS) -> Column:
    """Return the fractional change between two means, or 0 if the previous mean is 0 or null."""
    change = F.try_divide(current.mean - previous.mean, F.abs(previous.mean))
    return F.when(current.count > 0, F.coalesce(change, F.lit(0.0)))


def _change_values() -> list[Column]:
    return [
        CURRENT.mean.alias("current_avg"),
        PREVIOUS.mean.alias("previous_avg"),
        relative_change().alias("mom_change"),
    ]


def shift_to_previous_month(slicers: Slicers) -> Slicers:
    """Shift the date range back one month, mapping month-end dates to the previous month end."""

    def subtract_month(day: date) -> date:
        month_end = day.replace(day=1) - timedelta(days=1)
        is_month_end = (day + timedelta(days=1)).day == 1
        return (
            month_end
            if is_month_end
            else month_end.replace(day=min(day.day, month_end.day))
        )

    start, end = slicers.start, slicers.end
    return Slicers(
        start=start and subtract_month(start), end=end and subtract_month(end)
    )


def _monthly_sums(
    star: StarSchema,
    comparisons: Mapping[str, tuple[Sums, Sums]],
    by: Sequence[str],
    slicers: Slicers,
) -> DataFrame:
    """Compute each measure's current and previous sums per group and month in the date range."""
    in_range = slicers.has_date()
    in_previous_range = shift_to_previous_month(slicers).has_date()
    selected_facts = Sums("chosen", F.when(in_range, 1))
    sums = []
    window_columns = []
    for measure, (current, previous) in comparisons.items():
        sums.append(ExactSums(current.name, F.when(in_range, finite_or_null(measure))))
        if slicers.start or slicers.end:
            sums.append(
                ExactSums(
                    f"shifted_{measure}",
                    F.when(in_previous_range, finite_or_null(measure)),
                )
            )
        window_columns += previous.of_sums(sums[-1], over=month_lag_window(by, 1))
    return (
        star.sliced(slicers.over_all_dates())
        .aggregate([*by, "year", "month"], selected_facts, *sums)
        .select("*", *window_columns)
        .filter(selected_facts.count > 0)
    )


def weather_changes(
    star: StarSchema, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute ``month_over_month`` for both temperature and humidity in a single pass."""
    temperature = ExactSums("temperature")
    previous_temperature = ExactSums("temperature_before")
    humidity = ExactSums("humidity")
    previous_humidity = ExactSums("humidity_before")
    comparisons = {
        "temperature_c": (temperature, previous_temperature),
        "relative_humidity": (humidity, previous_humidity),
    }
    return _monthly_sums(star, comparisons, by, slicers).select(
        *(*by, "year", "month"),
        temperature.mean.alias("avg_temperature"),
        previous_temperature.mean.alias("previous_temperature"),
        relative_change(temperature, previous_temperature).alias("temp_change"),
        humidity.mean.alias("avg_humidity"),
        previous_humidity.mean.alias("previous_humidity"),
        relative_change(humidity, previous_humidity).alias("humidity_change"),
    )


def month_over_month(
    star: StarSchema, measure: str, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute ``current_avg``, ``previous_avg`` and fractional ``mom_change`` per group and month.

    A partially selected month is compared with the same days of the previous month.
    """
    monthly = _monthly_sums(star, {measure: (CURRENT, PREVIOUS)}, by, slicers)
    return monthly.select(*by, "year", "month", *_change_values())


def change_by_month_name(
    star: StarSchema, measure: str, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute ``month_over_month`` across years, e.g. all Januaries vs. the preceding Decembers."""
    month_names = star.dim_date.select("month", "month_name").distinct()
    pooled = (
        _monthly_sums(star, {measure: (CURRENT, PREVIOUS)}, by, slicers)
        .groupBy(*by, "month")
        .agg(*CURRENT.of_sums(), *PREVIOUS.of_sums())
    )
    return lookup_join(pooled, month_names, "month").select(
        *by, "month", "month_name", *_change_values()
    )


def month_to_date_change(
    star: StarSchema, measure: str, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Compare the month to date with the same days of the previous month, per group and date.

    Each daily aggregate is exploded into two rows: one on its own date and one a month later as
    the baseline. Days that do not exist in the later month are clamped to its last day, which is
    then compared with the entire previous month.
    """
    daily_sums = ExactSums("day", finite_or_null(measure))
    is_current = F.col("months_on") == 0
    mtd_window = period_to_date_window(by, "month")
    return (
        star.sliced(slicers.over_all_dates())
        .aggregate([*by, "full_date"], daily_sums)
        .withColumn("months_on", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("full_date", F.add_months("full_date", "months_on"))
        .select(
            "*",
            *CURRENT.of_sums(daily_sums, over=mtd_window, where=is_current),
            *PREVIOUS.of_sums(daily_sums, over=mtd_window, where=~is_current),
        )
        .filter(is_current & slicers.has_date())
        .select(*by, "full_date", *_change_values())
    )


def temperature_labels() -> list[Column]:
    """Format the ``CURRENT`` mean and its change as card labels, e.g. ``-0.3°C`` and ``▼ 12.5%``."""
    scaled_previous = F.try_multiply(PREVIOUS.exact_total, CURRENT.count)
    delta = F.try_subtract(
        F.try_multiply(CURRENT.exact_total, PREVIOUS.count), scaled_previous
    )
    denominator = F.nullifzero(F.abs(scaled_previous))
    change = relative_change()
    is_decrease = F.when(
        denominator.isNotNull() & delta.isNotNull(), delta < 0
    ).otherwise(change < 0)
    arrow = F.when(is_decrease, "▼ ").otherwise("▲ ")
    per_mille = rounded_ratio(F.try_multiply(F.abs(delta), F.lit(1000)), denominator)
    percentage = _format_one_decimal(F.round(per_mille / 10, 1), F.abs(change) * 100)
    degrees = _format_one_decimal(CURRENT.rounded_mean(1), CURRENT.mean)
    return [
        F.concat(degrees, F.lit("°C")).alias("avg_temp_display"),
        F.concat(arrow, percentage, F.lit("%")).alias("mom_temp_display"),
    ]


def _format_one_decimal(exact: Column, approximation: Column) -> Column:
    fallback = F.when(approximation.isNotNull(), F.format_string("%.1f", approximation))
    return F.coalesce(exact.cast("string"), fallback)


def card_labels(
    star: StarSchema, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Return both ``temperature_labels`` per group and month."""
    monthly = _monthly_sums(star, {"temperature_c": (CURRENT, PREVIOUS)}, by, slicers)
    return monthly.select(*by, "year", "month", *temperature_labels())


def rank_by_mean(
    star: StarSchema, measure: str, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the mean as ``value`` and its descending dense ``rank`` per group and city name."""
    sums = ExactSums(measure, finite_or_null(measure))
    return _rank_city_names(star, sums, sums.mean, sums.mean_order(), by, slicers)


def rank_by_total(
    star: StarSchema, measure: str, by: Sequence[str] = (), slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the sum as ``value`` and its descending dense ``rank`` per group and city name."""
    sums = ExactSums(measure, finite_or_null(measure))
    return _rank_city_names(star, sums, sums.total, sums.total_order(), by, slicers)


def _rank_city_names(
    star: StarSchema,
    sums: Sums,
    value: Column,
    sort_key: Column,
    by: Sequence[str],
    slicers: Slicers,
) -> DataFrame:
    city_sums = star.sliced(slicers.over_all_cities()).aggregate(
        [*by, "city_name"], sums
    )
    ranked = with_dense_rank(city_sums, by, sort_key, "rank")
    return _filter_selected_cities(ranked, star, slicers).select(
        *by, "city_name", value.alias("value"), "rank"
    )


def _filter_selected_cities(
    df: DataFrame, star: StarSchema, slicers: Slicers
) -> DataFrame:
    """Keep rows whose ``city_name`` matches a city selected by the slicers."""
    if slicers == slicers.over_all_cities():
        return df
    selected_cities = (
        star.dim_city.filter(slicers.has_city()).select("city_name").distinct()
    )
    return df.join(selected_cities, "city_name", "left_semi")
