"""Data marts derived from the fact table, and their incremental refresh."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.series import build_attribute_history
from skyledger.operators.star import Slicers, StarSchema
from skyledger.operators.views import daily_weather_aggregates
from skyledger.sources.warehouse import DATE_PARTITIONING
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import Table

_CITY_DAY_KEYS = ("city_id", "date_key")


def write_partitioned_by_date(facts: DataFrame, path: str) -> Table:
    """Write ``facts`` partitioned by ``date_key`` and sorted by city and time within each file."""
    partitioning = {"date_key": "date_key"}
    table = Table(
        facts.sparkSession,
        path,
        facts.schema,
        partitioning,
        ("city_id", "timestamp_utc"),
    )
    table.overwrite(facts, sized_like=facts)
    return table


def publish_report_model(
    star: StarSchema, path: str, month: tuple[int, int] | None = None
) -> Table:
    """Write the denormalized star schema for the dashboard, partitioned by year and month.

    If ``month`` is given as ``(year, month)``, only that month is read and overwritten.
    """
    if month:
        last_day = calendar.monthrange(*month)[1]
        star = star.sliced(Slicers(start=date(*month, 1), end=date(*month, last_day)))
    df = star.joined()
    partitioning = {"year": "year", "month": "month"}
    table = Table(
        df.sparkSession, path, df.schema, partitioning, ("date_key", "city_id")
    )
    sizing_df = star.with_dates("year", "month")
    if month:
        table.replace(df, [month], sized_like=sizing_df)
    else:
        table.overwrite(df, sized_like=sizing_df)
    return table


def write_city_history(staged: DataFrame, path: str) -> Table:
    """Write each city's attribute history, which the insert-only dimension does not track."""
    history = build_attribute_history(staged)
    table = Table(staged.sparkSession, path, history.schema)
    table.overwrite(history)
    return table


def summarize_days(facts: DataFrame) -> DataFrame:
    """Aggregate facts per city and ``date_key``, without rounding."""
    return facts.groupBy(*_CITY_DAY_KEYS).agg(*daily_weather_aggregates())


def daily_summary_table(summary: DataFrame, path: str) -> Table:
    """Return a table with the schema of ``summary`` and the fact table's partitioning."""
    return Table(
        summary.sparkSession, path, summary.schema, DATE_PARTITIONING, _CITY_DAY_KEYS
    )


def build_daily_summary(facts: Table, path: str) -> Table:
    """Write the daily summary of all stored facts, unless the table is already populated."""
    summary = summarize_days(facts.prepare().read()).withColumn(
        "refreshed", F.lit(False)
    )
    table = daily_summary_table(summary, path)
    if table.prepare().is_empty():
        table.append(summary)
    return table


def refresh_daily_summary(
    summary: Table, facts: Table, loaded_df: DataFrame, dates: Sequence[int]
) -> None:
    """Recompute the city-days containing a key from ``loaded_df`` and flag them ``refreshed``.

    ``dates`` are the partitions that the load rewrote; no other fact partitions are read.
    """
    loaded_keys = loaded_df.select(
        "metric_id", F.lit(True).alias("is_loaded")
    ).distinct()
    updates = (
        facts.read(dates)
        .join(loaded_keys, "metric_id", "left")
        .groupBy(*_CITY_DAY_KEYS)
        .agg(*daily_weather_aggregates(), F.bool_or("is_loaded").alias("refreshed"))
        .filter("refreshed")
    )
    with ScratchDir(facts.spark) as scratch:
        summary.upsert(scratch.hold(updates), _CITY_DAY_KEYS)
