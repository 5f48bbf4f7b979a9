"""Shared query helpers: temporary output paths, default as-of times and default report filters.

The defaults are fixed so that query results are reproducible. Each query that uses a default also
accepts it as a parameter.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from skyledger.operators.star import Slicers
from skyledger.sources.datasets import read_star
from skyledger.sources.warehouse import Warehouse
from skyledger.storage.scratch import ScratchDir

RETENTION_AS_OF = datetime(2025, 11, 4, tzinfo=timezone.utc)
QUALITY_AS_OF = datetime(2025, 10, 31, tzinfo=timezone.utc)
FRESHNESS_AS_OF = datetime(2025, 10, 25, 12, tzinfo=timezone.utc)
BACKTEST_SPLIT = datetime(2025, 10, 1, tzinfo=timezone.utc)

REPORT_DATE = date(2025, 10, 24)
HOME_COUNTRIES = Slicers(countries=("Avrenland", "Brelmark"))
HOME_COUNTRIES_RECENT = replace(
    HOME_COUNTRIES, start=date(2025, 9, 15), end=REPORT_DATE
)
HOME_COUNTRIES_FROM_MID_NOVEMBER = replace(
    HOME_COUNTRIES_RECENT, start=date(2024, 11, 15)
)
MONTH_TO_DATE = Slicers(start=REPORT_DATE.replace(day=1), end=REPORT_DATE)
SINCE_JULY = Slicers(start=date(2025, 7, 1), end=REPORT_DATE)
SINCE_LAST_DECEMBER = Slicers(start=date(2024, 12, 15), end=REPORT_DATE)
LAST_THREE_DAYS = Slicers(start=date(2025, 10, 21), end=date(2025, 10, 23))


def temp_output_path(spark: SparkSession, name: str) -> str:
    """Return a new temporary path that lasts for the lifetime of the application."""
    return ScratchDir(spark).path(name)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse."""
    return Warehouse(spark, temp_output_path(spark, "warehouse"))


def copy_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a temporary copy of the warehouse in ``data_dir``, or of only the given ``tables``."""
    return create_empty_warehouse(spark).fill(read_star(spark, data_dir), *tables)
