"""Split observations into the star schema's two dimension tables and fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import parse_date_key
from skyledger.operators.columns import with_column_once
from skyledger.schemas import CITY_ATTRIBUTES, FACT_COLUMNS


def build_date_dimension(observations: DataFrame) -> DataFrame:
    """Build one row per ``date_key`` that parses as a valid date. Gaps are not filled.

    ``week`` is the ISO week but ``year`` is the calendar year, and Monday is day 1.
    """
    full_date = F.col("full_date")
    return (
        observations.select("date_key")
        .distinct()
        .transform(with_column_once, "full_date", parse_date_key(F.col("date_key")))
        .filter(full_date.isNotNull())
        .withColumns(
            {
                "year": F.year(full_date),
                "quarter": F.quarter(full_date),
                "month": F.month(full_date),
                "month_name": F.date_format(full_date, "MMMM"),
                "week": F.weekofyear(full_date),
                "day_of_week": F.weekday(full_date) + 1,
                "day_name": F.date_format(full_date, "EEEE"),
                "is_weekend": (F.weekday(full_date) >= 5).cast("int"),
            }
        )
    )


def build_city_dimension(observations: DataFrame) -> DataFrame:
    """Build one row per non-null ``city_id``, with attributes from its first row by ``origin``."""
    return (
        observations.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.min_by(F.struct(*CITY_ATTRIBUTES), "origin").alias("first"))
        .select("city_id", "first.*")
    )


def select_fact_columns(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ten fact columns, plus any ``extra_cols``."""
    return df.select(*FACT_COLUMNS, *extra_cols)


def count_source_rows(observations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each batch's source rows per target table: ``fact_rows, date_rows, city_rows``."""
    return (
        observations.groupBy(*group_cols, "city_id", "date_key")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("fact_rows"),
            F.count_distinct("date_key").alias("date_rows"),
            F.count_distinct("city_id").alias("city_rows"),
        )
    )
