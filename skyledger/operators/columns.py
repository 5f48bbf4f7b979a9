"""Add an expensive column so that it is evaluated only once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating it in downstream filters.

    Predicate pushdown inlines a projected expression once for each reference in the filter. Spark
    does not inline across a generator, and exploding a single-element array has negligible cost.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
