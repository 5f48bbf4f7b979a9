"""Handling of missing and out-of-range measure values.

Spark sorts NaN above all numbers; these helpers treat it as missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import Metric


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, F.col(column))


def valid_or_null(metric: Metric) -> Column:
    """Return the metric's column with values outside its valid range replaced by null."""
    value = F.col(metric.column)
    return F.when(value.between(metric.low, metric.high), value)


def is_out_of_range(column: str, low: float, high: float = math.inf) -> Column:
    """Check whether the column is outside the inclusive bounds. False for null and NaN."""
    value = F.col(column)
    return value.isNotNull() & ~value.between(low, high) & ~F.isnan(value)
