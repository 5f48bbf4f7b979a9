"""Data profiling for measures: completeness, range, mean, standard deviation and correlations."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import finite_or_null
from skyledger.operators.star import StarSchema
from skyledger.schemas import MEASURES

# Sums of squares cannot overflow for magnitudes below 2 ** _SAFE_EXPONENT.
_SAFE_EXPONENT = 490


def profile_measures(star: StarSchema, by: str = "country") -> DataFrame:
    """Compute summary statistics for each measure, per city attribute ``by`` and overall.

    Non-finite values are treated as missing. Each correlation uses the facts where both measures
    are present, and is null if either is constant across those facts.
    """
    max_magnitudes = star.facts.agg(
        *(F.max(F.abs(finite_or_null(name))) for name in MEASURES)
    ).first()
    # Scaling by a power of two is exact, and the factor is 1 for realistic weather values.
    scales = {
        name: 2.0 ** max(math.frexp(magnitude or 0)[1] - _SAFE_EXPONENT, 0)
        for name, magnitude in zip(MEASURES, max_magnitudes)
    }
    correlations = {
        (name, name): F.when(_has_variance(F.col(name)), 1.0) for name in MEASURES
    }
    for left, right in combinations(MEASURES, 2):
        correlations[left, right] = correlations[right, left] = _correlation(
            left, right
        )

    def summarize_measure(name: str) -> Column:
        value, scale = F.col(name), scales[name]
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("readings"),
            F.count_if(value.isNull()).alias("missing"),
            (F.min(value) * scale).alias("min_value"),
            (F.max(value) * scale).alias("max_value"),
            (F.avg(value) * scale).alias("mean_value"),
            (F.stddev_pop(value) * _has_variance(value).cast("int") * scale).alias(
                "stddev_value"
            ),
            *(correlations[name, other].alias(f"corr_{other}") for other in MEASURES),
        )

    summaries = F.array(*map(summarize_measure, MEASURES))
    return (
        star.with_cities(by)
        .withColumns(
            {name: finite_or_null(name) / scale for name, scale in scales.items()}
        )
        .rollup(by)
        .agg((F.grouping(by) == 1).alias("is_total"), summaries.alias("rows"))
        .select("is_total", by, F.inline("rows"))
    )


def _has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _correlation(left: str, right: str) -> Column:
    has_both = F.col(left).isNotNull() & F.col(right).isNotNull()
    x = F.when(has_both, F.col(left))
    y = F.when(has_both, F.col(right))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(_has_variance(x) & _has_variance(y), coefficient)
