"""Mergeable partial aggregates for a single measure.

Facts are pre-aggregated once into a few columns. These can then be rolled up across cities, months
or window frames, and the resulting mean still weights every reading equally.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

MILLION = 1_000_000

_DECIMAL_TYPE = "decimal(38,6)"
_HIGH_UNIT = 10**15
_IS_EXACT = "$count > 0 AND $beyond = 0"
_EXACT_TOTAL = (
    f"if({_IS_EXACT}, try_add(try_multiply($high, {_HIGH_UNIT * MILLION}), $low), NULL)"
)
# Scaling by this factor keeps the square of any value within the range of a double.
_OVERFLOW_SCALE = 2.0**-520

_MergeFn = Callable[..., Column]


def to_decimal6(value: Column) -> Column:
    """Round a value to six decimal places, with ties rounded away from zero."""
    return F.coalesce(
        _to_millionths_fast(value) / MILLION, value.try_cast(_DECIMAL_TYPE), value
    )


def _to_millionths_fast(value: Column) -> Column:
    """Convert to millionths without the slow decimal cast; null if float error could affect the result."""
    scaled = value * MILLION
    is_safe = (F.abs(value) < MILLION) & (F.abs(scaled - F.rint(scaled)) < 0.499)
    return F.when(is_safe, F.rint(scaled).cast("long"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round a ratio to the nearest integer, ties away from zero; null on 38-digit overflow."""
    divisor = F.try_add(denominator, denominator)
    dividend = F.try_add(F.try_multiply(F.abs(numerator), F.lit(2)), denominator)
    magnitude = F.try_divide(dividend - dividend % divisor, divisor)
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def with_aggregation_inputs(df: DataFrame, *sums: Sums) -> DataFrame:
    """Add the input columns that ``of_readings`` aggregates for each of ``sums``."""
    return df.select("*", *(column for s in sums for column in s._named(s._inputs())))


class Sums:
    """Count and floating-point sum of ``value``, stored in columns prefixed with ``name``."""

    _ADDED_PARTS = ("count", "sum")

    def __init__(self, name: str, value: Column | None = None):
        self.name = name
        self._value = value

    def _inputs(self) -> dict[str, Column]:
        return {"reading": self._value}

    def _aggregates(self) -> dict[str, Column]:
        return {
            "count": F.count(self._part("reading")),
            "sum": F.sum(self._part("reading")),
        }

    def _merged(self, source: Sums, merge: _MergeFn) -> dict[str, Column]:
        return {part: merge(F.sum, source._part(part)) for part in self._ADDED_PARTS}

    def _part(self, part: str) -> Column:
        return F.col(f"{self.name}_{part}")

    def _sql(self, template: str) -> Column:
        """Build a SQL expression, expanding each ``$part`` placeholder to its prefixed column name."""
        return F.expr(template.replace("$", f"{self.name}_"))

    def _named(self, parts: dict[str, Column]) -> list[Column]:
        return [column.alias(f"{self.name}_{part}") for part, column in parts.items()]

    def of_readings(self) -> list[Column]:
        """Return aggregate expressions that compute these sums from ``with_aggregation_inputs`` rows."""
        return self._named(self._aggregates())

    def of_sums(
        self,
        source: Sums | None = None,
        over: WindowSpec | None = None,
        where: Column | None = None,
    ) -> list[Column]:
        """Return aggregate or window expressions that roll up the sums of finer-grained groups."""

        def merge(agg_fn: _MergeFn, *columns: Column) -> Column:
            merged = agg_fn(
                *(c if where is None else F.when(where, c) for c in columns)
            )
            return merged.over(over) if over else merged

        return self._named(self._merged(source or self, merge))

    @cached_property
    def count(self) -> Column:
        """The number of readings."""
        return self._part("count")

    @cached_property
    def total(self) -> Column:
        """The sum of the readings; null if there are none."""
        return self._part("sum")

    @cached_property
    def mean(self) -> Column:
        """The mean of the readings; null if there are none."""
        return F.try_divide(self.total, self.count)


class ExactSums(Sums):
    """Fixed-point sums with six decimal places, exact over the full ``decimal(38,6)`` range.

    Results are independent of summation order, so equal means compare equal, ties round
    deterministically, and readings that cancel out sum to exactly zero. The sum is stored as
    ``low`` (in millionths) plus ``high`` (in units of 1e15). Readings of magnitude 1e32 or more
    overflow the decimal type and are accumulated in the floating-point ``beyond`` column.
    """

    _ADDED_PARTS = ("count", "low", "high", "beyond")

    def _inputs(self) -> dict[str, Column]:
        return {"reading": self._value, "quick": _to_millionths_fast(self._value)}

    def _sum(self, addend: str) -> str:
        return f"sum({addend})"

    def _aggregates(self) -> dict[str, Column]:
        # Summing groups of digits as longs is several times faster than summing a single decimal.
        as_decimal = f"try_cast($reading AS {_DECIMAL_TYPE})"

        def sum_digits(fast_expr: str, decimal_ops: str) -> str:
            addend = f"if($quick IS NOT NULL, {fast_expr}, {as_decimal} {decimal_ops})"
            return f"CAST(coalesce({self._sum(addend)}, 0) AS decimal(38,0))"

        fraction = sum_digits(f"$quick % {MILLION}", "% 1 DIV 0.000001")
        units = sum_digits(f"$quick DIV {MILLION}", f"% {MILLION} DIV 1")
        millions = sum_digits("0", f"% {_HIGH_UNIT} DIV {MILLION}")
        high = sum_digits("0", f"% {10**24} DIV {_HIGH_UNIT}")
        highest = sum_digits("0", f"DIV {10**24}")
        parts = {
            "count": self._sum("bigint($reading IS NOT NULL)"),
            "low": f"{fraction} + ({units} + {millions} * {MILLION}) * {MILLION}",
            "high": f"{high} + {highest} * {10**9}",
            "beyond": self._sum(
                f"if(abs($reading) >= 1e32, $reading * {_OVERFLOW_SCALE}, 0)"
            ),
        }
        return {part: self._sql(template) for part, template in parts.items()}

    @cached_property
    def exact_total(self) -> Column:
        """The sum in millionths; null if there are no readings or it exceeds 38 digits."""
        return self._sql(_EXACT_TOTAL)

    def _total_over(self, divisor: str) -> Column:
        approx = f"(double($high) * {_HIGH_UNIT * _OVERFLOW_SCALE} + $beyond) / {divisor} / {_OVERFLOW_SCALE}"
        exact = f"double({_EXACT_TOTAL}) / ({divisor} * 1e6)"
        return self._sql(f"if($count > 0, coalesce({exact}, {approx}), NULL)")

    @cached_property
    def total(self) -> Column:
        return self._total_over("1")

    @cached_property
    def mean(self) -> Column:
        return self._total_over("$count")

    def rounded_mean(self, places: int) -> Column:
        """Round the mean to ``places`` (< 6) decimals, ties away from zero; null if not exact."""
        # Truncating to six places first never moves the mean across a rounding boundary.
        truncated = f"({_EXACT_TOTAL} - {_EXACT_TOTAL} % $count) / {MILLION} / $count"
        return self._sql(f"round({truncated}, {places})")

    def rounded_total(self, places: int) -> Column:
        """Round the sum in the same way as ``rounded_mean``."""
        return F.round(self.exact_total / MILLION, places)

    def total_order(self) -> Column:
        """Return a sort key that compares like the exact sum; null if there are no readings."""
        decimal_total = F.coalesce(
            self.exact_total / MILLION, self.total.try_cast(_DECIMAL_TYPE)
        )
        return self._order(decimal_total, self.total)

    def mean_order(self) -> Column:
        """Return a sort key that compares like the exact mean; null if there are no readings."""
        # Long division yields the mean floored to six places, even if the sum would overflow.
        low = f"(pmod($high, $count) * {_HIGH_UNIT * MILLION} + $low)"
        high = f"CAST(($high - pmod($high, $count)) DIV $count AS {_DECIMAL_TYPE}) * {_HIGH_UNIT}"
        floored = f"{high} + ({low} - pmod({low}, $count)) / $count / {MILLION}"
        remainder = f"CAST(pmod({low}, $count) AS decimal(25,12)) / CAST($count AS decimal(13,0))"
        decimal_mean = self._sql(f"if({_IS_EXACT}, {floored}, NULL)")
        tiebreaker = self._sql(f"if({_IS_EXACT}, {remainder}, 0)")
        return self._order(
            F.coalesce(decimal_mean, self.mean.try_cast(_DECIMAL_TYPE)),
            self.mean,
            tiebreaker,
        )

    def _order(
        self, decimal_value: Column, approx_value: Column, *tiebreakers: Column
    ) -> Column:
        overflow_value = F.when(decimal_value.isNull(), approx_value).otherwise(0.0)
        return F.when(
            self.count > 0, F.struct(overflow_value, decimal_value, *tiebreakers)
        )


class VarianceSums(ExactSums):
    """Exact sums plus the population standard deviation, computed from central moments.

    ``weight`` is an optional frequency weight: each row counts as that many identical readings.
    """

    def __init__(
        self, name: str, value: Column | None = None, weight: Column | None = None
    ):
        super().__init__(name, value)
        self._weight = weight

    def _inputs(self) -> dict[str, Column]:
        return super()._inputs() | (
            {} if self._weight is None else {"weight": self._weight}
        )

    def _sum(self, addend: str) -> str:
        return super()._sum(addend if self._weight is None else f"{addend} * $weight")

    def _aggregates(self) -> dict[str, Column]:
        value = self._sql(
            f"coalesce($quick / 1e6, try_cast($reading AS {_DECIMAL_TYPE}), $reading)"
        )

        def scaled_variance(scale: float) -> Column:
            if self._weight is None:
                return F.var_pop(value * scale)
            return _pooled_variance(
                lambda f, *c: f(*c), self._weight, value * scale, F.lit(0.0)
            )

        min_max = {"least": F.min(value), "greatest": F.max(value)}
        return (
            super()._aggregates()
            | min_max
            | {"deviation": _stddev_from_variance(scaled_variance)}
        )

    def _merged(self, source: VarianceSums, merge: _MergeFn) -> dict[str, Column]:
        def scaled_variance(scale: float) -> Column:
            return _pooled_variance(
                merge, source.count, source.mean * scale, source.stddev * scale
            )

        min_max = {
            "least": merge(F.min, source.least),
            "greatest": merge(F.max, source.greatest),
        }
        return (
            super()._merged(source, merge)
            | min_max
            | {"deviation": _stddev_from_variance(scaled_variance)}
        )

    @cached_property
    def least(self) -> Column:
        """The minimum reading."""
        return self._part("least")

    @cached_property
    def greatest(self) -> Column:
        """The maximum reading."""
        return self._part("greatest")

    @cached_property
    def stddev(self) -> Column:
        """The population standard deviation; exactly 0 for a constant series."""
        is_constant = self.least == self.greatest
        return F.when(is_constant, 0.0).when(~is_constant, self._part("deviation"))


def _pooled_variance(
    merge: _MergeFn, count: Column, mean: Column, stddev: Column
) -> Column:
    """Combine within-group and between-group variance into the variance of all readings.

    Spark has no weighted variance. However, over k groups, sum(count * (mean - overall_mean)^2)
    equals k * (cov(count * mean, mean) - overall_mean * cov(count, mean)), and covariances are
    computed from centered values.
    """
    total_count = merge(F.sum, count)
    group_sum = count * mean
    overall_mean = F.try_divide(merge(F.sum, group_sum), total_count)
    between_groups = merge(F.covar_pop, group_sum, mean) - overall_mean * merge(
        F.covar_pop, count, mean
    )
    sum_of_squares = (
        merge(F.sum, count * stddev * stddev) + merge(F.count, mean) * between_groups
    )
    return F.try_divide(sum_of_squares, total_count)


def _stddev_from_variance(variance_fn: Callable[[float], Column]) -> Column:
    """Return the square root of the variance, falling back to scaled-down values on overflow."""
    stddev = F.sqrt(F.abs(variance_fn(1.0)))
    return F.when(stddev < math.inf, stddev).otherwise(
        F.sqrt(F.abs(variance_fn(_OVERFLOW_SCALE))) / _OVERFLOW_SCALE
    )
