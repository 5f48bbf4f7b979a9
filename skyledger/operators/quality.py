"""Data quality: the six mandatory checks, the declared fact schema and row-level quarantine.

Checks count violations and never drop or repair a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from skyledger.functions import clock
from skyledger.functions.keys import has_key
from skyledger.functions.values import is_out_of_range
from skyledger.operators.columns import with_column_once
from skyledger.operators.skew import lookup_join, with_presence
from skyledger.schemas import (
    FACT_ATTRIBUTES,
    FACT_COLUMNS,
    FACTS,
    TIMESTAMP,
    METRICS,
    STAGED,
    TEMPERATURE,
)

# Mandatory checks in reporting order, each mapped to its violation count columns.
CHECKS = {
    "key_present": ("null_keys", "empty_keys"),
    "key_unique": ("duplicate_keys",),
    "known_cities": ("unknown_cities",),
    "temperature_range": ("bad_temperatures",),
    "forecast_horizon": ("beyond_horizon",),
    "precipitation": ("negative_precipitation",),
}
VIOLATION_COUNT_COLUMNS = tuple(
    count_col for count_cols in CHECKS.values() for count_col in count_cols
)

_REPORT_LABELS = {
    "null_keys": ("key_null", "metric_id"),
    "empty_keys": ("key_empty", "metric_id"),
    "duplicate_keys": ("key_unique", "metric_id"),
    "unknown_cities": ("known_cities", "city_id"),
    "bad_temperatures": ("temperature_range", "temperature_c"),
    "beyond_horizon": ("forecast_horizon", "timestamp_utc"),
    "negative_precipitation": ("precipitation", "precipitation_mm"),
}

# Inclusive range of date keys allowed by the declared fact schema.
DATE_KEY_RANGE = (20200101, 20351231)
_NESTED_TYPES = (ArrayType, MapType, StructType)


class QualityGateError(ValueError):
    """Raised when a batch fails the mandatory check named by ``check``."""

    def __init__(self, check: str, detail: str):
        super().__init__(detail)
        self.check = check


class SchemaError(ValueError):
    """Raised when a fact column is missing or has values that cannot be cast to its type."""


@dataclass(frozen=True)
class QualityThresholds:
    """Configurable thresholds for the mandatory checks. All bounds are inclusive."""

    min_temp_c: float = TEMPERATURE.low
    max_temp_c: float = TEMPERATURE.high
    horizon_hours: int = 72

    def is_bad_temperature(self) -> Column:
        """Return whether ``temperature_c`` is outside the allowed range."""
        return is_out_of_range("temperature_c", self.min_temp_c, self.max_temp_c)

    def is_beyond_horizon(self, timestamp: Column, now: Column) -> Column:
        """Return whether ``timestamp`` is more than ``horizon_hours`` after ``now``."""
        return (
            clock.micros_between(now, timestamp)
            > self.horizon_hours * clock.MICROS_PER_HOUR
        )


def is_negative_precipitation() -> Column:
    """Return whether ``precipitation_mm`` is negative."""
    return F.col("precipitation_mm") < 0


def parse_timestamp_utc(observations: DataFrame) -> Column:
    """Return ``timestamp_utc`` as a timestamp, parsing if needed. Malformed strings become null."""
    column = F.col("timestamp_utc")
    is_parsed = observations.schema["timestamp_utc"].dataType == TIMESTAMP
    return column if is_parsed else clock.parse_utc_timestamp(column)


def with_instant(observations: DataFrame) -> DataFrame:
    """Replace ``timestamp_utc`` with the result of ``parse_timestamp_utc``."""
    return with_column_once(
        observations, "timestamp_utc", parse_timestamp_utc(observations)
    )


def _row_violation_conditions(
    observations: DataFrame, now: datetime | None, limits: QualityThresholds
) -> dict[str, Column]:
    use_fetched_at = now is None and "fetched_at" in observations.columns
    horizon_start = F.col("fetched_at") if use_fetched_at else F.lit(clock.as_utc(now))
    return {
        "null_keys": F.col("metric_id").isNull(),
        "empty_keys": F.col("metric_id") == "",
        "bad_temperatures": limits.is_bad_temperature(),
        "beyond_horizon": limits.is_beyond_horizon(
            parse_timestamp_utc(observations), horizon_start
        ),
        "negative_precipitation": is_negative_precipitation(),
    }


def is_invalid_row(
    observations: DataFrame,
    now: datetime | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return whether a row fails a mandatory check that depends on no other row or table."""
    return reduce(or_, _row_violation_conditions(observations, now, limits).values())


def run_checks(
    observations: DataFrame,
    registry: DataFrame,
    by: Sequence[str] = (),
    now: datetime | None = None,
    limits: QualityThresholds = QualityThresholds(),
    excerpt: DataFrame | None = None,
) -> DataFrame:
    """Run the mandatory checks on each batch, grouping rows into batches by the ``by`` columns.

    Returns ``row_count``, the violation counts in ``CHECKS``, ``first_failure`` and ``passed``.
    The forecast horizon starts at ``now`` if given, otherwise at each row's ``fetched_at``.

    Passing ``excerpt`` avoids one of two scans of the observations. It must contain every row
    matching ``is_invalid_row`` and at least one row per batch and city, and its ``row_count``
    column must sum to each batch's row count.
    """
    conditions = _row_violation_conditions(observations, now, limits)
    input_df = (
        observations.withColumn("row_count", F.lit(1)) if excerpt is None else excerpt
    )
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    counts["row_count"] = F.sum("row_count")
    city_counts = (
        input_df.groupBy(*dict.fromkeys([*by, "city_id"]))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .transform(with_presence, registry, "city_id", "is_known")
        .withColumn("unknown_cities", (~F.col("is_known")).cast("int"))
    )
    # Only the uniqueness check has to shuffle every row, and it shuffles just the key columns.
    distinct_keys = (
        observations.select(*by, "metric_id")
        .distinct()
        .select(*by, F.lit(1).alias("keys"))
    )

    totals = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in (*counts, "unknown_cities", "keys")
    }
    totals["duplicate_keys"] = totals["row_count"] - totals["keys"]
    first_failure = _first_failed_check(CHECKS)
    return (
        city_counts.unionByName(distinct_keys, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *(
                totals[name].alias(name)
                for name in ("row_count", *VIOLATION_COUNT_COLUMNS)
            )
        )
        .withColumns({"first_failure": first_failure, "passed": first_failure.isNull()})
    )


def _first_failed_check(checks: Iterable[str]) -> Column:
    return F.coalesce(*(F.when(_check_failed(check), check) for check in checks))


def _check_failed(check: str) -> Column:
    return reduce(or_, (F.col(count_col) > 0 for count_col in CHECKS[check]))


def failure_message(checks: Iterable[str] = CHECKS) -> Column:
    """Describe the first of ``checks`` that failed in a ``run_checks`` row; null if all passed."""

    def format_message(check: str) -> Column:
        counts_format = ", ".join(f"{count_col}=%d" for count_col in CHECKS[check])
        return F.format_string(f"check {check} failed: {counts_format}", *CHECKS[check])

    return F.coalesce(
        *(F.when(_check_failed(check), format_message(check)) for check in checks)
    )


def enforce_quality_gate(
    observations: DataFrame,
    registry: DataFrame,
    now: datetime | None = None,
    limits: QualityThresholds = QualityThresholds(),
    checks: Sequence[str] = tuple(CHECKS),
) -> DataFrame:
    """Return the batch unchanged, or raise ``QualityGateError`` for the first failure in ``checks``.

    For unknown cities and out-of-range temperatures, the error includes up to five example values.
    """
    results = run_checks(observations, registry, now=now, limits=limits)
    failed_check, detail = results.select(
        _first_failed_check(checks), failure_message(checks)
    ).first()
    if failed_check is None:
        return observations
    if failed_check == "known_cities":
        city_ids = observations.select("city_id").distinct()
        detail += _format_examples(city_ids.join(registry, "city_id", "left_anti"))
    elif failed_check == "temperature_range":
        detail += _format_examples(
            observations.filter(limits.is_bad_temperature()).select("temperature_c")
        )
    raise QualityGateError(failed_check, detail)


def _format_examples(invalid_df: DataFrame) -> str:
    return f", such as {[value for (value,) in invalid_df.take(5)]}"


def quality_report(
    observations: DataFrame,
    registry: DataFrame,
    now: datetime | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Report one batch's check results as rows of ``check_name, column_name, violations, passed``."""
    results = run_checks(observations, registry, now=now, limits=limits)
    violations = {
        labels: F.col(count_col) for count_col, labels in _REPORT_LABELS.items()
    }
    return results.select(
        F.inline(_build_report_rows(("check_name", "column_name"), violations))
    )


def _build_report_rows(
    label_cols: tuple[str, str], violations: dict[tuple[str, str], Column]
) -> Column:
    return F.array(
        *(
            F.struct(
                *(F.lit(label).alias(name) for name, label in zip(label_cols, labels)),
                count.alias("violations"),
                (count == 0).alias("passed"),
            )
            for labels, count in violations.items()
        )
    )


def unknown_cities(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Return city IDs missing from the registry, including null, with counts and fetch times."""
    run_stats = observations.groupBy("city_id", "run_id").agg(
        F.count("*").alias("rows"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    return (
        lookup_join(run_stats, registry.select("city_id"), "city_id", "left_anti")
        .groupBy("city_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("run_count"),
            F.min("first").alias("first_fetched_at"),
            F.max("last").alias("last_fetched_at"),
        )
    )


def temperature_offenders(
    observations: DataFrame,
    max_examples: int = 5,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each run's first ``max_examples`` out-of-range temperatures and their total count."""
    invalid_df = observations.filter(limits.is_bad_temperature())
    counts = invalid_df.groupBy("run_id").agg(F.count("*").alias("offender_count"))
    # Spark applies this limit before the shuffle, so even a huge run shuffles few rows per task.
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("row_id"))
    output_cols = ("row_id", "city_id", "timestamp_utc", "temperature_c")
    return (
        invalid_df.select("run_id", row_number.alias("offender_no"), *output_cols)
        .filter(F.col("offender_no") <= max_examples)
        .join(counts, "run_id")
    )


def duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return duplicated keys. A ``max_in_run`` above 1 indicates a data error, not a revision."""
    return (
        observations.filter(F.col("metric_id").isNotNull())
        .groupBy("metric_id", "run_id")
        .count()
        .groupBy("metric_id")
        .agg(
            F.sum("count").alias("cnt"),
            F.count("*").alias("run_count"),
            F.max("count").alias("max_in_run"),
        )
        .filter(F.col("cnt") > 1)
    )


def cast_to_fact_schema(observations: DataFrame) -> DataFrame:
    """Cast fact columns to their declared types, or raise ``SchemaError``. Extra columns are kept.

    ``timestamp_utc`` may be a string or a timestamp; a malformed string is not a type error.
    """
    actual_types = {field.name: field.dataType for field in observations.schema}
    if missing := [name for name in FACT_COLUMNS if name not in actual_types]:
        raise SchemaError(f"missing fact columns: {', '.join(missing)}")
    if nested := [
        name for name in FACT_COLUMNS if isinstance(actual_types[name], _NESTED_TYPES)
    ]:
        raise SchemaError(
            f"fact columns that do not hold single values: {', '.join(nested)}"
        )
    casts = {
        name: F.col(name).try_cast(FACTS[name].dataType)
        for name in FACT_COLUMNS
        if actual_types[name] not in (FACTS[name].dataType, STAGED[name].dataType)
    }
    if not casts:
        return observations
    failure_counts = (F.count(name) - F.count(value) for name, value in casts.items())
    failed_casts = {
        name: n
        for name, n in zip(casts, observations.agg(*failure_counts).first())
        if n
    }
    if failed_casts:
        raise SchemaError(
            f"values that do not convert to their column's type: {failed_casts}"
        )
    return observations.withColumns(casts)


def schema_report(observations: DataFrame) -> DataFrame:
    """Report fact schema violations as rows of ``column_name, rule, violations, passed``."""
    typed_df = cast_to_fact_schema(observations)
    ranges = {"date_key": DATE_KEY_RANGE} | {m.column: (m.low, m.high) for m in METRICS}
    row_rules = {
        **{
            (name, "not_null"): F.col(name).isNull()
            for name in ("metric_id", *FACT_ATTRIBUTES)
        },
        **{
            (name, "range"): is_out_of_range(name, *bounds)
            for name, bounds in ranges.items()
        },
    }
    counts = {rule: F.count_if(is_violated) for rule, is_violated in row_rules.items()}
    # Aggregate separately so that the shuffle by key does not include the other counters.
    duplicate_counts = {
        ("metric_id", "unique"): F.count("metric_id") - F.count_distinct("metric_id")
    }
    label_cols = ("column_name", "rule")
    return (
        typed_df.agg(_build_report_rows(label_cols, counts).alias("lines"))
        .union(typed_df.agg(_build_report_rows(label_cols, duplicate_counts)))
        .select(F.inline("lines"))
    )


def with_violation_reasons(
    observations: DataFrame,
    registry: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated row-level rules, or null if none."""
    timestamp = F.col("_instant")
    date_key = F.col("date_key")
    rules = {
        "key": ~has_key(),
        "city": ~F.col("_is_known"),
        "time": timestamp.isNull(),
        "date": date_key.isNull() | (date_key != clock.date_key(timestamp)),
        "horizon": limits.is_beyond_horizon(timestamp, F.col("fetched_at")),
        "temperature": limits.is_bad_temperature(),
        "precipitation": is_negative_precipitation(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        with_presence(observations, registry, "city_id", "_is_known")
        .withColumn("_instant", parse_timestamp_utc(observations))
        .transform(with_column_once, "reasons", reasons)
        .select(*observations.columns, F.nullif("reasons", F.lit("")).alias("reasons"))
    )
