"""Clean and validate multiple batches at once, accepting or rejecting each as a whole."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import clean, quality
from skyledger.operators.quality import QualityThresholds
from skyledger.operators.skew import lookup_join
from skyledger.schemas import CITY_COLUMNS, METRICS, Metric
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import COMPRESSION_OPTIONS


@dataclass(frozen=True)
class LoadRules:
    """Load configuration: the metrics to read from payloads and the quality check thresholds.

    A metric beyond the default five is stored only after ``add_metric`` has added its fact column.

    A payload that spans a DST transition can contain two hours with the same key, which causes its
    batch to be rejected. Set ``merge_colliding_hours`` to keep the later of the two instead.
    """

    metrics: Sequence[Metric] = METRICS
    limits: QualityThresholds = QualityThresholds()
    merge_colliding_hours: bool = False


class ValidationResult(NamedTuple):
    """The rejected batches, and the observations from the valid batches.

    Each row of ``failures`` has an ``outcome`` (``clean_failed`` or ``check_failed``), the name of
    the ``failed_check`` if any, and an ``error`` message.

    ``city_rows`` is a subset of the observations that covers the city columns of every payload.
    """

    failures: DataFrame
    observations: DataFrame
    city_rows: DataFrame


def validate_batches(
    payloads: DataFrame,
    batch_col: str,
    registry: DataFrame,
    scratch: ScratchDir,
    rules: LoadRules = LoadRules(),
) -> ValidationResult:
    """Reject each batch that has a ``read_error``, an invalid payload or a failed quality check."""
    # Parse the JSON only once: an invalid payload drops its hourly data and yields one error row.
    payload_error = F.col("fault")
    flagged = (
        clean.with_rejection_reason(payloads)
        .withColumn("fault", F.coalesce("read_error", "reason"))
        .withColumn("hourly", F.when(payload_error.isNull(), F.col("hourly")))
        .withColumn("hours", F.array_size("hourly.time"))
        .select(batch_col, "fault", "hours", "fetched_at", *CITY_COLUMNS, "hourly")
    )
    # A payload's first row carries its error, city and hour count. Given those rows plus the
    # invalid ones, the checks only need to read the keys of the remaining rows.
    hour_index = F.col("hour_index")
    is_first = hour_index.isNull() | (hour_index == 0)
    flattened = clean.flatten_payloads(flagged, rules.metrics, outer=True)
    all_rows, first_or_invalid = scratch.hold_with_excerpt(
        flattened,
        is_first | quality.is_invalid_row(flattened, limits=rules.limits),
        **COMPRESSION_OPTIONS,
    )
    observations = all_rows.filter(hour_index.isNotNull()).drop("fault", "hours")
    city_rows = first_or_invalid.filter(hour_index == 0).drop("fault", "hours")
    row_count = F.when(is_first, F.col("hours")).otherwise(0)
    check_subset = first_or_invalid.filter(hour_index.isNotNull()).withColumn(
        "row_count", row_count
    )
    if rules.merge_colliding_hours:
        # Deduplication may drop a payload's first row, or all of its rows.
        observations = city_rows = scratch.hold(
            _deduplicate_observations(observations, batch_col)
        )
        check_subset = None

    clean_failures = first_or_invalid.filter(payload_error.isNotNull()).select(
        batch_col,
        F.lit("clean_failed").alias("outcome"),
        F.concat_ws(" in the payload of city ", payload_error, "city_id").alias(
            "error"
        ),
    )
    check_failures = (
        quality.run_checks(
            observations,
            registry,
            [batch_col],
            limits=rules.limits,
            excerpt=check_subset,
        )
        .filter(~F.col("passed"))
        .select(
            batch_col,
            F.lit("check_failed").alias("outcome"),
            F.col("first_failure").alias("failed_check"),
            quality.failure_message().alias("error"),
        )
    )
    # Nulls sort first, so a cleaning failure takes precedence over a failed check.
    first_failure = F.min(F.struct("failed_check", "outcome", "error")).alias("failure")
    failures = scratch.hold(
        clean_failures.unionByName(check_failures, allowMissingColumns=True)
        .groupBy(batch_col)
        .agg(first_failure)
        .select(batch_col, "failure.*")
    )
    rejected_batches = failures.select(batch_col)
    return ValidationResult(
        failures,
        lookup_join(observations, rejected_batches, batch_col, "left_anti"),
        lookup_join(city_rows, rejected_batches, batch_col, "left_anti"),
    )


def _deduplicate_observations(observations: DataFrame, batch_col: str) -> DataFrame:
    value_cols = observations.drop(batch_col, "metric_id", "hour_index").columns
    latest = F.max(F.struct("hour_index", *value_cols)).alias("last")
    return (
        observations.groupBy(batch_col, "metric_id")
        .agg(latest)
        .select(batch_col, "metric_id", "last.*")
    )
