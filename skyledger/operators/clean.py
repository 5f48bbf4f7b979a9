"""Flatten nested payloads, one per city and fetch, into hourly observations without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import clock, zones
from skyledger.functions.keys import metric_id, build_origin
from skyledger.functions.values import nan_to_null
from skyledger.operators.columns import with_column_once
from skyledger.schemas import CITY_COLUMNS, METRICS, Metric


def with_rejection_reason(payloads: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, which is null for valid payloads.

    Otherwise it is the first of ``missing_field``, ``unknown_zone`` and ``bad_time`` that applies.
    For ``bad_time``, ``bad_index`` and ``bad_value`` identify the first invalid element.
    """
    has_missing_field = reduce(or_, (F.col(name).isNull() for name in CITY_COLUMNS))
    first_bad_index = (
        F.array_position(F.transform("hourly.time", clock.is_wall_clock), False) - 1
    )
    reason = (
        F.when(has_missing_field, "missing_field")
        .when(~zones.is_iana_zone(payloads.sparkSession, "timezone"), "unknown_zone")
        .when(first_bad_index >= 0, "bad_time")
    )
    return (
        with_column_once(payloads, "reason", reason)
        .withColumn(
            "bad_index",
            F.when(F.col("reason") == "bad_time", first_bad_index.cast("int")),
        )
        .withColumn("bad_value", F.get("hourly.time", F.col("bad_index")))
    )


def get_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return invalid payloads in full, with the columns added by ``with_rejection_reason``."""
    return with_rejection_reason(payloads).filter(F.col("reason").isNotNull())


def get_valid_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that pass validation."""
    return (
        with_rejection_reason(payloads)
        .filter(F.col("reason").isNull())
        .select(*payloads.columns)
    )


def explode_hours(
    payloads: DataFrame, metrics: Sequence[Metric] = METRICS, outer: bool = False
) -> DataFrame:
    """Explode ``hourly.time`` into rows with ``hour_index``, ``local_time`` and the metrics.

    Arrays are zipped by position. Missing values and NaN become null; extra values are dropped.
    With ``outer``, a payload without hours produces one row with null hourly columns.
    """
    times = F.col("hourly.time")
    metric_arrays = (
        F.slice(
            F.coalesce(f"hourly.{metric.source}", F.array()), 1, F.array_size(times)
        ).alias(metric.column)
        for metric in metrics
    )
    passthrough_cols = [name for name in payloads.columns if name != "hourly"]
    explode = F.posexplode_outer if outer else F.posexplode
    hours = explode(F.arrays_zip(times.alias("local_time"), *metric_arrays))
    return payloads.select(*passthrough_cols, hours.alias("hour_index", "hour")).select(
        *passthrough_cols,
        "hour_index",
        "hour.local_time",
        *(
            nan_to_null(f"hour.{metric.column}").alias(metric.column)
            for metric in metrics
        ),
    )


def with_zone(payloads: DataFrame) -> DataFrame:
    """Add ``zone`` and ``steady_offset`` to valid payloads, for use by ``with_utc_timestamps``.

    Most payloads are far from any UTC offset transition, so they can skip the per-hour zone lookup.
    """
    min_time = clock.parse_wall_clock_seconds(F.array_min("hourly.time"))
    max_time = clock.parse_wall_clock_seconds(F.array_max("hourly.time"))
    zoned = payloads.withColumn(
        "zone", zones.to_jvm_zone(payloads.sparkSession, "timezone")
    )
    return with_column_once(
        zoned,
        "steady_offset",
        zones.constant_utc_offset(min_time, max_time, F.col("zone")),
    )


def with_utc_timestamps(hourly_df: DataFrame) -> DataFrame:
    """Add ``wall_seconds``, ``offset_seconds`` and ``timestamp_utc`` for each ``local_time``."""
    wall_seconds = F.col("wall_seconds")
    offset = F.coalesce(
        "steady_offset", zones.wall_clock_offset(wall_seconds, F.col("zone"))
    )
    return (
        hourly_df.transform(
            with_column_once,
            "wall_seconds",
            clock.parse_wall_clock_seconds("local_time"),
        )
        .transform(with_column_once, "offset_seconds", offset)
        .withColumn(
            "timestamp_utc", F.timestamp_seconds(wall_seconds - F.col("offset_seconds"))
        )
    )


def flatten_payloads(
    payloads: DataFrame, metrics: Sequence[Metric] = METRICS, outer: bool = False
) -> DataFrame:
    """Flatten already validated payloads into observations; see ``clean_payloads``."""
    # Preserve the local time as received, even if it falls in a DST gap.
    local_timestamp = F.concat(
        "local_time", F.lit(":00"), zones.format_utc_offset(F.col("offset_seconds"))
    )
    return (
        with_utc_timestamps(explode_hours(with_zone(payloads), metrics, outer))
        .withColumns(
            {
                "metric_id": metric_id("city_id", "timestamp_utc"),
                "date_key": clock.date_key("timestamp_utc"),
                "timestamp_local": local_timestamp,
            }
        )
        .drop("zone", "steady_offset", "local_time", "wall_seconds", "offset_seconds")
    )


def clean_payloads(
    payloads: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return one observation per hour of every valid payload, without deduplicating.

    Each row has the payload's own columns, ``hour_index``, ``metric_id``, ``date_key``,
    ``timestamp_utc``, ``timestamp_local`` and one column per metric.
    """
    return flatten_payloads(get_valid_payloads(payloads), metrics)


def with_payload_origin(observations: DataFrame) -> DataFrame:
    """Add the ``origin`` sort key, which orders rows by fetch time, payload and hour index."""
    return observations.withColumn("origin", build_origin("payload_id", "hour_index"))
