"""Monitoring metrics for forecast API reliability and payload data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import clock, zones
from skyledger.operators.clean import get_valid_payloads, with_utc_timestamps, with_zone
from skyledger.operators.ordered import with_lag, with_running_total
from skyledger.operators.skew import lookup_join
from skyledger.schemas import METRICS, Metric
from skyledger.storage.scratch import materialize


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Summarize requests, attempts by status category, and mean and p95 latency per UTC hour."""
    status = F.col("http_status")
    status_categories = {
        "ok": status == 200,
        "timeouts": status.isNull(),
        "throttled": status == 429,
        "server_errors": status.between(500, 599),
        "other_errors": ~status.isin(200, 429) & ~status.between(500, 599),
    }
    attempts = materialize(
        responses.select(
            clock.utc_hour("run_at").alias("hour_utc"),
            *("response_id", "run_id", "city_id", "http_status", "elapsed_ms"),
        ).distinct()
    )
    hourly_stats = attempts.groupBy("hour_utc").agg(
        F.count_distinct("run_id", "city_id").alias("requests"),
        F.count("*").alias("attempts"),
        *(
            F.count_if(condition).alias(category)
            for category, condition in status_categories.items()
        ),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
    )
    return hourly_stats.join(_p95_response_times(attempts), "hour_utc", "left")


def _p95_response_times(attempts: DataFrame) -> DataFrame:
    """Compute the exact p95 latency per hour from cumulative counts of each response time."""
    counts = (
        attempts.dropna(subset="elapsed_ms").groupBy("hour_utc", "elapsed_ms").count()
    )
    totals = counts.groupBy("hour_utc").agg(F.sum("count").alias("total"))
    cumulative = with_running_total(
        counts, ["hour_utc"], ["elapsed_ms"], F.col("count"), "so_far"
    )
    return (
        lookup_join(cumulative, totals, "hour_utc")
        .filter(F.col("so_far") * 100 >= F.col("total") * 95)
        .groupBy("hour_utc")
        .agg(F.min("elapsed_ms").alias("p95_elapsed_ms"))
    )


def count_redundant_fetches(payloads: DataFrame) -> DataFrame:
    """Count the payloads per city whose hourly arrays duplicate those of the previous payload."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    arrays = (
        F.transform(f"hourly.{metric.source}", lambda x: x + 0.0) for metric in METRICS
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("hourly.time", *arrays)), 256))
    fetches = payloads.filter(F.col("city_id").isNotNull()).select(
        "city_id", "fetched_at", "payload_id", digest.alias("digest")
    )
    is_duplicate = F.col("digest").eqNullSafe(F.col("previous"))
    return (
        with_lag(
            fetches, ["city_id"], ["fetched_at", "payload_id"], "digest", "previous"
        )
        .groupBy("city_id")
        .agg(
            F.count("*").alias("payloads"),
            F.count_if(is_duplicate).alias("redundant"),
            F.max(F.when(~is_duplicate, F.col("fetched_at"))).alias("last_change_at"),
        )
    )


def profile_payload_faults(
    payloads: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Count data quality issues that cleaning would null out or ignore, per fetch date and metric."""
    hour_count = F.array_size("hourly.time")

    def count_faults(metric: Metric) -> Column:
        values = F.col(f"hourly.{metric.source}")
        present_count = F.array_size(
            F.filter(F.slice(values, 1, hour_count), lambda x: x < float("nan"))
        )
        return F.struct(
            F.lit(metric.source).alias("metric"),
            F.count("*").alias("payloads"),
            F.count_if(values.isNull()).alias("absent_lists"),
            F.count_if(F.array_size(values) < hour_count).alias("short_lists"),
            F.count_if(F.array_size(values) > hour_count).alias("long_lists"),
            F.sum(hour_count - F.coalesce(present_count, F.lit(0))).alias(
                "missing_values"
            ),
            F.count_if(F.col(f"hourly_units.{metric.source}") != metric.unit).alias(
                "other_units"
            ),
        )

    return (
        payloads.filter(hour_count > 0)
        .groupBy(clock.utc_date("fetched_at").alias("fetch_date"))
        .agg(F.array(*map(count_faults, metrics)).alias("metrics"))
        .select("fetch_date", F.inline("metrics"))
    )


def find_clock_change_hours(payloads: DataFrame) -> DataFrame:
    """Find payload hours that are skipped or repeated by a UTC offset transition such as DST.

    ``collides`` is true when another hour in the payload maps to the same instant, and therefore
    to the same key.
    """
    near_transition = with_zone(get_valid_payloads(payloads)).filter(
        F.col("steady_offset").isNull()
    )
    hours = near_transition.select(
        *("payload_id", "city_id", "timezone", "zone", "steady_offset"),
        F.col("hourly.time").alias("times"),
        F.posexplode("hourly.time").alias("hour_index", "local_time"),
    )
    wall_seconds = F.col("wall_seconds")
    offset = F.col("offset_seconds")
    zone = F.col("zone")
    actual_offset = zones.utc_offset_at(wall_seconds - offset, zone)
    previous_day_offset = zones.utc_offset_at(
        wall_seconds - offset - clock.SECONDS_PER_DAY, zone
    )
    is_repeated = (previous_day_offset > offset) & (
        zones.utc_offset_at(wall_seconds - previous_day_offset, zone)
        == previous_day_offset
    )
    kind = F.when(actual_offset != offset, "skipped").when(is_repeated, "repeated")

    # Only two strings can map to this instant: the row's own and the actual wall-clock time.
    actual_local_time = clock.format_iso_seconds(
        wall_seconds - offset + actual_offset
    ).substr(1, 16)
    matching_times = F.filter(
        "times", lambda x: x.isin(F.col("local_time"), F.col("shown"))
    )
    return (
        with_utc_timestamps(hours)
        .withColumns({"kind": kind, "shown": actual_local_time})
        .filter(F.col("kind").isNotNull())
        .select(
            *("payload_id", "hour_index", "city_id", "timezone", "local_time", "kind"),
            "timestamp_utc",
            (F.array_size(matching_times) > 1).alias("collides"),
        )
    )
