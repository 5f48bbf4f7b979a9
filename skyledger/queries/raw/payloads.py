"""Queries that clean nested forecast payloads and audit issues that cleaning would mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import format_utc_timestamp
from skyledger.operators import clean, monitoring, revisions
from skyledger.operators.skew import spread_documents
from skyledger.queries.common import temp_output_path
from skyledger.schemas import CITY_COLUMNS, MEASURES
from skyledger.sources.datasets import read_table
from skyledger.storage.table import append_deduplicated


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_payloads")


def _read_repartitioned_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_documents(_read_payloads(spark, data_dir), "payload_id")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid payloads into one row per hour, with keys and UTC and local timestamps."""
    return clean.clean_payloads(_read_repartitioned_payloads(spark, data_dir)).select(
        *(
            "payload_id",
            "hour_index",
            "fetched_at",
            "metric_id",
            *CITY_COLUMNS,
            "date_key",
        ),
        format_utc_timestamp("timestamp_utc").alias("timestamp_utc"),
        *("timestamp_local", *MEASURES),
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine entire payloads that cannot be cleaned and return the rejection reasons."""
    rejected_df = clean.get_rejected_payloads(_read_payloads(spark, data_dir))
    quarantine = append_deduplicated(
        rejected_df, temp_output_path(spark, "rejected_payloads"), ["payload_id"]
    )
    return quarantine.read().select(
        "payload_id", "fetched_at", "city_id", "reason", "bad_index", "bad_value"
    )


def payload_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or ragged arrays, null values and unit changes per fetch date and metric."""
    return monitoring.profile_payload_faults(_read_payloads(spark, data_dir))


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload hours skipped or repeated by DST transitions, and flag key collisions."""
    return monitoring.find_clock_change_hours(
        _read_repartitioned_payloads(spark, data_dir)
    )


def redundant_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's fetches that returned no new data, to help tune the fetch schedule."""
    return monitoring.count_redundant_fetches(_read_payloads(spark, data_dir))


def reconcile_raw_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw hours that are missing or mismatched in the warehouse, per city and date."""
    observations_df = clean.clean_payloads(
        _read_repartitioned_payloads(spark, data_dir)
    )
    facts_df = read_table(spark, data_dir, "fact_weather_metrics")
    return revisions.reconcile(clean.with_payload_origin(observations_df), facts_df)
