"""Pre-load data quality checks on staged observations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import quality
from skyledger.plans.staging import quarantine_invalid_rows
from skyledger.queries.common import QUALITY_AS_OF, temp_output_path
from skyledger.sources.datasets import read_table


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_observations")


def _read_city_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_registry")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six mandatory checks per run; return counts, first failure and pass/fail status.

    To fail the job on an invalid batch instead, call ``operators.quality.enforce_quality_gate``.
    """
    return quality.run_checks(
        _staged(spark, data_dir), _read_city_registry(spark, data_dir), ["run_id"]
    )


def batch_quality_report(
    spark: SparkSession, data_dir: str, now: datetime = QUALITY_AS_OF
) -> DataFrame:
    """Run the mandatory checks on all staged rows as a single batch, as of ``now``."""
    staged_df = _staged(spark, data_dir)
    registry_df = _read_city_registry(spark, data_dir)
    return quality.quality_report(staged_df, registry_df, now)


def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged city IDs that are missing from the registry."""
    return quality.unknown_cities(
        _staged(spark, data_dir), _read_city_registry(spark, data_dir)
    )


def temperature_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and first five examples of out-of-range temperatures per affected run."""
    return quality.temperature_offenders(_staged(spark, data_dir))


def schema_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each null, uniqueness and range constraint in the fact schema."""
    return quality.schema_report(_staged(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys, distinguishing revisions from duplicates within a single run."""
    return quality.duplicate_keys(_staged(spark, data_dir))


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid rows to separate tables; return the invalid rows with reasons."""
    staged_df = _staged(spark, data_dir)
    registry_df = _read_city_registry(spark, data_dir)
    output_dir = temp_output_path(spark, "observations")
    _, quarantine = quarantine_invalid_rows(
        staged_df, registry_df, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return quarantine.read().select(
        "row_id", "run_id", "metric_id", "city_id", "reasons"
    )
