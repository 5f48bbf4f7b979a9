"""Warehouse integrity audits and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audits
from skyledger.plans import repairs
from skyledger.queries.common import copy_warehouse
from skyledger.sources.datasets import read_star, read_table


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run post-load checks on each table: row counts, duplicate keys and unmatched rows."""
    return audits.verify_tables(read_star(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that violate a foreign key and are therefore missing from all reports."""
    return audits.orphan_facts(read_star(spark, data_dir))


def fact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose keys do not match their city and time, or whose hour is duplicated."""
    return audits.audit_fact_keys(read_table(spark, data_dir, "fact_weather_metrics"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each city's hourly time series that need backfilling."""
    return audits.coverage_gaps(read_table(spark, data_dir, "fact_weather_metrics"))


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the insert-only city dimension and the city registry."""
    registry_df = read_table(spark, data_dir, "city_registry")
    return audits.registry_drift(registry_df, read_table(spark, data_dir, "dim_city"))


def repair_missing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing dates and registered cities for orphan facts, then verify the tables."""
    warehouse = copy_warehouse(spark, data_dir)
    repairs.backfill_dimensions(warehouse, read_table(spark, data_dir, "city_registry"))
    return audits.verify_tables(warehouse.star())


def repair_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute fact and date keys, deduplicate by city and hour, and return the fact table."""
    warehouse = copy_warehouse(spark, data_dir)
    repairs.rekey_facts(warehouse)
    return warehouse.star().facts
