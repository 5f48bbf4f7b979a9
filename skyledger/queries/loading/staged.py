"""Star schema modelling and idempotent loading of staged observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.keys import has_key
from skyledger.operators import dimensions, revisions
from skyledger.plans import staging
from skyledger.queries.common import copy_warehouse
from skyledger.sources.datasets import read_table


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_observations")


def _flag_inserted_rows(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    existing_keys_df = before.select(key, F.lit(False).alias("inserted"))
    return after.join(existing_keys_df, key, "left").fillna(True, "inserted")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the date keys in the staged rows."""
    return dimensions.build_date_dimension(_staged(spark, data_dir))


def build_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension, taking attributes from each city's first staged row."""
    return dimensions.build_city_dimension(
        revisions.with_origin(_staged(spark, data_dir))
    )


def collapse_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate revisions to one row per key, as if all fetches were upserted in order."""
    keyed_df = _staged(spark, data_dir).filter(has_key())
    deduplicated_df = revisions.collapse(revisions.with_origin(keyed_df))
    return dimensions.select_fact_columns(
        deduplicated_df.join(revisions.count_versions(keyed_df), "metric_id"),
        "versions",
        F.col("first_origin.fetched_at").alias("first_fetched_at"),
        F.col("last_origin.fetched_at").alias("last_fetched_at"),
    )


def upsert_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged dates and return the date dimension. Existing rows are never updated."""
    warehouse = copy_warehouse(spark, data_dir, "dim_date")
    before_df = warehouse.dim_date.read()
    warehouse.insert_dates(_staged(spark, data_dir))
    return _flag_inserted_rows(warehouse.dim_date.read(), before_df, "date_key")


def upsert_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged cities and return the city dimension. A renamed city keeps its old name."""
    warehouse = copy_warehouse(spark, data_dir, "dim_city")
    before_df = warehouse.dim_city.read()
    warehouse.insert_cities(revisions.with_origin(_staged(spark, data_dir)))
    return _flag_inserted_rows(warehouse.dim_city.read(), before_df, "city_id")


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged hours, update the measures of existing ones and return the fact table."""
    warehouse = copy_warehouse(spark, data_dir, "fact_weather_metrics")
    staging.merge_staged(_staged(spark, data_dir), warehouse)
    return dimensions.select_fact_columns(warehouse.facts.read())


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged runs that pass validation into all three tables and return change counts."""
    registry_df = read_table(spark, data_dir, "city_registry")
    warehouse = copy_warehouse(spark, data_dir)
    return staging.load_validated_runs(_staged(spark, data_dir), registry_df, warehouse)


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that loading the staged rows would make, excluding no-ops."""
    facts_df = read_table(spark, data_dir, "fact_weather_metrics")
    return revisions.build_change_feed(_staged(spark, data_dir), facts_df)
