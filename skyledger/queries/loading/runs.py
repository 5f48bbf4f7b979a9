"""End-to-end ETL runs that load raw data into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dimensions import select_fact_columns
from skyledger.plans import etl
from skyledger.plans.extraction import extract_complete_runs
from skyledger.plans.replay import load_archived_runs, load_dumps
from skyledger.queries.common import (
    RETENTION_AS_OF,
    create_empty_warehouse,
    temp_output_path,
    copy_warehouse,
)
from skyledger.sources.archive import payload_archive
from skyledger.sources.datasets import read_table
from skyledger.storage.scratch import ScratchDir


def hourly_etl_run(
    spark: SparkSession, data_dir: str, now: datetime = RETENTION_AS_OF
) -> DataFrame:
    """Run the ETL job over all recorded runs and return the resulting fact table."""
    warehouse = copy_warehouse(spark, data_dir)
    etl.run_etl(
        spark, data_dir, temp_output_path(spark, "archive"), warehouse.path, now
    )
    return select_fact_columns(warehouse.facts.read())


def etl_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ETL job and report which runs load, where others fail, and what each contains."""
    responses_df = read_table(spark, data_dir, "forecast_responses")
    registry_df = read_table(spark, data_dir, "city_registry")
    return etl.dry_run_etl(
        responses_df, registry_df, temp_output_path(spark, "logs")
    ).run_log.drop("error")


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from archived dumps; return facts with their first and latest file."""
    warehouse = create_empty_warehouse(spark)
    files_df = read_table(spark, data_dir, "archive_files")
    load_dumps(files_df, read_table(spark, data_dir, "city_registry"), warehouse)
    return select_fact_columns(
        warehouse.facts.read(),
        F.col("first_origin.file_name").alias("first_file"),
        F.col("last_origin.file_name").alias("source_file"),
    )


def replay_payload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the warehouse from the ETL payload archive; return facts with their latest run."""
    responses_df = read_table(spark, data_dir, "forecast_responses")
    registry_df = read_table(spark, data_dir, "city_registry")
    archive_path = temp_output_path(spark, "archive")
    warehouse = create_empty_warehouse(spark)
    with ScratchDir(spark) as scratch:
        extract_complete_runs(
            responses_df, registry_df, scratch, payload_archive(spark, archive_path)
        )
    load_archived_runs(
        payload_archive(spark, archive_path).read(), registry_df, warehouse
    )
    run_id = F.col("last_origin.sequence").alias("run_id")
    return select_fact_columns(warehouse.facts.read(), run_id, "last_origin.fetched_at")
