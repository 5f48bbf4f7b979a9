"""The main ETL job: extract, archive, clean, validate, model, load, and expire raw data.

The job processes any number of runs at once. Each run succeeds or fails as a whole, independently
of the others. Every step is idempotent, so an interrupted job can simply be restarted.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.keys import build_origin
from skyledger.operators.dimensions import count_source_rows
from skyledger.operators.extract import parse_archived
from skyledger.operators.skew import optimize_for_small_inputs
from skyledger.plans.extraction import ExtractionResult, extract_complete_runs
from skyledger.plans.vetting import LoadRules, ValidationResult, validate_batches
from skyledger.session import meanwhile
from skyledger.sources.archive import (
    RETENTION_DAYS,
    RetentionResult,
    expire_payloads,
    payload_archive,
)
from skyledger.sources.datasets import read_table
from skyledger.sources.warehouse import Warehouse
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import daily_table, append_deduplicated


class EtlResult(NamedTuple):
    """The persisted run log and alerts, and the result of the archive retention step."""

    run_log: DataFrame
    alerts: DataFrame
    retention: RetentionResult = RetentionResult()


def run_etl(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str,
    warehouse_dir: str,
    now: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
) -> EtlResult:
    """Run the job on the ``forecast_responses`` and ``city_registry`` tables in ``input_dir``."""
    responses = read_table(spark, input_dir, "forecast_responses")
    registry = read_table(spark, input_dir, "city_registry")
    return load_responses(
        responses, registry, archive_dir, warehouse_dir, now, retention_days
    )


def load_responses(
    responses: DataFrame,
    registry: DataFrame,
    archive_dir: str,
    warehouse_dir: str,
    now: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
    rules: LoadRules = LoadRules(),
) -> EtlResult:
    """Run the job on a response log, writing ``run_log`` and ``alerts`` to ``warehouse_dir``."""
    spark = responses.sparkSession
    archive = payload_archive(spark, archive_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with ScratchDir(spark) as scratch, optimize_for_small_inputs(
        responses, registry, warehouse.dim_city.read()
    ):
        extraction = extract_complete_runs(responses, registry, scratch, archive)
        validation = _validate_runs(extraction, registry, scratch, rules)
        observations = validation.observations.withColumn(
            "origin", build_origin("run_id")
        )
        warehouse.load(observations)
        result = _write_run_log_and_alerts(
            extraction, validation, warehouse_dir, scratch
        )
    return result._replace(retention=expire_payloads(archive, now, retention_days))


def dry_run_etl(
    responses: DataFrame,
    registry: DataFrame,
    log_dir: str,
    rules: LoadRules = LoadRules(),
) -> EtlResult:
    """Write the job's run log and alerts without archiving or loading any data."""
    with ScratchDir(responses.sparkSession) as scratch:
        extraction = extract_complete_runs(responses, registry, scratch)
        validation = _validate_runs(extraction, registry, scratch, rules)
        return _write_run_log_and_alerts(extraction, validation, log_dir, scratch)


def _validate_runs(
    extraction: ExtractionResult,
    registry: DataFrame,
    scratch: ScratchDir,
    rules: LoadRules,
) -> ValidationResult:
    payloads = parse_archived(extraction.payloads, rules.metrics)
    return validate_batches(payloads, "run_id", registry, scratch, rules)


def _write_run_log_and_alerts(
    extraction: ExtractionResult,
    validation: ValidationResult,
    log_dir: str,
    scratch: ScratchDir,
) -> EtlResult:
    count_cols = ("fact_rows", "date_rows", "city_rows")
    extract_outcome = F.when(F.col("extract_error").isNotNull(), "extract_failed")
    runs = scratch.hold(
        extraction.runs.join(validation.failures, "run_id", "left")
        .join(count_source_rows(validation.observations, ["run_id"]), "run_id", "left")
        .select(
            *("run_id", "run_at", "cities"),
            F.coalesce(extract_outcome, "outcome", F.lit("loaded")).alias("outcome"),
            "failed_check",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in count_cols),
            F.coalesce("extract_error", "error").alias("error"),
        )
    )
    run_log = daily_table(
        runs.sparkSession, f"{log_dir}/run_log", runs.schema, "run_at"
    )
    failed = runs.filter(F.col("outcome") != "loaded").select(
        "run_id", "run_at", "outcome", "error"
    )
    with meanwhile(runs.sparkSession, run_log.upsert, runs, ["run_id"]):
        alerts = append_deduplicated(failed, f"{log_dir}/alerts", ["run_id"], "run_at")
    return EtlResult(run_log.read(), alerts.read())
