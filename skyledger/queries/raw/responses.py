"""Queries that fetch forecasts and analyze recorded API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import extract, monitoring
from skyledger.plans import extraction
from skyledger.queries.common import temp_output_path
from skyledger.session import SERVICE_URL_CONF
from skyledger.sources.archive import payload_archive
from skyledger.sources.datasets import read_table
from skyledger.sources.service import Service, fetch_responses
from skyledger.storage.scratch import ScratchDir


def fetch_live_forecasts(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Fetch a two-day forecast from the live API for every city in the registry.

    Returns each city's outcome, with the forecast in ``body`` when the outcome is ``ok``. If the
    API is unreachable, every outcome is ``exhausted``.
    """
    registry_df = read_table(spark, data_dir, "city_registry")
    service = service or Service(url=spark.conf.get(SERVICE_URL_CONF, Service.url))
    responses_df = fetch_responses(registry_df, service)
    requests_df = extract.with_retry_counts(
        extract.resolve_request_outcomes(responses_df, registry_df), responses_df
    )
    return requests_df.select(
        "city_id",
        "city_name",
        "country",
        "timezone",
        "outcome",
        "http_status",
        "retried",
        "body",
    )


def extract_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the payloads of runs with no failed requests and return the archive entries."""
    responses_df = read_table(spark, data_dir, "forecast_responses")
    registry_df = read_table(spark, data_dir, "city_registry")
    archive = payload_archive(spark, temp_output_path(spark, "archive"))
    with ScratchDir(spark) as scratch:
        extraction.extract_complete_runs(responses_df, registry_df, scratch, archive)
    return extract.with_hour_count(archive.read())


def extract_with_city_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all received payloads, even from partially failed runs; return request outcomes."""
    responses_df = read_table(spark, data_dir, "forecast_responses")
    registry_df = read_table(spark, data_dir, "city_registry")
    scratch = ScratchDir(spark)
    archive = payload_archive(spark, scratch.path("archive"))
    refetch_path = scratch.path("refetch")
    requests_df = extraction.extract_per_city(
        responses_df, registry_df, scratch, archive, refetch_path
    )
    return extract.with_retry_counts(requests_df, responses_df).select(
        "run_id", "city_id", "outcome", "response_id", "http_status", "retried"
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API reliability per hour: request counts, error types and latency."""
    return monitoring.fetch_reliability(
        read_table(spark, data_dir, "forecast_responses")
    )
