"""Reduce the API response log (one row per attempt) to one payload per run and city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.documents import (
    hourly_times,
    parse_forecasts,
    parse_json_object,
)
from skyledger.operators.dumps import dump_name, cast_payloads
from skyledger.operators.skew import lookup_join, spread_documents
from skyledger.schemas import ARCHIVED_PAYLOADS, CITY_COLUMNS, METRICS, Metric

# Rate limiting and transient server errors. Requests with no response are also retried.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 3

REQUEST_KEY = ("run_id", "city_id")


def _is_retryable() -> Column:
    return F.col("http_status").isNull() | F.col("http_status").isin(
        *RETRYABLE_STATUSES
    )


def resolve_request_outcomes(
    responses: DataFrame, registry: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return one row per run and city with its final response, registry fields and ``outcome``.

    The first non-retryable response is final. The outcome is ``unknown_city``, ``exhausted``
    (retry limit reached), ``refused`` (a status other than 200), ``bad_body`` or ``ok``.
    """
    is_final = (F.col("attempt") <= max_retries + 1) & ~_is_retryable()
    response = F.struct(
        "attempt",
        "response_id",
        "http_status",
        F.col("run_at").alias("fetched_at"),
        "body",
    )
    final_responses = (
        responses.groupBy(*REQUEST_KEY)
        .agg(
            F.min("run_at").alias("run_at"),
            F.min(F.when(is_final, response)).alias("response"),
        )
        .select(*REQUEST_KEY, "run_at", "response.*")
    )
    cities = registry.select(*CITY_COLUMNS, F.lit(True).alias("is_registered"))
    outcome = (
        F.when(F.col("is_registered").isNull(), "unknown_city")
        .when(F.col("response_id").isNull(), "exhausted")
        .when(F.col("http_status") != 200, "refused")
        .when(parse_json_object(F.col("body"), "timezone string").isNull(), "bad_body")
        .otherwise("ok")
    )
    requests = lookup_join(final_responses, cities, "city_id", "left")
    return requests.withColumn("outcome", outcome).drop("is_registered")


def with_retry_counts(
    requests: DataFrame, responses: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Add ``retried``, the number of responses before the final one (all, if none is final)."""
    retryable_attempts = (
        responses.filter((F.col("attempt") <= max_retries + 1) & _is_retryable())
        .select(*REQUEST_KEY, "attempt", "response_id")
        .distinct()
    )
    attempt_order = F.struct("attempt", "response_id")
    final_attempts = requests.filter(F.col("response_id").isNotNull()).select(
        *REQUEST_KEY, attempt_order.alias("deciding_turn")
    )
    retry_counts = (
        lookup_join(retryable_attempts, final_attempts, REQUEST_KEY, "left")
        .filter(
            F.col("deciding_turn").isNull() | (attempt_order < F.col("deciding_turn"))
        )
        .groupBy(*REQUEST_KEY)
        .agg(F.count("*").alias("retried"))
    )
    return requests.join(retry_counts, list(REQUEST_KEY), "left").fillna(0, "retried")


def summarize_runs(requests: DataFrame) -> DataFrame:
    """Return each run's ``run_at``, count of registered ``cities`` and any ``extract_error``."""
    is_registered = F.col("outcome") != "unknown_city"
    status_text = F.concat(F.lit("with status "), F.col("http_status").cast("string"))
    outcome_text = F.format_string(
        "request for city %s ended as %s", "city_id", "outcome"
    )
    error = F.concat_ws(" ", outcome_text, status_text)
    return requests.groupBy("run_id").agg(
        F.min("run_at").alias("run_at"),
        F.count_if(is_registered).alias("cities"),
        F.min(F.when(is_registered & (F.col("outcome") != "ok"), error)).alias(
            "extract_error"
        ),
    )


def build_archive_records(requests: DataFrame) -> DataFrame:
    """Convert successful requests to archive records, preserving the raw response body."""
    successful = requests.filter(F.col("outcome") == "ok")
    return successful.withColumn("dump_name", dump_name("fetched_at")).select(
        *ARCHIVED_PAYLOADS.names
    )


def filter_complete_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop rows that belong to a run with a failed request."""
    failed_runs = runs.filter(F.col("extract_error").isNotNull()).select("run_id")
    return lookup_join(df, failed_runs, "run_id", "left_anti")


def _parse_body(metrics: Sequence[Metric] = ()) -> Column:
    return parse_forecasts(F.col("body"), [], metrics, as_list=False)


def with_hour_count(archived: DataFrame) -> DataFrame:
    """Replace each archive record's ``body`` with the number of hours it contains."""
    hour_count = F.coalesce(
        F.array_size(hourly_times(_parse_body()["hourly"])), F.lit(0)
    )
    return archived.withColumn("hour_count", hour_count).drop("body")


def parse_archived(
    archived: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Parse archive records into payloads with a typed ``hourly`` column and a ``read_error``."""
    documents = (
        spread_documents(archived, *REQUEST_KEY)
        .withColumn("body", _parse_body(metrics))
        .withColumns(
            {"is_damaged": F.col("body").isNull(), "hourly": F.col("body.hourly")}
        )
    )
    return cast_payloads(documents.drop("body"), metrics)
