"""Fetch forecasts from the live API on the executors.

The result is a response log with one row per attempt. Failures are recorded as rows instead of
raised, so downstream jobs decide whether one failed city invalidates the run.
"""

from __future__ import annotations

import ssl
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import as_utc
from skyledger.operators.extract import RETRYABLE_STATUSES, MAX_RETRIES
from skyledger.schemas import METRICS, RESPONSES
from skyledger.storage.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTEMPTS_SCHEMA = (
    "city_id string, attempt int, http_status int, elapsed_ms int, body string"
)

# Takes a URL and a timeout; returns the status, the body and optionally the Retry-After header.
Transport = Callable[[str, float], tuple[int, str] | tuple[int, str, str]]


def https_transport() -> Transport:
    """Create the default HTTPS transport, with certificate verification enabled."""
    context = ssl.create_default_context()

    def get(url: str, timeout_seconds: float) -> tuple[int, str, str]:
        try:
            response = urlopen(url, timeout=timeout_seconds, context=context)
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(errors="replace")
            return response.status, body, response.headers.get("Retry-After", "")

    return get


def _parse_retry_after(retry_after: str = "") -> float:
    """Parse a Retry-After header, given as seconds or an HTTP date, into a delay in seconds."""
    if retry_at := parsedate_tz(retry_after):
        return mktime_tz(retry_at) - time.time()
    return float(retry_after) if retry_after.isdecimal() else 0.0


@dataclass(frozen=True)
class Service:
    """Forecast API client. ``transport`` overrides the HTTPS default, for example in tests.

    A run makes at most ``open_requests`` concurrent requests, regardless of cluster size. Retries
    back off exponentially and honor Retry-After, with the delay capped at ``longest_wait_seconds``.
    """

    url: str = "https://api.open-meteo.com/v1/forecast"
    hourly_fields: Sequence[str] = tuple(metric.source for metric in METRICS)
    forecast_days: int = 2
    timeout_seconds: float = 15.0
    retries: int = MAX_RETRIES
    backoff_seconds: float = 1.0
    longest_wait_seconds: float = 300.0
    open_requests: int = 64
    transport: Transport | None = None

    def address(self, latitude: float, longitude: float, timezone: str) -> str:
        """Build the forecast request URL for one location."""
        query = {
            "latitude": latitude,
            "longitude": longitude,
            "hourly": ",".join(self.hourly_fields),
            "timezone": timezone,
            "forecast_days": self.forecast_days,
        }
        return f"{self.url}?{urlencode(query)}"

    def attempts(
        self, batches: Iterator[pd.DataFrame], num_tasks: int = 1
    ) -> Iterator[pd.DataFrame]:
        """Fetch each batch of cities concurrently, retrying transient failures with backoff."""
        transport = self.transport or https_transport()
        retry_delays = []

        def send_request(url: str) -> tuple[int | None, int, str | None]:
            start_time = time.monotonic()
            try:
                status, body, *retry_after = transport(url, self.timeout_seconds)
                retry_delays.append(_parse_retry_after(*retry_after))
            except (OSError, HTTPException):
                status, body = None, None
            return status, round((time.monotonic() - start_time) * 1000), body

        with ThreadPoolExecutor(self.open_requests // num_tasks) as pool:
            for cities in batches:
                pending = {
                    city.city_id: self.address(
                        city.latitude, city.longitude, city.timezone
                    )
                    for city in cities.itertuples()
                }
                for attempt in range(1, self.retries + 2):
                    if not pending:
                        break
                    if attempt > 1:
                        delay = max(
                            [self.backoff_seconds * 2 ** (attempt - 2), *retry_delays]
                        )
                        time.sleep(min(delay, self.longest_wait_seconds))
                    retry_delays.clear()
                    results = dict(
                        zip(pending, pool.map(send_request, pending.values()))
                    )
                    rows = [
                        (city_id, attempt, *result)
                        for city_id, result in results.items()
                    ]
                    yield pd.DataFrame(rows, dtype=object)
                    pending = {
                        city_id: pending[city_id]
                        for city_id, (status, _, _) in results.items()
                        if status is None or status in RETRYABLE_STATUSES
                    }


def fetch_responses(
    registry: DataFrame, service: Service = Service(), run_at: datetime | None = None
) -> DataFrame:
    """Fetch forecasts for every city in ``registry`` and return the run's response log.

    The log is materialized eagerly so that later actions cannot refetch and get different values.
    """
    run_at = as_utc(run_at)
    num_tasks = min(
        registry.sparkSession.sparkContext.defaultParallelism, service.open_requests
    )
    responses_df = (
        registry.select("city_id", "latitude", "longitude", "timezone")
        .repartition(num_tasks, "city_id")
        .mapInPandas(
            lambda batches: service.attempts(batches, num_tasks), _ATTEMPTS_SCHEMA
        )
        .withColumn("run_at", F.lit(run_at))
        .withColumn("run_id", F.unix_millis("run_at"))
        .withColumn("response_id", F.xxhash64("run_id", "city_id", "attempt"))
    )
    return materialize(responses_df.select(*RESPONSES.names))
