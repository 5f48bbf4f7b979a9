"""Tests for fetching forecasts, resolving request outcomes and archiving payloads."""

from __future__ import annotations

import io
import json
import ssl
import time
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pandas as pd

from skyledger.operators import extract
from skyledger.plans.extraction import extract_complete_runs, extract_per_city
from skyledger.queries.raw.responses import fetch_live_forecasts
from skyledger.schemas import ARCHIVED_PAYLOADS, RESPONSES
from skyledger.sources import service
from skyledger.sources.archive import archive_payloads, payload_archive
from skyledger.sources.datasets import read_table
from skyledger.sources.service import Service, fetch_responses
from skyledger.storage.scratch import ScratchDir
from tests.builders import city, create_df, registry, make_response, collect_tuples, utc


def make_stub_service(statuses: dict[str, list[int | None]], **options) -> Service:
    """Build a stub service that returns each timezone's statuses in order and echoes the request."""
    call_counts = Counter()

    def transport(url: str, timeout: float) -> tuple[int, str]:
        query = dict(parse_qsl(urlsplit(url).query))
        status = statuses[query["timezone"]][call_counts[url]]
        call_counts[url] += 1
        if status is None:
            raise TimeoutError
        return status, json.dumps({"asked": query, "timeout": timeout})

    return Service(transport=transport, **options)


def test_executors_fetch_all_cities_and_retry_transient_errors(spark):
    statuses = {
        "Europe/London": [200],
        "America/New_York": [None, 429, 503, 200],
        "Asia/Tokyo": [500, 502, 504, None, 200],
        "Asia/Dubai": [404, 200],
    }
    responses_df = fetch_responses(
        registry(spark), make_stub_service(statuses, backoff_seconds=0)
    )
    requests_df = extract.with_retry_counts(
        extract.resolve_request_outcomes(responses_df, registry(spark)), responses_df
    )
    assert collect_tuples(
        requests_df, "city_id", "outcome", "http_status", "retried"
    ) == [
        ("DXB", "refused", 404, 0),
        ("LON", "ok", 200, 0),
        ("NYC", "ok", 200, 3),
        ("TYO", "exhausted", None, 4),
    ]
    assert responses_df.count() == 10
    assert json.loads(responses_df.where("city_id = 'LON'").first().body) == {
        "timeout": 15.0,
        "asked": {
            "latitude": "51.5",
            "longitude": "-0.1",
            "hourly": ",".join(Service.hourly_fields),
            "timezone": "Europe/London",
            "forecast_days": "2",
        },
    }


def test_live_query_returns_forecast_for_every_registry_city(spark, sample_dir):
    stub_service = Service(
        transport=lambda url, timeout: (200, json.dumps({"url": url}))
    )
    forecasts_df = fetch_live_forecasts(spark, sample_dir, stub_service)
    locations = collect_tuples(
        read_table(spark, sample_dir, "city_registry").drop("city_name", "country")
    )
    assert collect_tuples(forecasts_df, "city_id", "outcome", "body") == [
        (city_id, "ok", json.dumps({"url": stub_service.address(*location)}))
        for city_id, *location in locations
    ]


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(service.time, "sleep", delays.append)
    failing_service = make_stub_service({"Europe/London": [503] * 4})
    assert len(list(failing_service.attempts([pd.DataFrame([city("LON")])]))) == 4
    assert delays == [1, 2, 4]


def test_https_transport_verifies_certificates_and_returns_error_responses(monkeypatch):
    def fake_urlopen(url, timeout, context):
        assert context.verify_mode == ssl.CERT_REQUIRED and timeout == 3
        raise HTTPError(url, 404, "Not Found", {}, io.BytesIO(b"no such place"))

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    assert service.https_transport()("https://forecast.invalid", 3) == (
        404,
        "no such place",
        "",
    )


def test_retries_respect_retry_after_header(monkeypatch):
    delays = []
    retry_after_values = iter(["30", "Fri, 31 Dec 2099 23:59:59 GMT", "soon", ""])
    monkeypatch.setattr(service.time, "sleep", delays.append)
    throttled_service = Service(
        transport=lambda url, timeout: (429, "", next(retry_after_values))
    )
    list(throttled_service.attempts([pd.DataFrame([city("LON")])]))
    assert delays == [30, 300, 4]


def test_concurrency_limit_is_enforced_across_tasks(spark):
    def slow_transport(url: str, timeout: float) -> tuple[int, str]:
        started_at = time.time()
        time.sleep(0.2)
        return 200, json.dumps([started_at, time.time()])

    stub_service = Service(transport=slow_transport, open_requests=2)
    responses_df = fetch_responses(registry(spark, "ABCDEFGH"), stub_service)
    intervals = [json.loads(body) for (body,) in collect_tuples(responses_df, "body")]
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 2
    )


def test_bodies_require_strict_json_but_allow_duplicate_keys(spark):
    duplicate_key_body = '{"hourly": {"x": 1, "time": ["a", "b"], "x": 2}}'
    bodies = [duplicate_key_body, '{"hourly": {"x": [+INF]}}', '{"elevation": NaN}']
    responses = [make_response(n, n, "LON", body=body) for n, body in enumerate(bodies)]
    requests_df = extract.resolve_request_outcomes(
        create_df(spark, responses, RESPONSES), registry(spark)
    )
    assert collect_tuples(requests_df, "run_id", "outcome") == [
        (0, "ok"),
        (1, "bad_body"),
        (2, "bad_body"),
    ]
    assert (
        extract.with_hour_count(extract.build_archive_records(requests_df))
        .first()
        .hour_count
        == 2
    )


def responses_with_one_failure(spark):
    rows = [
        make_response(1, 1, "LON", run_at=utc("2024-06-15T01:02:03.456789")),
        make_response(2, 1, "RETIRED", http_status=404),
        make_response(3, 2, "LON"),
        make_response(4, 2, "NYC", body="<html>"),
    ]
    return rows, create_df(spark, rows * 2, RESPONSES)


def test_archives_only_complete_runs_without_duplicates(spark, tmp_path):
    rows, responses_df = responses_with_one_failure(spark)
    archive = payload_archive(spark, str(tmp_path))
    for _ in range(2):
        with ScratchDir(spark) as scratch:
            extract_complete_runs(responses_df, registry(spark), scratch, archive)
    assert collect_tuples(
        archive.read(), "dump_name", "timezone", "fetched_at", "body"
    ) == [
        (
            "weather_raw_2024-06-15_010203.json",
            "Europe/London",
            rows[0]["run_at"],
            rows[0]["body"],
        )
    ]
    (file,) = tmp_path.glob("day=20240615/part-*.json")
    assert json.loads(file.read_text())["city_name"] == "London"


def test_archives_out_of_order_runs(spark, tmp_path):
    archive = payload_archive(spark, str(tmp_path))
    for run_ids in ([2], [3], [1, 2], [3, 4], []):
        rows = (make_response(run_id, run_id, "LON") for run_id in run_ids)
        payloads = (row | {"fetched_at": row["run_at"]} for row in rows)
        archive_payloads(archive, create_df(spark, payloads, ARCHIVED_PAYLOADS))
    assert collect_tuples(archive.read(), "run_id") == [(1,), (2,), (3,), (4,)]


def test_per_city_extraction_records_failures_and_archives_successes(spark, tmp_path):
    _, responses_df = responses_with_one_failure(spark)
    archive = payload_archive(spark, str(tmp_path / "archive"))
    refetch_path = str(tmp_path / "refetch")
    with ScratchDir(spark) as scratch:
        extract_per_city(responses_df, registry(spark), scratch, archive, refetch_path)
    assert collect_tuples(archive.read(), "run_id", "city_id") == [
        (1, "LON"),
        (2, "LON"),
    ]
    failures = collect_tuples(
        spark.read.parquet(refetch_path), "run_id", "city_id", "outcome"
    )
    assert failures == [(2, "NYC", "bad_body")]
