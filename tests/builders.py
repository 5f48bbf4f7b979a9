"""Builders for test input rows. All cities and readings in the tests are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.operators.star import StarSchema

CITIES = {
    "LON": ("London", "United Kingdom", 51.5, -0.1, "Europe/London"),
    "NYC": ("New York", "United States", 40.7, -74.0, "America/New_York"),
    "TYO": ("Tokyo", "Japan", 35.7, 139.7, "Asia/Tokyo"),
    "DXB": ("Dubai", "United Arab Emirates", 25.2, 55.3, "Asia/Dubai"),
}


def utc(timestamp: str | datetime) -> datetime:
    if isinstance(timestamp, datetime):
        return timestamp
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def make_metric_id(city_id: str, timestamp: str | datetime) -> str:
    natural_key = f"{city_id}_{utc(timestamp):%Y-%m-%dT%H:%M:%S}+00:00"
    return hashlib.md5(natural_key.encode()).hexdigest()


def local_time_range(start: str, count: int, minutes: int = 60) -> list[str]:
    return [
        f"{utc(start) + timedelta(minutes=minutes * n):%Y-%m-%dT%H:%M}"
        for n in range(count)
    ]


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def city(city_id: str, **changes) -> dict:
    default = (f"{city_id} town", "Avrenland", 10.0, 20.0, "UTC")
    return (
        dict(zip(schemas.REGISTRY.names, (city_id, *CITIES.get(city_id, default))))
        | changes
    )


def registry(spark: SparkSession, city_ids: Iterable[str] = tuple(CITIES)) -> DataFrame:
    return create_df(spark, map(city, city_ids), schemas.REGISTRY)


def calendar_row(day: date) -> dict:
    values = (
        *(
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
        ),
        *(
            day.isocalendar().week,
            day.isoweekday(),
            f"{day:%A}",
            int(day.isoweekday() > 5),
        ),
    )
    return dict(zip(schemas.DIM_DATE.names, values))


def make_fact(
    city_id: str, timestamp: str | datetime, temperature=10.0, /, **changes
) -> dict:
    timestamp_utc = utc(timestamp)
    return {
        "metric_id": make_metric_id(city_id, timestamp_utc),
        "city_id": city_id,
        "date_key": int(f"{timestamp_utc:%Y%m%d}"),
        "timestamp_utc": timestamp_utc,
        "timestamp_local": f"{timestamp_utc:%Y-%m-%dT%H:%M:%S}+0000",
        **dict(zip(schemas.MEASURES, (temperature, 60.0, 0.0, 12.0, 1010.0))),
    } | changes


def star(
    spark: SparkSession, facts: Sequence[dict], cities: Sequence[dict] = ()
) -> StarSchema:
    """Build a star schema with dimension rows for every fact. ``cities`` overrides the defaults."""
    city_rows = {row["city_id"]: city(row["city_id"]) for row in facts}
    city_rows |= {row["city_id"]: row for row in cities}
    days = {row["timestamp_utc"].date() for row in facts}
    return StarSchema(
        create_df(spark, facts, schemas.FACTS),
        create_df(spark, city_rows.values(), schemas.DIM_CITY),
        create_df(spark, map(calendar_row, days), schemas.DIM_DATE),
    )


def make_staged_row(
    row_id: int, city_id: str, timestamp: str | datetime, temperature=10.0, /, **changes
):
    """Build a staged row. ``fetched_at`` defaults to ``timestamp`` plus ``row_id`` seconds."""
    fetched_at = utc(timestamp) + timedelta(seconds=row_id)
    return (
        city(city_id)
        | make_fact(city_id, timestamp, temperature)
        | {
            "row_id": row_id,
            "run_id": 1,
            "fetched_at": fetched_at,
            "received_at": fetched_at,
        }
        | {"timestamp_utc": f"{utc(timestamp):%Y-%m-%dT%H:%M:%SZ}"}
        | changes
    )


def make_hourly(times: Sequence[str | None], temperature=10.0, **changes) -> dict:
    values = zip(schemas.METRICS, (temperature, 60.0, 0.0, 12.0, 1010.0))
    return (
        {"time": list(times)}
        | {m.source: [value] * len(times) for m, value in values}
        | changes
    )


def make_payload(
    payload_id: int, city_id: str, hourly: dict | None, /, **changes
) -> dict:
    fetch = {
        "payload_id": payload_id,
        "fetched_at": utc("2024-06-15T00:00"),
        "hourly": hourly,
    }
    return city(city_id) | fetch | changes


def make_dump(timestamp: str, *documents: dict | None, **changes) -> dict:
    return {
        "file_name": f"weather_raw_{utc(timestamp):%Y-%m-%d_%H%M%S}.json",
        "modified_at": utc(timestamp),
        "content": json.dumps(documents, indent=2),
    } | changes


def make_document(city_id: str, hourly, /, **changes) -> dict:
    return city(city_id) | {"hourly": hourly} | changes


def make_response(
    response_id: int, run_id: int, city_id: str, hourly=None, /, **changes
) -> dict:
    """A successful first attempt. Run ``n`` starts ``n`` hours after 2024-06-15T00:00."""
    hourly = (
        make_hourly(local_time_range("2024-06-15T10:00", 2))
        if hourly is None
        else hourly
    )
    return {
        "response_id": response_id,
        "run_id": run_id,
        "run_at": utc("2024-06-15T00:00") + timedelta(hours=run_id),
        "city_id": city_id,
        "attempt": 1,
        "http_status": 200,
        "elapsed_ms": 100,
        "body": json.dumps({"timezone": "GMT", "hourly": hourly}),
    } | changes
