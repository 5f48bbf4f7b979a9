"""Weather metric definitions and schemas for every table the library reads or writes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Metric:
    """A weather metric's fact column, source field in the payload, unit and valid range."""

    column: str
    source: str
    unit: str
    low: float
    high: float


# Field names and units from the forecast API, with each metric's physically plausible range.
TEMPERATURE = Metric("temperature_c", "temperature_2m", "°C", -60.0, 60.0)
HUMIDITY = Metric("relative_humidity", "relative_humidity_2m", "%", 0.0, 100.0)
PRECIPITATION = Metric("precipitation_mm", "precipitation", "mm", 0.0, 500.0)
WIND = Metric("wind_speed_kmh", "wind_speed_10m", "km/h", 0.0, 300.0)
PRESSURE = Metric("surface_pressure_hpa", "surface_pressure", "hPa", 800.0, 1200.0)
UV_INDEX = Metric("uv_index", "uv_index", "", 0.0, math.inf)

METRICS = (TEMPERATURE, HUMIDITY, PRECIPITATION, WIND, PRESSURE)
MEASURES = tuple(metric.column for metric in METRICS)
CITY_ATTRIBUTES = ("city_name", "country", "timezone")
CITY_COLUMNS = ("city_id", *CITY_ATTRIBUTES)
FACT_ATTRIBUTES = ("city_id", "date_key", "timestamp_utc", "timestamp_local")
FACT_COLUMNS = ("metric_id", *FACT_ATTRIBUTES, *MEASURES)
TABLE_KEYS = {
    "dim_date": "date_key",
    "dim_city": "city_id",
    "fact_weather_metrics": "metric_id",
}

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(base_fields + [StructField(*field) for field in fields.items()])


_MEASURES_SCHEMA = struct(**dict.fromkeys(MEASURES, DOUBLE))
_SOURCE_FIELDS = [metric.source for metric in (*METRICS, UV_INDEX)]

DIM_CITY = struct(**dict.fromkeys(CITY_COLUMNS, STRING))

DIM_DATE = struct(
    date_key=LONG,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    week=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=INT,
)

FACTS = struct(
    struct(
        metric_id=STRING,
        city_id=STRING,
        date_key=LONG,
        timestamp_utc=TIMESTAMP,
        timestamp_local=STRING,
    ),
    _MEASURES_SCHEMA,
)

# Lineage of an observation. Sorting by this struct gives the order in which observations apply.
ORIGIN = struct(fetched_at=TIMESTAMP, sequence=LONG, position=INT, file_name=STRING)

STORED_FACTS = struct(FACTS, first_origin=ORIGIN, last_origin=ORIGIN)

REGISTRY = struct(
    city_id=STRING,
    city_name=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=STRING,
)

RESPONSES = struct(
    response_id=LONG,
    run_id=LONG,
    run_at=TIMESTAMP,
    city_id=STRING,
    attempt=INT,
    http_status=INT,
    elapsed_ms=INT,
    body=STRING,
)

RAW_FILES = struct(file_name=STRING, modified_at=TIMESTAMP, content=STRING)

ARCHIVED_PAYLOADS = struct(
    struct(
        run_id=LONG,
        city_id=STRING,
        response_id=LONG,
        fetched_at=TIMESTAMP,
        dump_name=STRING,
    ),
    **dict.fromkeys(CITY_ATTRIBUTES, STRING),
    body=STRING,
)

PAYLOADS = struct(
    struct(payload_id=LONG, fetched_at=TIMESTAMP),
    DIM_CITY,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation=DOUBLE,
    generationtime_ms=DOUBLE,
    utc_offset_seconds=INT,
    timezone_abbreviation=STRING,
    hourly_units=struct(time=STRING, **dict.fromkeys(_SOURCE_FIELDS, STRING)),
    hourly=struct(
        time=ArrayType(STRING), **dict.fromkeys(_SOURCE_FIELDS, ArrayType(DOUBLE))
    ),
)

STAGED = struct(
    struct(
        row_id=LONG,
        run_id=LONG,
        fetched_at=TIMESTAMP,
        received_at=TIMESTAMP,
        metric_id=STRING,
    ),
    DIM_CITY,
    struct(date_key=LONG, timestamp_utc=STRING, timestamp_local=STRING),
    _MEASURES_SCHEMA,
)
