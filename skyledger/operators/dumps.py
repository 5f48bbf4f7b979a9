"""Parse JSON dumps: files containing all payloads of one run, named with the run's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import format_iso_seconds, parse_utc_timestamp
from skyledger.functions.documents import (
    has_non_numeric_value,
    parse_forecasts,
    cast_hourly,
)
from skyledger.operators.clean import explode_hours
from skyledger.operators.skew import lookup_join, spread_documents
from skyledger.schemas import CITY_COLUMNS, METRICS, Metric

_NAME_PATTERN = r"\Aweather_raw_(\d{4}-\d\d-\d\d)_(\d\d)(\d\d)(\d\d)\.json\z"
_CITY_FIELDS = [f"{name} string" for name in CITY_COLUMNS]


def dump_name(fetched_at: Column | str) -> Column:
    """Return the file name of a run's dump, such as ``weather_raw_2025-10-24_030000.json``."""
    timestamp_str = F.translate(
        format_iso_seconds(F.unix_seconds(fetched_at)), "T:", "_"
    )
    return F.concat(F.lit("weather_raw_"), timestamp_str, F.lit(".json"))


def parse_dump_time(file_name: Column) -> Column:
    """Parse the timestamp from a dump's file name; return null for any other file."""
    iso_timestamp = F.regexp_replace(file_name, _NAME_PATTERN, "$1T$2:$3:$4Z")
    return F.when(file_name.rlike(_NAME_PATTERN), parse_utc_timestamp(iso_timestamp))


def cast_payloads(
    payloads: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Cast the ``hourly`` variant to its schema, and replace ``is_damaged`` with ``read_error``.

    The error is null, ``unreadable_content``, or ``unreadable_value`` for non-numeric text.
    """
    hourly = F.col("hourly")
    error = F.when(F.col("is_damaged"), "unreadable_content").when(
        has_non_numeric_value(hourly, metrics), "unreadable_value"
    )
    typed = payloads.withColumns(
        {"read_error": error, "hourly": cast_hourly(hourly, metrics)}
    )
    return typed.drop("is_damaged")


def parse_dumps(files: DataFrame, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Parse the dumps in ``files`` (``file_name``, ``content``) into one row per payload.

    A dump that is not a complete JSON array of objects produces a single row with a ``read_error``.
    """
    payloads = parse_forecasts(F.col("content"), _CITY_FIELDS, metrics, as_list=True)
    dumps = (
        files.select(
            "file_name",
            parse_dump_time(F.col("file_name")).alias("fetched_at"),
            "content",
        )
        .filter(F.col("fetched_at").isNotNull())
        .transform(spread_documents, "file_name")
        .withColumn("content", payloads)
        .withColumn("is_damaged", F.col("content").isNull())
    )
    elements = F.posexplode_outer("content").alias("payload_index", "payload")
    payloads = (
        dumps.select("file_name", "fetched_at", "is_damaged", elements)
        .filter(F.col("is_damaged") | F.col("payload_index").isNotNull())
        # Avoid skew: one dump may hold many of the payloads, so only its split runs in one task.
        .repartition("file_name", "payload_index")
        .withColumns(
            {name: F.col("payload")[name] for name in (*CITY_COLUMNS, "hourly")}
        )
    )
    return cast_payloads(payloads.drop("payload"), metrics)


def find_unreadable_dumps(payloads: DataFrame) -> DataFrame:
    """Return the dumps that cannot be fully parsed, each with its ``read_error``."""
    return (
        payloads.filter(F.col("read_error").isNotNull())
        .select("file_name", "fetched_at", "read_error")
        .distinct()
    )


def explode_readable_dumps(
    payloads: DataFrame, unreadable_dumps: DataFrame
) -> DataFrame:
    """Explode payloads into one raw row per hour, excluding ``unreadable_dumps``."""
    readable_payloads = lookup_join(
        payloads, unreadable_dumps.select("file_name"), "file_name", "left_anti"
    )
    return explode_hours(readable_payloads)
