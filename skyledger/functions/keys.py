"""Column expressions that identify an observation: its fact key and its origin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clock import date_key, format_iso_seconds
from skyledger.schemas import ORIGIN


def metric_id(city_id: Column | str, timestamp: Column | str) -> Column:
    """The fact key: the MD5 of a text such as ``LON_2024-06-15T09:00:00+00:00``.

    The same city and hour always give the same key, which is what makes loads repeatable.
    A null part gives a null key, for the quality checks to find.
    """
    return F.md5(
        F.concat(
            city_id,
            F.lit("_"),
            format_iso_seconds(F.unix_seconds(timestamp)),
            F.lit("+00:00"),
        )
    )


def has_key() -> Column:
    """Check whether ``metric_id`` is neither null nor empty. Whitespace counts as a key."""
    return F.col("metric_id").isNotNull() & (F.col("metric_id") != "")


def has_mismatched_key() -> Column:
    """Check whether a fact's key differs from the key derived from its city and hour."""
    return F.col("metric_id") != metric_id("city_id", "timestamp_utc")


def has_key_or_date_mismatch() -> Column:
    """Check whether a fact has a mismatched key or a ``date_key`` inconsistent with its timestamp."""
    return has_mismatched_key() | (F.col("date_key") != date_key("timestamp_utc"))


def build_origin(
    sequence: str | None = None,
    position: str | None = None,
    file_name: str | None = None,
) -> Column:
    """Build the origin struct: ``fetched_at``, then the given tie-breaker columns in order."""
    source_columns = ("fetched_at", sequence, position, file_name)
    return F.struct(
        *(
            (F.col(column) if column else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for column, field in zip(source_columns, ORIGIN)
        )
    )
