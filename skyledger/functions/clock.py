"""Strict parsing and formatting of UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_SECOND_PATTERN = _ISO_MINUTE_PATTERN + r":[0-5]\d"


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def parse_utc_timestamp(text: Column) -> Column:
    """The instant of exactly ``2024-06-15T09:00:00Z``; null for any other form."""
    return F.when(
        text.rlike(_ISO_SECOND_PATTERN + r"Z\z"), text.try_cast("timestamp_ltz")
    )


def is_wall_clock(text: Column) -> Column:
    """Whether ``text`` is a real date and time written exactly as ``2024-06-15T10:00``."""
    return (
        text.isNotNull()
        & text.rlike(_ISO_MINUTE_PATTERN + r"\z")
        & _parse_date_prefix(text).isNotNull()
    )


def parse_wall_clock_seconds(text: Column | str) -> Column:
    """Parse a wall-clock string into seconds since 1970-01-01T00:00 local time."""
    return F.unix_seconds(F.concat(text, F.lit(":00Z")).try_cast("timestamp_ltz"))


def local_date(text: Column) -> Column:
    """The date written in exactly ``2024-06-15T10:00:00+0100``; null for any other form."""
    return F.when(
        text.rlike(_ISO_SECOND_PATTERN + r"[+-]\d{4}\z"), _parse_date_prefix(text)
    )


def _parse_date_prefix(text: Column) -> Column:
    return F.substring(text, 1, 10).try_cast("date")


def _format_epoch_offset(unit: str, amount: Column) -> Column:
    timestamp_ntz = F.timestamp_add(unit, amount, F.expr("TIMESTAMP_NTZ '1970-01-01'"))
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))


def format_iso_seconds(seconds: Column) -> Column:
    """Seconds since 1970 as ``2024-06-15T09:00:00``."""
    return _format_epoch_offset("SECOND", seconds)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """An instant as ``2024-06-15T09:00:00Z``, with a fraction of a second only if it has one."""
    return F.concat(
        _format_epoch_offset("MICROSECOND", F.unix_micros(timestamp)), F.lit("Z")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def date_key(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as a ``yyyyMMdd`` integer."""
    day = utc_date(timestamp)
    return F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.day(day)


def parse_date_key(key: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` key into a date; null if it is not a valid date."""
    digits = key.cast("string")
    text = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(key.between(10_000_000, 99_999_999), text.try_cast("date"))
