"""Conversion between local wall-clock time and UTC, using a per-row time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_DAY

# Maps IANA names missing from the JVM's zone list to equivalent JVM zone IDs.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def is_iana_zone(spark: SparkSession, column: str) -> Column:
    """Check whether the column exactly matches an IANA time zone name.

    Spark's parser cannot validate this: it accepts bare offsets and fails the job on unknown names.
    """
    jvm = spark._jvm
    jvm_zones = jvm.String.join(" ", jvm.java.time.ZoneId.getAvailableZoneIds()).split()
    iana_zones = {name for name in jvm_zones if not name.startswith("SystemV/")} | set(
        _ZONE_ALIASES
    )
    return F.expr(f"`{column}` IN ({', '.join(map(repr, sorted(iana_zones)))})")


def to_jvm_zone(spark: SparkSession, column: str) -> Column:
    """Map an IANA time zone name to a zone ID that Spark accepts; null if the name is invalid."""
    map_args = ", ".join(repr(name) for pair in _ZONE_ALIASES.items() for name in pair)
    zone_id = F.expr(
        f"coalesce(try_element_at(map({map_args}), `{column}`), `{column}`)"
    )
    return F.when(is_iana_zone(spark, column), zone_id)


def utc_offset_at(utc_seconds: Column, zone: Column) -> Column:
    """Return the UTC offset of ``zone`` at the given epoch time, in seconds."""
    local_time = F.from_utc_timestamp(F.timestamp_seconds(utc_seconds), zone)
    return F.unix_seconds(local_time) - utc_seconds


def wall_clock_offset(wall_seconds: Column, zone: Column) -> Column:
    """Return the UTC offset of a wall-clock time, in seconds.

    An ambiguous time (DST overlap) resolves to the later instant, whereas Spark picks the earlier
    one. A nonexistent time (DST gap) uses the offset before the transition. Both follow from
    converting to UTC with the next day's offset, then looking up the offset at that instant.
    """
    next_day_offset = utc_offset_at(wall_seconds + SECONDS_PER_DAY, zone)
    return utc_offset_at(wall_seconds - next_day_offset, zone)


def constant_utc_offset(
    first_wall_seconds: Column, last_wall_seconds: Column, zone: Column
) -> Column:
    """Return the UTC offset shared by a wall-clock range of up to two days; null if it may vary."""
    offset_before = utc_offset_at(first_wall_seconds - SECONDS_PER_DAY, zone)
    offset_after = utc_offset_at(last_wall_seconds + SECONDS_PER_DAY, zone)
    is_short_range = last_wall_seconds - first_wall_seconds <= 2 * SECONDS_PER_DAY
    return F.when(is_short_range & (offset_before == offset_after), offset_before)


def format_utc_offset(offset_seconds: Column) -> Column:
    """Format a UTC offset as ``+0545`` or ``-0330``."""
    minutes = F.floor(F.abs(offset_seconds) / 60)
    hhmm = (F.floor(minutes / 60) * 100 + minutes % 60).cast("string")
    return F.concat(
        F.when(offset_seconds < 0, "-").otherwise("+"), F.lpad(hhmm, 4, "0")
    )
