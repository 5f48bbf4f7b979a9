"""Date-partitioned raw archives and their retention policy."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import as_utc, date_key
from skyledger.operators.extract import REQUEST_KEY
from skyledger.schemas import ARCHIVED_PAYLOADS, RAW_FILES
from skyledger.storage.table import Table, daily_table

# Retention period for raw data, in fixed days of 86,400 seconds.
RETENTION_DAYS = 30

_log = logging.getLogger(__name__)


class RetentionResult(NamedTuple):
    """Counts of ``expired`` archive entries and of the subset also ``deleted`` from disk.

    Expired entries written by earlier runs are kept in the archive's ``_superseded`` directory.
    """

    expired: int = 0
    deleted: int = 0


def payload_archive(spark: SparkSession, path: str) -> Table:
    """Return the payload archive table written by ETL runs.

    It is stored as JSON Lines with one record per run and city, so any run's data is splittable.
    """
    return daily_table(spark, path, ARCHIVED_PAYLOADS, "fetched_at", file_format="json")


def archive_payloads(archive: Table, payloads_df: DataFrame) -> None:
    """Insert payloads that are not yet archived, keyed by run and city."""
    archive.insert_absent(payloads_df, REQUEST_KEY)


def file_archive(spark: SparkSession, path: str) -> Table:
    """Return the raw file archive table, which stores one whole file per row."""
    return daily_table(spark, path, RAW_FILES, "modified_at")


def expire_payloads(
    archive: Table, now: datetime | None = None, days: int = RETENTION_DAYS
) -> RetentionResult:
    """Remove payloads fetched strictly more than ``days`` days ago."""
    return _expire_entries(
        archive, "fetched_at", as_utc(now) - timedelta(days=days), F.lit(True)
    )


def expire_files(
    archive: Table, now: datetime | None = None, days: int = RETENTION_DAYS
) -> RetentionResult:
    """Remove ``.json`` files last modified strictly more than ``days`` days ago."""
    is_json = F.col("file_name").endswith(".json")
    return _expire_entries(
        archive, "modified_at", as_utc(now) - timedelta(days=days), is_json
    )


def _expire_entries(
    archive: Table, timestamp_col: str, cutoff: datetime, can_expire: Column
) -> RetentionResult:
    """Remove expired entries, rewriting only the partitions that contain them.

    Partitions after the cutoff date are pruned from the scan.
    """
    partitions = archive.prepare().partitions() if archive.exists() else []
    candidate_partitions = [day for day in partitions if day <= int(f"{cutoff:%Y%m%d}")]
    is_expired = can_expire & (F.col(timestamp_col) < cutoff)
    expired_counts = dict(
        archive.read(candidate_partitions)
        .filter(is_expired)
        .groupBy(date_key(timestamp_col))
        .count()
        .collect()
    )
    deleted_count = sum(
        count for day, count in expired_counts.items() if archive.is_of_this_run(day)
    )
    if expired_counts:
        archive.replace(
            archive.read(expired_counts).filter(~is_expired), expired_counts
        )
    result = RetentionResult(sum(expired_counts.values()), deleted_count)
    _log.info(
        "before %s, %d archive entries expired and %d of them were deleted",
        cutoff,
        *result,
    )
    return result
