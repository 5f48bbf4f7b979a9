"""Queries that read archived JSON dumps and apply their retention policy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.replay import read_dumps
from skyledger.queries.common import RETENTION_AS_OF, temp_output_path
from skyledger.schemas import MEASURES
from skyledger.sources.archive import expire_files, file_archive
from skyledger.sources.datasets import read_table


def read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dumps into hourly rows with type coercion, recording unreadable dumps separately."""
    files_df = read_table(spark, data_dir, "archive_files")
    return read_dumps(files_df, temp_output_path(spark, "unreadable_dumps")).select(
        *("file_name", "payload_index", "hour_index", "fetched_at"),
        *("city_id", "timezone", "local_time", *MEASURES),
    )


def prune_raw_archive(
    spark: SparkSession, data_dir: str, now: datetime = RETENTION_AS_OF
) -> DataFrame:
    """Apply the 30-day retention policy to a copy of the raw files and flag the removed ones."""
    files_df = read_table(spark, data_dir, "archive_files")
    archive = file_archive(spark, temp_output_path(spark, "archive"))
    archive.overwrite(files_df)
    expire_files(archive, now)
    retained_df = archive.read().select("file_name", F.lit(True).alias("is_kept"))
    size_bytes = F.coalesce(F.octet_length("content"), F.lit(0)).cast("long")
    return (
        files_df.select("file_name", "modified_at", size_bytes.alias("size_bytes"))
        .join(retained_df, "file_name", "left")
        .withColumn("removed", F.col("is_kept").isNull())
        .drop("is_kept")
    )
