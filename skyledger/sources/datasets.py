"""Readers for input data: Parquet tables, the city registry and raw file directories."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.star import StarSchema
from skyledger.storage.files import Folder

TABLES = {
    "city_registry": schemas.REGISTRY,
    "forecast_responses": schemas.RESPONSES,
    "archive_files": schemas.RAW_FILES,
    "forecast_payloads": schemas.PAYLOADS,
    "staged_observations": schemas.STAGED,
    "dim_city": schemas.DIM_CITY,
    "dim_date": schemas.DIM_DATE,
    "fact_weather_metrics": schemas.FACTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of the ``TABLES`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the fact table and both dimension tables from ``data_dir``."""
    table_names = ("fact_weather_metrics", "dim_city", "dim_date")
    return StarSchema(*(read_table(spark, data_dir, name) for name in table_names))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the city registry from Parquet or from a ``.csv`` file with a header row."""
    reader = spark.read.schema(schemas.REGISTRY)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def read_raw_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as one row per file: ``file_name, modified_at, content``.

    Spark skips file names that start with a dot or an underscore; dump files never do.
    """
    non_empty_df = as_raw_files(spark.read.format("binaryFile").load(path))
    return non_empty_df.union(read_empty_files(spark, path))


def read_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List zero-byte files, which Spark's readers skip, in the ``read_raw_folder`` schema."""
    files = Folder(spark, path).empty_files()
    names = pa.array(list(files), "string")
    millis = pa.array(list(files.values()), "int64")
    listing_df = spark.createDataFrame(pa.table({"name": names, "millis": millis}))
    empty_files_df = listing_df.select("name", F.timestamp_millis("millis"), F.lit(""))
    return empty_files_df.toDF(*schemas.RAW_FILES.names)


def as_raw_files(binary_files: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to ``file_name, modified_at, content``."""
    return binary_files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )
