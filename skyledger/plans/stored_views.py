"""Warehouse views, stored as SQL definitions alongside the tables.

Spark resolves a SQL view's tables on every query. Once a session has attached the warehouse, its
views therefore reflect later loads and use the current date at query time.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from skyledger.schemas import TABLE_KEYS
from skyledger.sources.warehouse import Warehouse
from skyledger.storage.files import Folder


def publish_views(warehouse: Warehouse) -> None:
    """Copy any missing view definitions to the warehouse's ``views`` directory."""
    folder = Folder(warehouse.spark, f"{warehouse.path}/views")
    for sql_file in Path(__file__).parent.glob("views/*.sql"):
        if not folder.has(sql_file.name):
            folder.write(sql_file.name, sql_file.read_bytes())


def attach_warehouse(spark: SparkSession, path: str) -> None:
    """Register the tables and stored views of the warehouse at ``path`` as temp views."""
    folder = Folder(spark, path)
    spark.sql("DECLARE OR REPLACE VARIABLE today DATE")
    escaped_path = folder.path.replace("`", "``")
    definitions = {
        table: f"SELECT * FROM parquet.`{escaped_path}/{table}`" for table in TABLE_KEYS
    }
    for name in folder.names("views"):
        if name.endswith(".sql"):
            definitions[name.removesuffix(".sql")] = folder.read(
                f"views/{name}"
            ).decode()
    for name, query in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")


def set_today(spark: SparkSession, today: date | None) -> None:
    """Set the ``today`` variable used by attached views. None means the current UTC date."""
    spark.sql(f"SET VARIABLE today = try_to_date('{today or ''}')")
