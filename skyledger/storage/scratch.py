"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the planner an accurate size when it decides whether to broadcast the result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import changed_settings, is_local_mode
from skyledger.storage.files import TempFolder

# Without this, a write's shuffle files stay on the executors until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A task falls back to sorting once it has this many files open, so two partitions need no sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


class ScratchDir:
    """A private scratch directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TempFolder(spark, shared_folder(spark), "skyledger-")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def clear(self) -> None:
        """Delete all data materialized so far."""
        self._folder.remove_own()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return f"{self._folder.path}/{name}"

    def hold(self, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Eagerly materialize ``rows`` as Parquet and return a DataFrame that reads them back."""
        path = self.path(uuid.uuid4().hex)
        with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            rows.write.options(**parquet_options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def hold_with_excerpt(
        self, rows: DataFrame, condition: Column, **parquet_options: str
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize all ``rows`` and the small subset matching ``condition`` in a single pass."""
        name = uuid.uuid4().hex
        copy_labels = F.when(condition, F.lit(["all", "excerpt"])).otherwise(
            F.lit(["all"])
        )
        writer = rows.withColumn("copy", F.explode(copy_labels)).write.options(
            **parquet_options
        )
        with changed_settings(
            rows.sparkSession, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF
        ):
            writer.parquet(self.path(name), partitionBy="copy")

        def read_partition(partition_dir: str) -> DataFrame:
            # Spark does not create a directory for an empty partition.
            self._folder.make(partition_dir)
            return self._spark.read.schema(rows.schema).parquet(
                self.path(partition_dir)
            )

        return read_partition(f"{name}/copy=all"), read_partition(
            f"{name}/copy=excerpt"
        )

    def hold_parts(self, dfs: Iterable[DataFrame], **parquet_options: str) -> DataFrame:
        """Materialize one or more DataFrames sequentially and return them as a single table.

        The table is partitioned by the integer column ``part`` to support ``drop_part``.
        """
        path = self.path("parts")
        for df in dfs:
            with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                df.write.options(**parquet_options).parquet(path, "append", "part")
        return self._spark.read.schema(df.schema).parquet(path)

    def drop_part(self, part: int) -> None:
        """Delete one partition written by ``hold_parts``. Later queries must filter it out."""
        self._folder.remove_own(f"parts/part={part}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` for the lifetime of the application."""
    return ScratchDir(rows.sparkSession).hold(rows)
