"""Sources and runners for the streaming jobs.

A job is a function that takes a stream and returns an unstarted writer, so the caller chooses the
checkpoint and the trigger: continuous for a service, ``run_available_now`` for a scheduled task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.datasets import as_raw_files
from skyledger.storage.files import Folder
from skyledger.storage.scratch import ScratchDir
from skyledger.storage.table import COMPRESSION_OPTIONS

StreamJob = Callable[[DataFrame], DataStreamWriter]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_raw_folder_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read files arriving in a folder as a stream of ``file_name, modified_at, content``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return as_raw_files(
        reader.load(path, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a query from its checkpoint, process all available data, and stop it."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    df: DataFrame, job: StreamJob, id_column: str, num_batches: int = 3
) -> None:
    """Replay a stored table through a streaming job, for a backfill or a test run.

    Rows are hash-partitioned by ``id_column`` into ``num_batches`` batches, so they arrive out of
    order. The job stops after each batch and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    with ScratchDir(spark) as scratch:
        batch_id = F.pmod(F.xxhash64(id_column), F.lit(num_batches))
        df.withColumn("delivery", batch_id).write.parquet(
            scratch.path("feed/waiting"), partitionBy="delivery", **COMPRESSION_OPTIONS
        )
        feed_dir = Folder(spark, scratch.path("feed"))
        feed_dir.make("inbox")
        partitions = sorted(
            name for name in feed_dir.names("waiting") if name.startswith("delivery=")
        )
        for index, name in enumerate(partitions):
            feed_dir.rename(f"waiting/{name}", f"inbox/{index}")
            stream_df = spark.readStream.schema(df.schema).parquet(
                f"{feed_dir.path}/inbox/*"
            )
            run_available_now(job(stream_df), scratch.path("progress"))
