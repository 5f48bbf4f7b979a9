"""SparkSession setup and configuration helpers.

Results do not depend on the session configuration, including its time zone, so any session works.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.skyledger.hotKeyRows"
JDBC_URL_CONF = "spark.skyledger.jdbc.url"
SERVICE_URL_CONF = "spark.skyledger.service.url"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cap file listing parallelism; the default launches one task per partition directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A load generates more classes than the default cache of 100, so streams would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map=_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings inside a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def meanwhile(
    spark: SparkSession, step: Callable[..., object], *inputs: object
) -> Iterator[None]:
    """Run ``step`` in a background thread during a ``with`` block, and wait for it on exit.

    The step must be independent of the block and must not modify the shared session configuration.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step), *inputs)
        yield
    future.result()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key or partition is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM and share its disk and embedded databases."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
