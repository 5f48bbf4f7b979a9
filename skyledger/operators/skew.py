"""Skew-aware joins for data where one city, run or key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import changed_settings, get_hot_key_threshold

# Any key beyond this limit has under 0.1% of the rows and is not treated as hot.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_ADAPTIVE_SKEW_JOINS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
_SMALL_INPUT_BYTES = 64 << 10
_SMALL_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: accurate for files, and very large when unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def max_partition_bytes(rows: DataFrame) -> int:
    """Return the maximum number of bytes that one task reads in a file scan."""
    return _get_sql_conf(rows).filesMaxPartitionBytes()


def optimize_for_small_inputs(*inputs: DataFrame) -> AbstractContextManager:
    """Return a context manager that simplifies query plans if all ``inputs`` are only kilobytes.

    Each broadcast and adaptive stage launches a Spark job, whose overhead dominates at that size.
    """
    all_small = all(
        fits_broadcast(df) and estimate_size_bytes(df) <= _SMALL_INPUT_BYTES
        for df in inputs
    )
    return changed_settings(
        inputs[0].sparkSession, _SMALL_INPUT_CONF if all_small else {}
    )


def spread_documents(documents: DataFrame, *ids: str) -> DataFrame:
    """Repartition a small input across all cores by ``ids``, as each document is slow to parse.

    An input larger than one scan split is already read in parallel and is not shuffled.
    """
    if (
        estimate_size_bytes(documents)
        > _get_sql_conf(documents).filesMaxPartitionBytes()
    ):
        return documents
    return documents.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, *ids
    )


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Hot keys are detected from a sample, which affects only partitioning and never the results.
    """
    if _get_sql_conf(rows).numShufflePartitions() == 1:
        return None
    threshold = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    typed_keys = (F.col(key).cast(rows.schema[key].dataType) for key in keys)
    key_hash = F.xxhash64(F.lit(0), *typed_keys)
    hot_keys = (
        rows.select(key_hash.alias("fingerprint"))
        .sample(fraction=fraction, seed=0)
        .groupBy("fingerprint")
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` that has few rows per key.

    A lookup within the broadcast threshold is broadcast; otherwise a shuffle join is used. Unless
    the session forces adaptive skew join optimization, hot keys are salted and their lookup rows
    replicated for each salt. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    If ``rows`` is expensive to compute, pass its source table as ``drawn_from`` to sample that for
    hot keys instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)
    if all(rows.sparkSession.conf.get(name) == "true" for name in _ADAPTIVE_SKEW_JOINS):
        return rows.join(lookup, join_keys, how)
    is_hot = find_hot_keys(rows if drawn_from is None else drawn_from, join_keys)
    if is_hot is None:
        return rows.join(lookup, join_keys, how)

    # Salt by input partition ID: it is stable across task retries and also splits identical rows.
    num_salts = 4 * _get_sql_conf(rows).numShufflePartitions()
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated_lookup = lookup.withColumn("_salt", F.explode(salt_values))
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def with_presence(rows: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's ``key`` exists in ``lookup``.

    ``lookup`` must have at most one row per key.
    """
    joined_df = lookup_join(
        rows, lookup.select(key, F.lit(True).alias(name)), key, "left"
    )
    return joined_df.select(*rows.columns, F.col(name).isNotNull().alias(name))
