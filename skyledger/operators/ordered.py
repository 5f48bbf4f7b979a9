"""Skew-tolerant window functions.

A standard window sorts each group in a single task. These operators do the same for regular
groups, but range-partition hot keys into ordered chunks, process the chunks in parallel, and
carry one summary row from each chunk forward to subsequent chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import find_hot_keys, lookup_join
from skyledger.storage.scratch import materialize


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    name: str,
) -> DataFrame:
    """Add ``name`` with the previous row's ``column`` in each group, or null for the first row.

    ``column`` must be non-null. Rows that tie on ``order_by`` must be duplicates; all are kept.
    """
    regular_rows, chunks = _split_hot_groups(rows, keys, order_by)
    result = regular_rows.withColumn(
        name, F.lag(column).over(_ordered_window(keys, order_by))
    )
    if chunks is None:
        return result
    carry_values = (
        chunks.groupBy(*keys, "_chunk")
        .agg(F.max_by(column, F.struct(*order_by)).alias("_carry"))
        .withColumn("_carry", F.lag("_carry").over(_ordered_window(keys, ["_chunk"])))
    )
    chunk_lag = F.lag(column).over(_ordered_window([*keys, "_chunk"], order_by))
    hot_rows = _join_carry_values(
        chunks.withColumn(name, chunk_lag), carry_values, keys
    )
    return result.unionByName(
        hot_rows.select(*rows.columns, F.coalesce(name, "_carry").alias(name))
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` with the running sum of ``amount`` per group. ``order_by`` must have no ties."""

    def running_sum(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[str | Column]
    ) -> Column:
        return F.sum(value).over(
            _ordered_window(partition_cols, sort_cols).rowsBetween(
                Window.unboundedPreceding, 0
            )
        )

    regular_rows, chunks = _split_hot_groups(rows, keys, order_by)
    result = regular_rows.withColumn(name, running_sum(amount, keys, order_by))
    if chunks is None:
        return result
    carry_values = (
        chunks.groupBy(*keys, "_chunk")
        .agg(F.sum(amount).alias("_carry"))
        .withColumn(
            "_carry", running_sum(F.col("_carry"), keys, ["_chunk"]) - F.col("_carry")
        )
    )
    chunk_running_sum = running_sum(amount, [*keys, "_chunk"], order_by)
    hot_rows = _join_carry_values(
        chunks.withColumn(name, chunk_running_sum), carry_values, keys
    )
    total = F.col(name) + F.col("_carry")
    return result.unionByName(hot_rows.select(*rows.columns, total.alias(name)))


def with_dense_rank(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``name`` with the descending dense rank of ``value`` per group; nulls get a null rank."""
    rows = materialize(rows.withColumn("_value", value))
    distinct_values = (
        rows.filter(F.col("_value").isNotNull()).select(*keys, "_value").distinct()
    )
    ranks = with_running_total(
        distinct_values, keys, [F.desc("_value")], F.lit(1), name
    )
    # Struct fields compare null-safely, so groups with a null key also match in the join.
    join_key = F.struct(*keys, "_value").alias("_place")
    ranked = lookup_join(
        rows.select("*", join_key), ranks.select(join_key, name), "_place", "left"
    )
    return ranked.drop("_place", "_value")


def _ordered_window(keys: Sequence[str], order_by: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order_by)


def _split_hot_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular and hot-key rows, giving the latter a ``_chunk`` id in sort order."""
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return rows, None
    partitioned = rows.filter(is_hot).repartitionByRange(*keys, *order_by)
    # Range bounds are sampled, so materialize the chunks to keep them stable across both uses.
    return rows.filter(~is_hot), materialize(
        partitioned.withColumn("_chunk", F.spark_partition_id())
    )


def _join_carry_values(
    chunks: DataFrame, carry_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: chunks are ranges, so the row count is at most partitions plus hot keys.
    join_keys = [*keys, "_chunk"]
    summaries = carry_values.select(
        *(F.col(name).alias(f"_of{name}") for name in join_keys), "_carry"
    )
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_of{name}")) for name in join_keys)
    )
    return chunks.join(F.broadcast(summaries), join_condition)
