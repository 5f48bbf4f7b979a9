"""Global prefix sums that avoid sorting the whole table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.storage.scratch import materialize


def partition_by_range(
    rows: DataFrame, order_by: Sequence[str | Column], range_column: str
) -> DataFrame:
    """Range-partition and sort ``rows``, adding the partition id as ``range_column``."""
    # Use the input partition id as the last range key, so large groups of ties are still split.
    partitioned = rows.withColumn(
        range_column, F.spark_partition_id()
    ).repartitionByRange(*order_by, range_column)
    return partitioned.sortWithinPartitions(*order_by).withColumn(
        range_column, F.spark_partition_id()
    )


def compute_partition_offsets(
    rows: DataFrame, range_column: str, **values: Column
) -> DataFrame:
    """Sum ``values`` over all preceding partitions, for each partition of ``partition_by_range``.

    The result has at most one row per shuffle partition and carries a broadcast hint.
    """
    totals = rows.groupBy(range_column).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    window = Window.orderBy(range_column)
    return F.broadcast(
        totals.withColumns(
            {name: F.sum(name).over(window) - F.col(name) for name in values}
        )
    )


def with_offsets(
    rows: DataFrame, order_by: Sequence[str | Column], **values: Column
) -> DataFrame:
    """Add a column for each of ``values`` with its exclusive prefix sum in ``order_by`` order.

    Rows that tie on ``order_by`` must be identical. Each is still accumulated separately.
    """
    partitioned = materialize(partition_by_range(rows, order_by, "_range"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        name: F.col(name) + F.sum(value).over(window) - value
        for name, value in values.items()
    }
    joined = partitioned.join(
        compute_partition_offsets(partitioned, "_range", **values), "_range"
    )
    return joined.withColumns(offsets).drop("_range")
