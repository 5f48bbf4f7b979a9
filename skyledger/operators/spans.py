"""Gaps-and-islands operations on time spans.

Rows are first aggregated to one per group and time bucket, where the bucket width is the maximum
allowed gap. A longer gap cannot occur within a bucket, and the input to the window function is
bounded by the time range rather than by the number of rows in the group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import micros_between

SpanAggregates = Mapping[str, Callable[[str], Column]]


def find_gaps(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Find gaps longer than ``max_gap`` between spans with ``start`` and ``end`` columns.

    Returns ``keys``, ``last_before`` and ``first_after``.
    """
    return (
        _slots(spans, keys, max_gap, {})
        .filter("follows_gap")
        .select(*keys, "last_before", F.col("start").alias("first_after"))
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregates: SpanAggregates,
) -> DataFrame:
    """Merge spans (``start`` to ``end``) that overlap or are at most ``max_gap`` apart.

    ``aggregates`` maps additional columns to their aggregate function: sum, min or max.
    """
    span_id = F.count_if("follows_gap").over(Window.partitionBy(*keys).orderBy("start"))
    numbered_df = _slots(spans, keys, max_gap, aggregates).withColumn("span", span_id)
    return _aggregate_spans(numbered_df, [*keys, "span"], aggregates).drop("span")


def _slots(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregates: SpanAggregates,
) -> DataFrame:
    max_gap_micros = max_gap // timedelta(microseconds=1)
    bucket_start = F.unix_micros("start") - F.pmod(
        F.unix_micros("start"), F.lit(max_gap_micros)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _aggregate_spans(
            spans.withColumn("slot", bucket_start), [*keys, "slot"], aggregates
        )
        .withColumn("last_before", F.max("end").over(preceding_window))
        .withColumn(
            "follows_gap", micros_between("last_before", "start") > max_gap_micros
        )
    )


def _aggregate_spans(
    spans: DataFrame, keys: Sequence[str], aggregates: SpanAggregates
) -> DataFrame:
    agg_funcs = {"start": F.min, "end": F.max, **aggregates}
    return spans.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
