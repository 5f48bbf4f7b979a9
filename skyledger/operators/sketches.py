"""Approximate statistics from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.values import finite_or_null
from skyledger.operators.star import StarSchema
from skyledger.schemas import MEASURES

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def measure_percentiles(
    star: StarSchema, by: Sequence[str] = ("country",), rank_error: float = 0.0005
) -> DataFrame:
    """Return approximate ``QUANTILES`` and the exact ``readings`` count per group and measure."""
    probabilities = list(QUANTILES.values())
    accuracy = round(1 / rank_error)
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(finite_or_null(name)).alias("readings"),
            F.percentile_approx(finite_or_null(name), probabilities, accuracy).alias(
                "quantiles"
            ),
        )
        for name in MEASURES
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        star.with_cities(*by)
        .groupBy(*by)
        .agg(F.array(*summaries).alias("measures"))
        .select(*by, F.inline("measures"))
        .filter(F.col("readings") > 0)
        .select(*by, "measure", "readings", *quantiles)
    )


def distinct_keys_by_day(staged: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct keys, cities and cumulative keys for each fetch date.

    The default HyperLogLog sketch uses at most 16 KB and has a standard error below 1%.
    """

    def build_sketch(column: str) -> Column:
        return F.hll_sketch_agg(F.nullif(F.col(column), F.lit("")), sketch_bits)

    daily_df = staged.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("row_count"),
        build_sketch("metric_id").alias("keys"),
        build_sketch("city_id").alias("cities"),
    )
    # Only one row per date remains, so the window needs no partitioning.
    cumulative_keys = F.hll_union_agg("keys").over(Window.orderBy("fetch_date"))
    return daily_df.select(
        "fetch_date",
        "row_count",
        F.hll_sketch_estimate("keys").alias("distinct_keys"),
        F.hll_sketch_estimate("cities").alias("distinct_cities"),
        F.hll_sketch_estimate(cumulative_keys).alias("keys_to_date"),
    )
