"""Test that a Bloom filter split keeps all rows and has no false negatives, even when saturated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators import sieve
from skyledger.storage.scratch import ScratchDir
from tests.builders import collect_tuples


@pytest.mark.parametrize(
    ("keys", "most_blocks", "fewest_spared"),
    [(0, 100, 4000), (500, 100, 2700), (500, 1, 0)],
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, keys, most_blocks, fewest_spared
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", most_blocks)
    df = spark.range(4000).select(F.nullif(F.col("id") % 2000, F.lit(1999)).alias("id"))
    with ScratchDir(spark) as scratch:
        candidates_df, unmatched_df = sieve.split_by_bloom_filter(
            df, spark.range(keys), "id", scratch
        )
        assert collect_tuples(candidates_df.union(unmatched_df)) == collect_tuples(df)
        assert unmatched_df.filter(F.col("id") < keys).isEmpty()
        assert unmatched_df.count() >= fewest_spared
