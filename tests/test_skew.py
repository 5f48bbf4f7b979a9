"""Test that skew-aware operators match plain joins and windows and spread hot keys across tasks."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import ordered, skew, spans
from skyledger.operators.skew import lookup_join
from skyledger.schemas import TIMESTAMP, LONG, STRING, struct
from tests.builders import create_df, collect_tuples, utc
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def rows(spark):
    rng = Random(1)
    keys = ["hot"] * 300 + [None] * 100 + [f"key {n % 70}" for n in range(200)]
    rng.shuffle(keys)
    records = (
        {"key": key, "turn": n, "value": rng.randrange(50)}
        for n, key in enumerate(keys)
    )
    return create_df(
        spark, records, struct(key=STRING, turn=LONG, value=LONG)
    ).repartition(16, "turn")


def get_max_hot_key_share(df) -> float:
    columns = df.select("key", F.spark_partition_id()).toArrow().to_pydict().values()
    hot_partition_ids = [
        partition_id for key, partition_id in zip(*columns) if key == "hot"
    ]
    return max(map(hot_partition_ids.count, set(hot_partition_ids))) / len(
        hot_partition_ids
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    labels = (
        {"key": key, "label": f"for {key}"} for key in ("hot", "key 1", "absent", None)
    )
    lookup_df = create_df(spark, labels, struct(key=STRING, label=STRING))
    assert_same_rows(
        lookup_join(rows, lookup_df, "key", how), rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark, rows):
    lookup_df = create_df(spark, [{"key": "hot"}], struct(key=STRING))
    assert (
        get_max_hot_key_share(lookup_join(rows.select("key"), lookup_df, "key")) < 0.6
    )


def test_adaptive_skew_join_skips_hot_key_sampling(
    spark, rows, change_setting, monkeypatch
):
    change_setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    change_setting("spark.sql.shuffle.partitions", "32")
    change_setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1")
    change_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100")
    change_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    monkeypatch.setattr(skew, "find_hot_keys", None)
    lookup_df = create_df(spark, [{"key": "hot"}], struct(key=STRING))
    assert get_max_hot_key_share(lookup_join(rows, lookup_df, "key")) < 0.6


def test_chunked_windows_match_plain_windows(rows):
    window = Window.partitionBy("key").orderBy("turn")
    assert_same_rows(
        ordered.with_lag(rows, ["key"], ["turn"], "value", "result"),
        rows.withColumn("result", F.lag("value").over(window)),
    )
    assert_same_rows(
        ordered.with_running_total(rows, ["key"], ["turn"], F.col("value"), "result"),
        rows.withColumn("result", F.sum("value").over(window)),
    )


def test_lag_preserves_duplicates_for_hot_and_regular_keys(rows):
    duplicated_df = rows.union(rows)
    assert_same_rows(
        ordered.with_lag(duplicated_df, ["key"], ["turn"], "value", "result"),
        duplicated_df.withColumn(
            "result", F.lag("value").over(Window.partitionBy("key").orderBy("turn"))
        ),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_chunked_dense_rank_matches_plain_dense_rank(rows, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("value"))
    assert_same_rows(
        ordered.with_dense_rank(rows, keys, F.col("value"), "rank"),
        rows.withColumn("rank", F.dense_rank().over(window)),
    )


def test_merged_spans_and_gaps_match_sweep_line_reference(spark):
    rng = Random(2)
    max_gap = timedelta(hours=1)
    base_time = utc("1969-12-29")
    starts = sorted(
        base_time + timedelta(minutes=20 * rng.randrange(600)) for _ in range(150)
    )
    input_spans = [
        (start, start + timedelta(minutes=rng.choice([0, 0, 20, 300])))
        for start in starts
    ]
    expected = []
    for start, end in input_spans:
        if expected and start - expected[-1][1] <= max_gap:
            prev_start, prev_end, count = expected.pop()
            expected.append((prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((start, end, 1))

    records = (
        {"key": "k", "start": start, "end": end, "count": 1}
        for start, end in input_spans
    )
    source_df = create_df(
        spark, records, struct(key=STRING, start=TIMESTAMP, end=TIMESTAMP, count=LONG)
    )
    merged_df = spans.merge_spans(source_df, ["key"], max_gap, {"count": F.sum})
    assert collect_tuples(merged_df.drop("key")) == expected
    expected_gaps = [
        (prev_span[1], next_span[0])
        for prev_span, next_span in zip(expected, expected[1:])
    ]
    assert (
        collect_tuples(spans.find_gaps(source_df, ["key"], max_gap).drop("key"))
        == expected_gaps
    )
