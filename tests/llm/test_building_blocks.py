from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.arrays import ColumnCodec, splitmix64, stable_argsort
from skyledger.llm.buckets import Buckets
from skyledger.llm.offsets import with_offsets
from skyledger.llm.words import TokenizedTexts, split_batches
from tests.llm.corpora import row_multiset, table

property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_matches_numpy(numbers):
    keys = np.array(numbers, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@property_test_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_column_codec_round_trips(numbers):
    codec = ColumnCodec()
    for dtype in (np.int64, np.uint64, np.int32, np.uint8):
        column = np.array(numbers).astype(dtype)
        assert codec.unpack(codec.pack(column), dtype).tolist() == column.tolist()


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b" ", b"\n", b"a", b"\0", b"abcdefgh"])), min_size=1
    )
)
def test_window_hashes_match_iff_words_match(fragment_lists):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    expected = [
        (text_index, start, tuple(words[start : start + 3]))
        for text_index, words in enumerate(map(bytes.split, texts))
        for start in range(max(len(words) - 2, bool(words)))
    ]
    windows = TokenizedTexts(texts).windows(3, keep_short=True)
    assert list(zip(windows.texts, windows.positions)) == [
        window[:2] for window in expected
    ]
    ngrams = [window[2] for window in expected]
    assert (
        len(set(zip(windows.hashes, ngrams)))
        == len(set(ngrams))
        == len(set(windows.hashes))
    )


def test_splits_batches_by_text_size():
    batch = pa.record_batch({"text": ["x" * (2 << 20)] * 5})
    assert [chunk.num_rows for chunk in split_batches([batch])] == [2, 1, 2]


def test_routes_entries_to_buckets_across_multiple_shuffles(spark):
    buckets = Buckets(
        23, {"value": np.int64}, lambda e: splitmix64(e["value"]), fan_out=3
    )
    packed_tables = [
        buckets.pack({"value": np.arange(start, 500)}) for start in (0, 100, 200)
    ]
    assert max(packed.num_rows for packed in packed_tables) <= 3

    def count_values(entries):
        return pa.table(np.unique(entries["value"], return_counts=True), ["value", "n"])

    packed_df = spark.createDataFrame(pa.concat_tables(packed_tables))
    counts_df = buckets.apply(packed_df, count_values, "value long, n long")
    assert row_multiset(counts_df, "value", "n") == {
        (v, min(v // 100 + 1, 3)): 1 for v in range(500)
    }


def test_offsets_accumulate_across_ranges_and_ties(spark, as_if_huge):
    values = [7] * 30 + list(range(40))
    df = table(spark, zip(values), value="int64")
    offsets_df = with_offsets(
        df, [F.desc("value")], rank=F.lit(1), before=F.col("value")
    )
    sorted_values = sorted(values, reverse=True)
    expected = [
        (rank, value, sum(sorted_values[:rank]))
        for rank, value in enumerate(sorted_values)
    ]
    assert sorted(row_multiset(offsets_df, "rank", "value", "before")) == expected
