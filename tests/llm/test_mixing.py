from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import MixConfig, plan_mix, resample_documents
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    split_on_whitespace,
)

# Sources are in code point order, so their weights are 3, 1, 2 and 3. The total budget is 4,500 words.
SIZES = {"B": 100, "a": 1500, "é": 600, None: 800}
# "B" hits the epoch cap first; redistributing its excess also caps the null source and "é".
TARGETS = {"B": 200, "a": 1500, "é": 1200, None: 1600}
ROWS = [
    (100 * source_index + doc_index, "word " * 25, source)
    for source_index, (source, size) in enumerate(SIZES.items())
    for doc_index in range(size // 25)
]
COARSE_RECIPE = MixConfig(
    volume=1.0, max_block_words=30, min_blocks_per_source=1, blocks_per_shard=16
)


@pytest.fixture(scope="module")
def coarse_mix(spark):
    return plan_mix(documents(spark, ROWS), COARSE_RECIPE)


def test_caps_targets_at_two_epochs_and_redistributes_excess(spark):
    sampled_df = plan_mix(documents(spark, ROWS)).taken()
    sources_df = sampled_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("taken")
    )
    assert {row[0]: row[1:] for row in sources_df.collect()} == {
        source: (
            size,
            pytest.approx(TARGETS[source]),
            TARGETS[source],
            25 if source == "a" else 50,
        )
        for source, size in SIZES.items()
    }


def test_block_allocation_matches_sequential_sainte_lague(coarse_mix):
    targets = dict(row_multiset(coarse_mix.documents, "source", "target").keys())
    assert targets == pytest.approx(
        {"B": 200, "a": 2800 / 6, "é": 2800 / 3, None: 1400}
    )
    block_counts, expected_sources = Counter(), []
    for _ in range(100):
        expected_sources.append(
            max(
                SIZES,
                key=lambda source: targets[source] / (2 * block_counts[source] + 1),
            )
        )
        block_counts[expected_sources[-1]] += 1
    assert [
        row.source for row in coarse_mix.seats.orderBy("shard", "slot").collect()
    ] == expected_sources
    quotas = {(shard, source): n for shard, source, n in coarse_mix.quotas().collect()}
    assert quotas == Counter(
        (block_index // 16, source)
        for block_index, source in enumerate(expected_sources)
    )


def test_fills_blocks_without_reusing_words_within_an_epoch(coarse_mix):
    block_sizes, word_usage = Counter(), Counter()
    for shard, slot, doc_index, _, epoch, start, size in coarse_mix.pieces().collect():
        block_sizes[shard, slot] += size
        word_usage.update(
            (doc_index, epoch, word) for word in range(start, start + size)
        )
    # Only the last block of the exhausted source is partially filled.
    assert Counter(block_sizes.values()) == {30: 99, 20: 1}
    assert set(word_usage.values()) == {1} and {word for *_, word in word_usage} == set(
        range(25)
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, coarse_mix, as_if_huge
):
    docs_df = documents(spark, reversed(ROWS)).repartition(3)
    baseline = row_multiset(coarse_mix.taken(), "key.doc_id", "taken")
    assert (
        row_multiset(plan_mix(docs_df, COARSE_RECIPE).taken(), "key.doc_id", "taken")
        == baseline
    )
    assert (
        row_multiset(
            plan_mix(docs_df, replace(COARSE_RECIPE, seed=1)).taken(),
            "key.doc_id",
            "taken",
        )
        != baseline
    )


def test_resampling_repeats_whole_edge_case_rows(spark):
    docs_df = documents(spark, edge_case_rows())
    resampled_df = resample_documents(docs_df, MixConfig(volume=5))
    assert resampled_df.columns == docs_df.columns
    non_blank_rows = [row for row in edge_case_rows() if split_on_whitespace(row[1])]
    assert row_multiset(resampled_df, "doc_id", "text") == Counter(2 * non_blank_rows)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    sampled_df = plan_mix(documents(spark, rows)).taken()
    assert row_multiset(sampled_df, "size", "target", "taken") == Counter(
        [(0, 0.0, 0)] * len(rows)
    )
