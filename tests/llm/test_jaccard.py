from __future__ import annotations

import random
from collections import Counter

import pytest

from skyledger.llm import blocked_product, buckets
from skyledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from tests.llm.corpora import (
    row_multiset,
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)

TINY_BLOCKS = {"block_rows": 8, "block_entries": 800}


def brute_force(rows, config: SimilarityConfig) -> Counter:
    size, shingle_sets = config.shingle_words, []
    for words in (split_on_whitespace(lower_ascii(text)) for _, text in rows):
        starts = range(max(len(words) - size + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + size]) for start in starts})

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        )

    neighbors = [
        {n for n, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    results = Counter()
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(neighbors[n] for n in component)) - component:
            component |= frontier
        component_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        results[
            doc_id, len(shingle_sets[i]), component_id, len(neighbors[i] - {i})
        ] += 1
    return results


def run_jaccard(spark, rows, config: SimilarityConfig) -> Counter:
    components_df = jaccard_components(documents(spark, rows), config)
    return row_multiset(
        components_df, "doc_id", "n_shingles", "component_id", "n_links"
    )


def near_duplicate_rows() -> list[tuple]:
    words = generate_text(600, 1).split()
    rng = random.Random(1)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    base = generate_text(120, 2).split()
    edited = [
        " ".join(w if rng.random() > 0.012 else f"x{n}" for w in base)
        for n in range(60)
    ]
    boilerplate = [
        f"{generate_text(85, 3)} {generate_text(n, 100 + n)}" for n in range(5, 25)
    ]
    # 100, 80 and 63 shingles: the first two match exactly at the threshold; the last falls just below.
    at_threshold = [generate_text(104, 4), generate_text(84, 4), generate_text(67, 4)]
    short = [
        "a b",
        "A \n B",
        "a b c",
        "É b",
        "é b",
        "a b c d e",
        "a b c d e f",
        "x " * 9,
        "x " * 6,
    ]
    texts = [
        *chain,
        *edited,
        *boilerplate,
        *at_threshold,
        *short,
        *[generate_text(30, 5)] * 20,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), *edge_case_rows(), (None, chain[0])]


@pytest.mark.parametrize("blocks", [{}, TINY_BLOCKS])
def test_matches_brute_force_on_chains_clusters_boilerplate_and_edge_cases(
    spark, request, monkeypatch, blocks
):
    if blocks:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(buckets, "_MOST_ENTRIES", 5000)
    rows = near_duplicate_rows()
    config = SimilarityConfig(**blocks)
    assert run_jaccard(spark, rows, config) == brute_force(rows, config)


def test_pruning_has_no_false_negatives_on_random_sets(spark):
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrst"
    rows = [(n, " ".join(rng.sample(letters, rng.randint(1, 9)))) for n in range(200)]
    config = SimilarityConfig(shingle_words=1, percent=60, **TINY_BLOCKS)
    assert run_jaccard(spark, rows, config) == brute_force(rows, config)


def test_links_near_duplicate_cluster_without_tile_multiplication(spark, monkeypatch):
    def fail_if_called(tile, percent):
        raise AssertionError("no tile should be needed")

    monkeypatch.setattr(blocked_product, "multiply_tile", fail_if_called)
    words = generate_text(150, 1).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"x{n}", *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    assert run_jaccard(spark, rows, SimilarityConfig()) == Counter(
        (n, 146, 0, 2999) for n in range(3000)
    )


def test_keeps_one_row_per_component(spark):
    text = generate_text(100, 1)
    duplicates = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (4, text.upper()),
        (None, text),
    ]
    docs_df = documents(spark, [*duplicates, *edge_case_rows()])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        {duplicates[1], *edge_case_rows()}
    )


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
