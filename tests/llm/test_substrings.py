from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import buckets, substrings
from skyledger.llm.substrings import remove_repeated_substrings
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)


def brute_force(rows, window: int) -> Counter:
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    words = {row: split_on_whitespace(row[1]) for row in distinct_rows}

    def hash_windows(row, size):
        return [
            hash(tuple(words[row][start : start + size]))
            for start in range(len(words[row]) - size + 1)
        ]

    seen = set()
    removed = {row: set() for row in distinct_rows}
    for row in distinct_rows:
        for start, window_hash in enumerate(hash_windows(row, window)):
            removed[row].update(
                range(start, start + window) if window_hash in seen else ()
            )
            seen.add(window_hash)

    longest_repeat, size, candidates = (
        dict.fromkeys(distinct_rows, 0),
        window,
        distinct_rows,
    )
    while candidates:
        counts = Counter(
            window_hash for row in candidates for window_hash in hash_windows(row, size)
        )
        candidates = [
            row
            for row in candidates
            if any(counts[h] > 1 for h in hash_windows(row, size))
        ]
        longest_repeat.update(dict.fromkeys(candidates, size))
        size *= 2

    def build_expected_row(row):
        kept_words = [
            word for pos, word in enumerate(words[row]) if pos not in removed[row]
        ]
        return (
            row[0],
            len(words[row]),
            len(removed[row]),
            " ".join(kept_words),
            longest_repeat[row],
        )

    return Counter(map(build_expected_row, rows))


def run_substring_dedup(spark, rows, **options) -> Counter:
    deduped_df = remove_repeated_substrings(documents(spark, rows), **options)
    return row_multiset(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text", "longest_repeat"
    )


def test_matches_brute_force_on_duplicates_overlaps_self_repeats_and_edge_cases(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(buckets, "_MOST_ENTRIES", 500)
    passage = generate_text(45, 1).split()
    rows = [
        (None, " ".join(passage)),
        (7, "\n".join(passage)),
        (-3, f"{generate_text(5, 2)} {' '.join(passage[10:35])} {generate_text(5, 3)}"),
        (8, f"{generate_text(30, 4)} {' '.join(passage[:19])}"),
        (
            9,
            f"{' '.join(passage[:20])} {generate_text(1, 5)} {' '.join(passage[21:41])}",
        ),
        (10, " ".join(passage).upper()),
        (11, "again " * 100),
        (12, " ".join(passage[:10] + passage[20:30])),
        *edge_case_rows(),
    ]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 20)


@pytest.mark.parametrize("window", [7, 12])
def test_matches_brute_force_on_repetitive_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n * 7 % 30, " ".join(rng.choices("ab", k=2 * n))) for n in range(30)]
    assert run_substring_dedup(spark, rows, window_words=window) == brute_force(
        rows, window
    )


def test_window_size_limit_only_caps_longest_repeat(spark):
    text = generate_text(100, 1)
    deduped_df = remove_repeated_substrings(
        documents(spark, [(1, text), (2, f"x {text} y")]), longest_window=20
    )
    assert sorted(map(tuple, deduped_df.collect())) == [
        (1, 100, 0, text, [], 20),
        (2, 102, 100, "x y", [(1, 101)], 20),
    ]


def test_each_shuffle_moves_under_half_of_windows_when_all_repeat(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_MOST_ENTRIES", 300)
    shuffle_sizes = []
    original_apply = buckets.Buckets.apply

    def recording_apply(self, df, *args):
        shuffle_sizes.append(
            sum(row.n_entries for row in df.select("n_entries").collect())
        )
        return original_apply(self, df, *args)

    monkeypatch.setattr(buckets.Buckets, "apply", recording_apply)
    rows = [(n, generate_text(39, n % 60)) for n in range(120)]
    assert run_substring_dedup(spark, rows, longest_window=20) == brute_force(rows, 20)
    assert max(shuffle_sizes) < 120 * 35 / 2


def test_hot_window_is_routed_to_its_bucket_once_per_task():
    zeros = np.zeros(1000)
    windows = {
        "name": zeros + 42,
        "doc": np.arange(1000),
        "variant": zeros,
        "at": zeros,
    }
    routing_keys = substrings._resolve_and_route(substrings._init_window_state(windows))
    assert routing_keys[0] == 42 and len(set(routing_keys)) == 1000


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert run_substring_dedup(spark, []) == Counter()
    assert run_substring_dedup(spark, [(1, "a  b"), (2, None)]) == brute_force(
        [(1, "a  b"), (2, None)], 20
    )
