from __future__ import annotations

import random
from collections import Counter

import pytest

from skyledger.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    split_normalized_words,
    generate_text,
    table,
)


def benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string", words="string")


def brute_force(text, items):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    windows = {}
    for item_id, item_words in (
        (item_id, split_normalized_words(item)) for item_id, item in items
    ):
        size = min(len(item_words), 10)
        for start in range(len(item_words) - size + 1 if size else 0):
            id_str = "" if item_id is None else str(item_id)
            windows.setdefault(tuple(item_words[start : start + size]), set()).add(
                id_str
            )
    for size in set(map(len, windows)):
        for start in range(len(words) - size + 1):
            if item_ids := windows.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids)),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(gram_words=2, broadcast_bytes=0)]
)
@pytest.mark.parametrize("shortest_item", [1, 10])
def test_finds_all_shared_windows_in_repetitive_texts(
    spark, as_if_huge, winnowing, shortest_item
):
    rng = random.Random(shortest_item)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(["yes", "No,", "é"], [5, 4, 1], k=n_words))

    items = [(size, random_text(size)) for size in range(max(shortest_item, 3), 26)]
    items += [
        (30, "yes " * 12),
        (31, None),
        (32, "?!"),
        (None, items[-1][1]),
        items[-2],
    ]
    items += [(33, "ONE!")] * (shortest_item == 1)
    rows = [(i, random_text(i)) for i in range(120)] + edge_case_rows()
    rows += [
        (200, items[-1][1]),
        (201, "YES-" * 40),
        (None, "yes " * 10),
        (202, "yes " * 9),
    ]

    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), winnowing
    )
    actual = Counter(
        (
            *row[:3],
            tuple(n for span in row.hit_spans for n in range(*span)),
            tuple(row[4]),
            row[5],
        )
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force(text, items)) for doc_id, text in rows
    )


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    item = generate_text(30, 1)
    nine_gram, ten_gram = (" ".join(item.split()[5 : 5 + size]) for size in (9, 10))
    clean_rows = [*edge_case_rows(), (1, f"{generate_text(40, 2)} {nine_gram}")]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, f"{generate_text(50_000, 3)} {ten_gram.upper()}"),
            (None, item),
        ],
    )
    filtered_df = drop_contaminated(docs_df, benchmark(spark, [(0, item)]))
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (1, 1, 0, [], [], False)
