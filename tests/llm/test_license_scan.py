from __future__ import annotations

import random

from skyledger.llm.license_scan import NOTICES, Notice, find_licenses
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    split_normalized_words,
    generate_text,
)


def scan_notices(spark, texts, **options) -> list[list]:
    result_df = find_licenses(documents(spark, enumerate(texts)), **options)
    return [row.notices for row in result_df.collect()]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_reports_word_and_code_point_offsets(spark):
    text = (
        "é😀 Under the\nMIT-License; CC BY-NC, but not xcc by nc or cc by ncx. cc by nc"
    )
    (hits,) = scan_notices(spark, [text])
    assert [(hit.label, hit.first_word, text[hit.start : hit.end]) for hit in hits] == [
        ("mit", 1, "Under the\nMIT-License"),
        ("cc-by-nc", 5, "CC BY-NC"),
        ("cc-by-nc", 17, "cc by nc"),
    ]
    assert {(hit.edits, hit.score) for hit in hits} == {(0, 1.0)}


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    phrase = "apache license version 2"
    rng = random.Random(0)
    texts = []
    for seed in range(150):
        # The notice is deliberately corrupted by up to four random edits.
        corrupted = list(phrase)
        for _ in range(seed % 5):
            pos = rng.randrange(len(corrupted))
            corrupted[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é", " "])
        texts.append(
            f"{generate_text(seed % 3, seed)} {''.join(corrupted)} {generate_text(seed % 2, seed)}"
        )

    for text, hits in zip(
        texts, scan_notices(spark, texts, notices=[Notice("apache-2", phrase)])
    ):
        words = split_normalized_words(text)
        spans = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        min_distance = min(edit_distance(" ".join(span), phrase) for span in spans)
        assert {hit.edits for hit in hits} == (
            {min_distance} if min_distance <= 2 else set()
        ), text
        for hit in hits:
            matched = " ".join(split_normalized_words(text[hit.start : hit.end]))
            assert edit_distance(matched, phrase) == min_distance


def test_distinguishes_similar_notices(spark):
    results = scan_notices(spark, [notice.phrase for notice in NOTICES])
    assert [[hit.label for hit in hits] for hits in results] == [
        [n.label] for n in NOTICES
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *edge_case_rows(),
        (1, "word " * 100_000 + "all rihgts reserved, al rights reserved"),
    ]
    results = find_licenses(documents(spark, rows)).collect()
    assert [row[:2] for row in results] == [
        (doc_id, len(split_normalized_words(text))) for doc_id, text in rows
    ]
    assert [(hit.first_word, hit.edits) for row in results for hit in row.notices] == [
        (100_003, 1)
    ]
    assert find_licenses(documents(spark, [])).collect() == []
