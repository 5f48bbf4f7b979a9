from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from skyledger.llm.host_rules import (
    extract_domain,
    drop_rejected,
    fit_prior,
    evaluate_documents,
)
from skyledger.storage.scratch import ScratchDir
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    table,
)


def reference_text_stats(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def host(name, n_passing: int, n_failing: int) -> list[tuple]:
    return [
        (n, generate_text(60 if n < n_passing else 5, n), name)
        for n in range(n_passing + n_failing)
    ]


def test_text_stats_match_reference_on_edge_cases(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a b",
        "c a b",
        "x\n\nx\n \n \nx \nx\r\nx",
        "<é> #1 a|b",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert row_multiset(
        evaluate_documents(documents(spark, rows)), *columns
    ) == Counter((doc_id, *reference_text_stats(text)) for doc_id, text in rows)


def test_rules_fail_just_past_their_thresholds(spark):
    phrase = generate_text(25, 1)
    cases = {
        generate_text(50, 2): [],
        generate_text(49, 2): ["too_short"],
        f"{phrase} {generate_text(50, 3)} {phrase}": [],
        f"{phrase} {generate_text(49, 3)} {phrase}": ["repetitive"],
        generate_text(60, 4) + "#" * 15: [],
        generate_text(60, 4) + "#" * 16: ["symbols"],
        " ".join(map(str, range(60))): ["digits"],
    }
    results = (
        evaluate_documents(documents(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        (failed, not failed) for failed in cases.values()
    ]


def test_rejects_host_only_with_sufficient_evidence(spark, as_if_huge):
    good_host_rows = [row for i in range(8) for row in host(f"sound{i}", 18, 2)]
    rows = [
        *good_host_rows,
        *host("spam", 4, 36),
        *host("unlucky", 1, 2),
        *host(None, 1, 39),
    ]
    docs_df = documents(spark, rows)
    by_host = {row.host: row for row in evaluate_documents(docs_df).collect()}
    assert {name for name, row in by_host.items() if row.host_rejected} == {"spam"}
    assert 0.1 < by_host["sound0"].host_rate < by_host["unlucky"].host_rate < 0.6
    assert 0.8 < by_host["spam"].host_rate < 0.9 and by_host[None].host_rate is None

    filtered_df = drop_rejected(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in rows if len(row[1]) > 100 and row[2] != "spam"]
    assert row_multiset(filtered_df, "doc_id", "text", "source") == Counter(expected)


def test_filter_does_not_materialize_or_shuffle_text(spark, monkeypatch):
    materialized_columns = set()
    original_hold = ScratchDir.hold

    def recording_hold(scratch, df, **options):
        materialized_columns.update(df.columns)
        return original_hold(scratch, df, **options)

    monkeypatch.setattr(ScratchDir, "hold", recording_hold)
    filtered_df = drop_rejected(documents(spark, host("sound", 3, 1)))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert materialized_columns == {"host", "n_docs", "n_failed"}
    assert "hashpartitioning" not in plan and plan.count("in_slices(") == 1


def test_keeps_host_no_worse_than_corpus_average(spark):
    assert drop_rejected(documents(spark, host("only", 3, 40))).count() == 3


def test_fit_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    prior = fit_prior(
        table(spark, zip(sizes, failures), n_docs="int64", n_failed="int64")
    )
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(20, rel=0.15)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://blog.example.org",
        "no url",
        None,
    ]
    docs_df = documents(spark, [(n, "text", url) for n, url in enumerate(urls)])
    results = (
        evaluate_documents(docs_df, extract_domain("source"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.host for row in results] == [
        "example.org",
        "blog.example.org",
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
    assert drop_rejected(documents(spark, [])).collect() == []
