from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_corpus_table, read_documents
from skyledger.llm.weak_labels import fit_label_model, train_quality_model
from tests.llm.corpora import documents, edge_case_rows, split_on_whitespace, table


@pytest.fixture(scope="module")
def halves(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    return docs_df.filter("doc_id % 2 = 0"), docs_df.filter("doc_id % 2 = 1")


@pytest.fixture(scope="module")
def model(halves):
    return train_quality_model(halves[0])


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.8, "c": 0.7, "d": 0.5}
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    is_correct = (
        rng.random((4, len(true_labels))) < np.array([*accuracies.values()])[:, None]
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.7
    )
    votes_df = table(spark, zip(*votes), **dict.fromkeys(accuracies, "int64"))
    label_model = fit_label_model(votes_df, {name: F.col(name) for name in accuracies})
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)


def test_held_out_predictions_agree_with_ground_truth(spark, sample_dir, halves, model):
    scored_df = model.score(halves[1]).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.1


def test_training_is_independent_of_partitioning(halves, model):
    assert np.array_equal(
        train_quality_model(halves[0].repartition(3)).weights, model.weights
    )


def test_scores_edge_case_rows_and_assigns_zero_to_blank_text(spark, model):
    rows = edge_case_rows()
    for scorer in (model, train_quality_model(documents(spark, rows), train_rows=8)):
        results = scorer.score(documents(spark, rows)).collect()
        assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
        assert all(
            0 <= row.score <= bool(split_on_whitespace(text))
            for row, (_, text) in zip(results, rows)
        )


def test_model_trained_on_empty_input_returns_neutral_score(spark):
    untrained_model = train_quality_model(documents(spark, []))
    assert untrained_model.score(documents(spark, [])).collect() == []
    assert untrained_model.score(documents(spark, [(1, "text")])).first().score == 0.5
