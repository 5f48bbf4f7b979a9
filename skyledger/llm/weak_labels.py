"""A weakly supervised quality classifier (data programming, Ratner et al. 2016).

Heuristic labellers (labelling functions) vote on each document or abstain. Expectation-maximisation
estimates each labeller's accuracy from their agreement. The posterior labels then train a logistic
regression on hashed features, which also scores documents where the labellers abstain or disagree.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import runs, splitmix64
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.text_stats import compute_stats, text_stats
from skyledger.llm.words import TokenizedTexts, as_bytes, apply_text_udf
from skyledger.storage.scratch import ScratchDir

_FEATURE_BITS = 16
_MAX_LABELLERS = 12
_SHARD_BYTES = 4 << 20
# Prior on labeller accuracy, as pseudo-counts: nine correct votes out of ten.
_PRIOR_RIGHT, _PRIOR_VOTES = 9, 10
_STEPS = 120
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_PENALTY = 1e-4

# (numerator, denominator) pairs whose log2-binned ratios are features, alongside words and word shapes.
_RATIO_FEATURES = (
    ("n_repeat_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_sentence_marks", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
)


def default_labellers() -> dict[str, Column]:
    """Return the default labellers over ``text_stats`` fields: 1 for good, -1 for bad, 0 to abstain."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(numerator, denominator)

    def vote(good: Column = F.lit(False), bad: Column = F.lit(False)) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    repeat_ratio = ratio("n_repeat_words", "n_words")
    symbol_ratio = ratio("n_symbols", "n_words")
    punct_ratio = ratio("n_sentence_marks", "n_words")
    word_length = ratio("word_chars", "n_words")
    capital_ratio = ratio("n_capitals", "word_chars")
    dup_line_ratio = ratio("n_dup_lines", "n_lines")
    symbol_digit_ratio = F.try_divide(
        F.col("n_symbols") + F.col("n_digits"), F.col("word_chars")
    )
    is_clean = (repeat_ratio < 0.3) & (symbol_ratio < 0.05)
    return {
        "length": vote(
            good=is_clean & (F.col("n_words") >= 100), bad=F.col("n_words") < 3
        ),
        "sentences": vote(
            good=is_clean & punct_ratio.between(0.03, 0.3), bad=punct_ratio > 0.6
        ),
        "word_length": vote(
            good=is_clean & word_length.between(4, 6.5), bad=word_length > 7.5
        ),
        "capitals": vote(
            good=is_clean & capital_ratio.between(0.005, 0.1), bad=capital_ratio > 0.35
        ),
        "repeated_words": vote(bad=ratio("n_echo_words", "n_words") > 0.3),
        "repeated_phrases": vote(bad=repeat_ratio > 0.5),
        "repeated_lines": vote(bad=dup_line_ratio > 0.4),
        "symbols": vote(bad=symbol_ratio > 0.1),
        "clutter": vote(bad=symbol_digit_ratio > 0.1),
    }


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[str, float]

    def posterior(self, labellers: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a document is good, given the labellers' votes."""
        evidence = sum(
            labellers[name] * _logit(accuracy)
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-_logit(self.good_share) - evidence))


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier and the ``label_model`` that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``kept`` per row. Texts with no words score 0.

        Null text is treated as empty, and ``threshold`` is inclusive. Duplicate rows and null ids
        are scored like any other row. Long texts are not truncated, other columns are ignored, and
        empty input returns no rows.
        """
        weights = self.weights

        def score_batch(texts: pa.Array) -> np.ndarray:
            features = _HashedFeatures.of(texts)
            return _sigmoid(features.times(weights)) * features.has_words

        score = apply_text_udf(score_batch, pa.float64(), text_or_empty()).alias(
            "score"
        )
        return docs.select("doc_id", score).withColumn(
            "kept", F.col("score") >= threshold
        )


def fit_label_model(stats: DataFrame, labellers: Mapping[str, Column]) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all rows of ``stats``.

    The count of each vote pattern is a sufficient statistic, so only those counts are collected to
    the driver. There are at most ``3 ** len(labellers)`` patterns.
    """
    if len(labellers) > _MAX_LABELLERS:
        raise ValueError(
            f"at most {_MAX_LABELLERS} labellers keep the vote patterns few"
        )
    patterns = stats.groupBy(
        *(vote.alias(name) for name, vote in labellers.items())
    ).count()
    table = np.array(sorted(patterns.collect()), float).reshape(-1, len(labellers) + 1)
    votes, counts = table[:, :-1], table[:, -1]

    prior = 0.5
    accuracies = np.full(len(labellers), _PRIOR_RIGHT / _PRIOR_VOTES)
    delta = 1.0
    while delta > 1e-9:
        p_good = _sigmoid(_logit(prior) + votes @ np.log(accuracies / (1 - accuracies)))
        expected_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        new_accuracies = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        new_prior = float(counts @ p_good + 1) / float(counts.sum() + 2)
        delta = np.abs(new_accuracies - accuracies).max() + abs(new_prior - prior)
        prior, accuracies = new_prior, new_accuracies
    return LabelModel(prior, dict(zip(labellers, accuracies.tolist())))


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    train_rows: int = 30_000,
) -> QualityModel:
    """Fit the label model on all ``docs``, and the classifier on up to about ``train_rows`` of them.

    The sample is selected by text hash and deduplicated. It is partitioned into shards of a few
    megabytes, one model is fitted per shard, and the weights are averaged. With no training
    documents all weights are zero, so the classifier predicts 0.5.
    """
    labellers = labellers or default_labellers()
    texts = docs.select(text_or_empty().alias("text"))
    label_model = fit_label_model(_with_stats(texts), labellers)

    sample_key = F.pmod(F.xxhash64("text"), F.lit(max(texts.count(), 1)))
    sample = _with_stats(texts.filter(sample_key < train_rows).distinct())
    with ScratchDir(docs.sparkSession) as scratch:
        label = label_model.posterior(labellers).alias("label")
        sample = scratch.hold(sample.select("text", label))
        n_rows, n_bytes = sample.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        shard = F.pmod(F.hash("text"), F.lit(math.ceil((n_bytes or 1) / _SHARD_BYTES)))
        weight_sums = (
            sample.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(_fit_shard, "feature long, weighted double")
            .groupBy("feature")
            .agg(
                F.sum(F.col("weighted").cast("decimal(30, 12)"))
                .cast("double")
                .alias("sum")
            )
            .toArrow()
        )
    weights = np.zeros(1 << _FEATURE_BITS)
    weights[weight_sums["feature"].to_numpy()] = weight_sums["sum"].to_numpy() / max(
        n_rows, 1
    )
    return QualityModel(label_model, weights)


@dataclass(frozen=True)
class _HashedFeatures:
    """A sparse matrix of texts by hashed features, in COO format (``rows``, ``columns``, ``values``)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    has_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _HashedFeatures:
        encoded = as_bytes(texts)
        words = TokenizedTexts(encoded)
        stats = compute_stats(encoded, words)
        text_indices = np.arange(len(encoded))
        # A word's shape combines the class of its first byte, its last byte unless a letter, and its length.
        first_byte = words.data[words.starts]
        last_byte = words.data[words.starts + words.sizes - 1]
        suffix = np.where(
            (last_byte < 0x41) | (last_byte == 0x7C), last_byte, 0
        ).astype(np.int64)
        shapes = splitmix64(
            np.minimum(words.sizes, 12) << 16 | suffix << 8 | first_byte >> 5
        )

        coo_parts = [(text_indices, np.zeros_like(text_indices), np.ones(len(encoded)))]
        row_offsets = words.texts() << _FEATURE_BITS
        for hashes in (words.hashes, shapes):
            flat_indices = np.sort(
                row_offsets | (hashes >> 64 - _FEATURE_BITS).view(np.int64)
            )
            starts, counts = runs(flat_indices)
            rows, columns = np.divmod(flat_indices[starts], 1 << _FEATURE_BITS)
            coo_parts.append((rows, columns, np.sqrt(counts / words.counts[rows])))
        for index, (numerator, denominator) in enumerate(_RATIO_FEATURES):
            bins = np.frexp(
                stats[numerator] / np.maximum(stats[denominator], 1) + 1 / 256
            )[1]
            columns = splitmix64(bins - 1000 * (index + 1)) >> 64 - _FEATURE_BITS
            coo_parts.append(
                (text_indices, columns.view(np.int64), np.ones(len(encoded)))
            )
        return cls(*map(np.concatenate, zip(*coo_parts)), words.counts > 0)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], 1 << _FEATURE_BITS
        )


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit a logistic regression on soft labels and return its weights scaled by the shard's row count."""
    shard = shard.sort_by("text")
    features = _HashedFeatures.of(shard["text"])
    labels = shard["label"].to_numpy()
    weights, velocity = np.zeros((2, 1 << _FEATURE_BITS))
    for _ in range(_STEPS):
        errors = _sigmoid(features.times(weights + _MOMENTUM * velocity)) - labels
        gradient = features.transposed_times(errors / len(labels)) + _PENALTY * weights
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * gradient
        weights += velocity
    nonzero = np.flatnonzero(weights)
    return pa.table({"feature": nonzero, "weighted": weights[nonzero] * len(labels)})


def _with_stats(texts: DataFrame) -> DataFrame:
    return texts.select("text", text_stats(F.col("text")).alias("stats")).select(
        "text", "stats.*"
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
