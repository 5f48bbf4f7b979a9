"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its remaining documents are rejected too. A raw
failure rate would reject a host based on a single bad page, so each rate is shrunk towards the
corpus-wide rate using a beta prior fitted across all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty, row_struct
from skyledger.llm.text_stats import STAT_NAMES, text_stats
from skyledger.operators.skew import lookup_join
from skyledger.storage.scratch import materialize

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value equal to its threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_digit_percent: int = 50
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0

    def failures(self) -> Column:
        """Return the names of the rules that a row of ``text_stats`` fails."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        violations = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "digits": 100 * F.col("n_digits") > self.max_digit_percent * n_chars,
        }
        return F.array_compact(
            F.array(*(F.when(cond, name) for name, cond in violations.items()))
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on failure rates, given by its ``mean`` and ``strength`` (document pseudo-count)."""

    mean: float
    strength: float


def extract_domain(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_stats``, ``failed_rules``, the host verdict and ``kept`` per row.

    A document is kept if it passes every rule and its ``host`` is not rejected. An empty text fails
    as too short. A document with a null host is evaluated on the rules alone and has a null
    ``host_rate``. Every row counts towards its host's rate, including duplicates.

    A null text is treated as empty, and null ids are preserved. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    checked = materialize(_check_documents(docs, F.col("doc_id"), host, rules))
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return lookup_join(
        checked, _compute_host_verdicts(checked, rules), "host", "left"
    ).select(
        *("doc_id", *STAT_NAMES, "failed_rules", "host", "host_rate"),
        is_rejected.alias("host_rejected"),
        (~_has_failed() & ~is_rejected).alias("kept"),
    )


def drop_rejected(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` marks as kept.

    Text statistics are computed twice, once for the host rates and once for the document filter, to
    avoid materializing the corpus.
    """
    checked = _check_documents(docs, row_struct(), host, rules)
    rejected_hosts = materialize(
        _compute_host_verdicts(checked, rules).filter("host_rejected").select("host")
    )
    passed = checked.filter(~_has_failed())
    return lookup_join(
        passed, rejected_hosts, "host", "left_anti", drawn_from=checked
    ).select("row.*")


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a prior to per-host ``(n_docs, n_failed)`` using the beta-binomial method of moments.

    The more overdispersed the host failure rates are, the weaker the prior.
    """
    n_docs = F.col("n_docs").cast("double")
    n_failed = F.col("n_failed").cast("double")
    sums = (
        F.sum(term)
        for term in (n_docs, n_failed, n_docs * n_docs, n_failed * n_failed / n_docs)
    )
    n_hosts, total_docs, total_failed, sum_sq_docs, weighted_sq_rates = hosts.agg(
        F.count("*"), *sums
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, _STRONGEST_PRIOR)
    mean = total_failed / total_docs
    excess_variance = (
        weighted_sq_rates - total_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    max_excess_variance = (
        mean * (1 - mean) * (total_docs - sum_sq_docs / total_docs - (n_hosts - 1))
    )
    if excess_variance <= 0 or max_excess_variance <= 0:
        return BetaPrior(mean, _STRONGEST_PRIOR)
    strength = max_excess_variance / excess_variance - 1
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def evaluate_hosts(hosts: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute ``(host, host_rate, host_rejected)`` from ``(host, n_docs, n_failed)``.

    ``host_rate`` is the posterior mean failure rate. A host is rejected if that exceeds both
    ``max_host_failure_rate`` and the corpus-wide rate by more than ``host_margin_deviations``
    posterior standard deviations.
    """
    prior = fit_prior(hosts)
    posterior_strength = F.col("n_docs") + prior.strength
    rate = (F.col("n_failed") + prior.mean * prior.strength) / posterior_strength
    margin = rules.host_margin_deviations * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = rate - margin > max(rules.max_host_failure_rate, prior.mean)
    return hosts.select(
        "host", rate.alias("host_rate"), is_rejected.alias("host_rejected")
    )


def _check_documents(
    docs: DataFrame, passthrough: Column, host: Column | str, rules: QualityRules
) -> DataFrame:
    host = F.col(host) if isinstance(host, str) else host
    doc_stats = docs.select(
        passthrough, host.alias("host"), text_stats(text_or_empty()).alias("stats")
    )
    doc_stats = doc_stats.select("*", "stats.*").drop("stats")
    return doc_stats.withColumn("failed_rules", rules.failures())


def _has_failed() -> Column:
    return F.size("failed_rules") > 0


def _compute_host_verdicts(checked: DataFrame, rules: QualityRules) -> DataFrame:
    hosts = materialize(
        checked.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if(_has_failed()).alias("n_failed"))
    )
    return evaluate_hosts(hosts, rules)
