"""Predefined reports, each applying one operator to the full corpus in a data directory.

Long values are reported as SHA-256 digests so that runs or tools can be compared row by row.
Where a report's exact columns can be expressed in SQL, the query is in ``sql/`` under its name.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_corpus_table, read_documents
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.host_rules import evaluate_documents
from skyledger.llm.jaccard import jaccard_components
from skyledger.llm.license_scan import COMMON_NOTICES, find_licenses
from skyledger.llm.mixing import plan_mix
from skyledger.llm.secret_scan import SECRET_PATTERNS, find_secrets
from skyledger.llm.substrings import remove_repeated_substrings
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.weak_labels import train_quality_model
from skyledger.storage.scratch import ScratchDir


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of the plaintext secrets, and the ``spans`` of all secrets."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda secret: secret["via"] == "")
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_kind, SECRET_PATTERNS),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    sample_counts = plan_mix(read_documents(spark, data_dir)).taken()
    return sample_counts.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact-match positions of common notices, all ``labels``, and the highest ``score``."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    common_phrases = [notice.phrase for notice in COMMON_NOTICES]
    exact_matches = F.filter(
        "notices", lambda hit: (hit["edits"] == 0) & hit["phrase"].isin(common_phrases)
    )
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches["first_word"]).alias("first_word"),
        F.array_max(exact_matches["first_word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = read_documents(spark, data_dir)
    return train_quality_model(docs).score(docs)


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``token_round_trip`` on all documents."""
    return token_round_trip(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    ``path`` defaults to a scratch directory, and ``tokenizer_dir`` to the ``TOKENIZER_DIR``
    environment variable.
    """
    path = path or ScratchDir(docs.sparkSession).path("tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    write_token_files(docs, path, tokenizer_path)
    tokens = read_token_files(docs.sparkSession, path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    kept_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    deduplicated = remove_repeated_substrings(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_digest, "longest_repeat"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, using its source as the host.

    ``base_failed`` is true if the document is too short or repetitive.
    """
    base_rules = F.array(F.lit("too_short"), F.lit("repetitive"))
    return evaluate_documents(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host_rate", "host_rejected"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return jaccard_components(read_documents(spark, data_dir))


def sql_definitions() -> dict[str, str]:
    """Return DuckDB SQL by report name, covering the implementation-independent columns."""
    sql_files = Path(__file__).parent.glob("sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}
