"""Corpus-to-token-file pipeline: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the output of the previous one. All stages but the last return rows of the
``documents`` table unchanged, including any extra columns regardless of their names. Texts are
never truncated, rows are never dropped for having a null id, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import read_corpus_table, read_documents
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.host_rules import drop_rejected
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.mixing import resample_documents
from skyledger.llm.queries import token_round_trip
from skyledger.storage.scratch import ScratchDir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null and empty texts are dropped as too short. A null source is never rejected. Duplicate rows
    are either all kept or all dropped.
    """
    return drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each cluster of exact and near duplicates.

    Null ids sort last, and duplicate rows are kept once. Null and empty texts are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target weight.

    Null is treated as its own source. Null and empty texts are dropped, and duplicate rows are
    counted separately.
    """
    return resample_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return a listing of the documents they contain.

    A null or empty text is encoded as just the end-of-document token. Null ids sort last, and
    every duplicate row is written.
    """
    return token_round_trip(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    A stage's output is deleted once the next stage has written its own.
    """
    docs = read_documents(spark, sf_dir)
    input_dir = ScratchDir(spark)
    output_dir = ScratchDir(spark)
    for _, stage in STAGES:
        docs = output_dir.hold(stage(spark, docs, sf_dir))
        input_dir.clear()
        input_dir, output_dir = output_dir, input_dir
    return docs
