"""Corpus table readers and column expressions for identifying rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.skew import spread_documents
from skyledger.sources.datasets import table_path

# Two tokenization patterns: words delimited by ASCII whitespace, and words delimited by any ASCII
# character other than a digit or lowercase letter.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``labels`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores even if it is one small file."""
    return spread_documents(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the text."""
    return F.unhex(F.md5(text_or_empty()))


def document_key() -> Column:
    """Return a join key shared only by duplicate rows. It matches even when ``doc_id`` is null."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def row_struct() -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")
