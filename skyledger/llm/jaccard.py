"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

If A is the text-by-shingle incidence matrix, ``A @ A.T`` holds the overlap of every pair of texts.

1. Deduplicate identical texts. Drop single-entry columns, which only contribute to the diagonal.
2. Prune rows that have too few entries left, relative to their size, to reach the threshold.
3. Partition the remaining rows into blocks of bounded size, co-locating similar rows.
4. Apply prefix filtering: two similar rows must share one of their rarest shingles, and their sizes
   determine the prefix length. This gives the block pairs (tiles) that can contain a link.
5. Multiply each candidate tile in one task, which returns link counts and connectivity rather than
   individual pairs.

In a large cluster of near-duplicates, sizes alone prove that all pairs are linked, so its tiles are
skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import runs, splitmix64, stable_argsort
from skyledger.llm.blocked_product import SimilarityConfig, link_similar_rows
from skyledger.llm.buckets import (
    LARGE_ROW_PARQUET_OPTIONS,
    Buckets,
    Entries,
    choose_bucket_count,
    select,
)
from skyledger.llm.corpus import text_digest, text_or_empty, row_struct
from skyledger.llm.words import TokenizedTexts, as_bytes, apply_text_udf, split_batches
from skyledger.operators.components import connected_components
from skyledger.operators.skew import lookup_join
from skyledger.session import get_hot_key_threshold
from skyledger.storage.scratch import ScratchDir, materialize

# Schema of a matrix entry. ``commonness`` is the floor of log2 of its column's entry count.
_ENTRY_DTYPES = {"shingle": np.uint64, "node": np.int64}
_SHARED_ENTRY_DTYPES = {**_ENTRY_DTYPES, "commonness": np.uint8}
_HOT_FREQUENCY_LEVEL = 63
_MAX_HOT_SHINGLES = 1_000_000
_SAMPLED_TEXTS_PER_HOT_SHINGLE = 100


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, n_links`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle, and a text with no words has no shingles or links. Shingles are compared
    by their 64-bit hashes. ``n_links`` counts the other rows linked to this one, including duplicate
    rows. ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all of
    its ids are null.

    A null text is treated as empty, and the similarity threshold is inclusive. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    component_id = F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(
        materialize(doc_digests), _cluster_texts(docs, config), "digest"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``jaccard_components`` component, the one with the smallest ``doc_id``.

    Null ids sort last, and the text digest breaks ties. Every distinct row with no words is kept.
    """
    clustered = _cluster_texts(docs, config)
    canonical_texts = clustered.filter(F.col("digest") == F.col("first.digest"))
    keyed_docs = docs.select(
        row_struct(), F.struct("doc_id", text_digest().alias("digest")).alias("key")
    )
    candidates = lookup_join(
        materialize(keyed_docs.select("key.*").distinct()), canonical_texts, "digest"
    )
    should_keep = (F.col("size") == 0) | F.col("doc_id").eqNullSafe(
        F.col("first.doc_id")
    )
    retained_keys = candidates.filter(should_keep).select(
        F.struct("doc_id", "digest").alias("key")
    )
    return keyed_docs.dropDuplicates(["key"]).join(retained_keys, "key").select("row.*")


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``digest, size, n_links`` and the component's ``first`` document per distinct text."""
    with ScratchDir(docs.sparkSession) as scratch:
        texts = scratch.hold(_deduplicate_texts(docs, config), compression="zstd")
        nodes = materialize(texts.drop("text"))
        matrix_rows = _build_matrix_rows(texts, nodes, config, scratch)
    linked = materialize(link_similar_rows(matrix_rows, config))

    # Most components lie within one tile. The rest are merged through rows with multiple roots.
    node_stats = materialize(
        linked.groupBy("node").agg(
            F.min("root").alias("home"), F.sum("links").alias("links")
        )
    )
    root_edges = linked.join(node_stats, "node").select("home", "root").toDF("a", "b")
    merged_roots = connected_components(root_edges).toDF("home", "merged")
    duplicate_links = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
    labelled = materialize(
        nodes.join(
            lookup_join(node_stats, merged_roots, "home", "left"), "node", "left"
        )
        .withColumn("component", F.coalesce("merged", "home", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + duplicate_links)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
    canonical_docs = labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
    return lookup_join(labelled, canonical_docs, "component").select(
        "digest", "size", "n_links", "first"
    )


def _compute_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, in text order, and the text index of each hash."""
    windows = TokenizedTexts([text.lower() for text in as_bytes(texts)]).windows(
        shingle_words, keep_short=True
    )
    order = stable_argsort(windows.hashes)
    is_first = np.zeros(len(order), bool)
    is_first[order[runs(windows.hashes[order], windows.texts[order])[0]]] = True
    return windows.hashes[is_first], windows.texts[is_first]


def _deduplicate_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def count_shingles(texts: pa.Array) -> np.ndarray:
        return np.bincount(
            _compute_shingles(texts, config.shingle_words)[1], minlength=len(texts)
        )

    return (
        docs.select(
            "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
        )
        .groupBy("digest")
        .agg(F.min("doc_id"), F.count("*"), F.first("text"))
        .toDF("digest", "doc_id", "copies", "text")
        .withColumn("size", apply_text_udf(count_shingles, pa.int64(), F.col("text")))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_hot_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Sample the texts to find shingles too frequent for one task. This only affects performance."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "shingle": _compute_shingles(batch["text"], shingle_words)[0].view(
                        np.int64
                    )
                }
            )

    threshold = get_hot_key_threshold(texts.sparkSession)
    fraction = min(1.0, _SAMPLED_TEXTS_PER_HOT_SHINGLE / threshold)
    sampled = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "shingle long")
    )
    hot_counts = (
        sampled.groupBy("shingle")
        .count()
        .filter(F.col("count") >= threshold * fraction)
    )
    top_shingles = (
        hot_counts.orderBy(F.desc("count")).limit(_MAX_HOT_SHINGLES).toArrow()
    )
    return np.sort(top_shingles["shingle"].to_numpy().view(np.uint64))


def _build_matrix_rows(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the matrix rows that may have a link, with shared ``shingles`` sorted rarest first."""
    hot_keys = _find_hot_shingles(texts, config.shingle_words)

    def is_hot(shingles: np.ndarray) -> np.ndarray | bool:
        return (
            len(hot_keys) > 0
            and hot_keys.take(np.searchsorted(hot_keys, shingles), mode="clip")
            == shingles
        )

    def hash_columns(entries: Entries) -> np.ndarray:
        # Hot columns don't need an exact count, so salt their entries with the row id to avoid skew.
        salt = (entries["node"] * is_hot(entries["shingle"])).view(np.uint64)
        return splitmix64(entries["shingle"] + salt)

    n_buckets = choose_bucket_count(
        texts.sparkSession, nodes.agg(F.sum("size")).first()[0] or 0
    )
    by_column = Buckets(n_buckets, _ENTRY_DTYPES, hash_columns)
    by_row = Buckets(
        n_buckets, _SHARED_ENTRY_DTYPES, lambda entries: splitmix64(entries["node"])
    )

    def pack_matrix_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, text_indices = _compute_shingles(
                batch["text"], config.shingle_words
            )
            entries = {
                "shingle": shingles,
                "node": batch["node"].to_numpy()[text_indices],
            }
            yield from by_column.pack(entries).to_batches()

    def filter_shared_entries(entries: Entries) -> pa.Table:
        order = stable_argsort(entries["shingle"])
        _, counts = runs(entries["shingle"][order])
        frequency_levels = entries["commonness"] = np.empty(len(order), np.uint8)
        frequency_levels[order] = np.repeat(np.frexp(counts)[1] - 1, counts)
        frequency_levels[is_hot(entries["shingle"])] = _HOT_FREQUENCY_LEVEL
        return by_row.pack(select(entries, np.flatnonzero(frequency_levels)))

    packed = texts.select("node", "text").mapInArrow(
        pack_matrix_entries, by_column.schema
    )
    shared = scratch.hold(
        by_column.apply(packed, filter_shared_entries, by_row.schema),
        **LARGE_ROW_PARQUET_OPTIONS,
    )
    matrix_rows = by_row.apply(
        shared, _assemble_rows, "node long, anchor long, shingles array<long>"
    )
    matrix_rows = matrix_rows.join(nodes.select("node", "size", "copies"), "node")
    can_link = 100 * F.size("shingles").cast("long") >= config.percent * F.col("size")
    return materialize(matrix_rows.filter(can_link))


def _assemble_rows(entries: Entries) -> pa.Table:
    """Group entries into matrix rows and assign each row an ``anchor``.

    The anchor is the row's smallest shingle hash at its median frequency level. It acts as a MinHash
    that ignores boilerplate and chance matches, so near-duplicates usually share an anchor.
    """
    entries = select(entries, stable_argsort(entries["shingle"]))
    entries = select(
        entries,
        stable_argsort(
            entries["node"] * (_HOT_FREQUENCY_LEVEL + 1) + entries["commonness"]
        ),
    )
    starts, sizes = runs(entries["node"])
    level_starts, _ = runs(entries["node"], entries["commonness"])
    anchor_indices = level_starts[
        np.searchsorted(level_starts, starts + sizes // 2, "right") - 1
    ]
    shingles = entries["shingle"].view(np.int64)
    offsets = np.append(starts, len(shingles)).astype(np.int32)
    matrix_rows = pa.table(
        {"node": entries["node"][starts], "anchor": shingles[anchor_indices]}
    )
    return matrix_rows.append_column(
        "shingles", pa.ListArray.from_arrays(offsets, shingles)
    )
