"""Benchmark contamination detection for training documents, using winnowing in pure Spark SQL.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) hashes every ``k``-gram of words and keeps
the minimum of every ``w`` consecutive hashes. Two texts that share ``w + k - 1`` consecutive words
always share a fingerprint, although only about ``2 / (w + 1)`` of positions have one. Matching
fingerprints are extended to full windows and compared word for word, so the result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    NORMALIZED_WORD_PATTERN,
    document_key,
    text_or_empty,
    row_struct,
)
from skyledger.operators.columns import with_column_once
from skyledger.operators.skew import lookup_join
from skyledger.storage.scratch import materialize

_INDEX_ROW_BYTES = 100
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for matching ``window_words``-word windows via ``gram_words``-gram fingerprints.

    The benchmark windows are broadcast if their size is at most ``broadcast_bytes``. Otherwise both
    sides are shuffled, and skewed fingerprints shared by many documents are split across tasks.
    """

    window_words: int = 10
    gram_words: int = 5
    broadcast_bytes: int = 128 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, hit_spans, item_ids, contaminated`` for each row of ``docs``.

    Words are compared after lowercasing A-Z and removing ASCII punctuation. A window is any
    ``window_words`` consecutive words of a ``benchmark`` item ``(item_id, text)``, or the entire
    item if it is shorter. A word is a hit if it falls within an occurrence of a window.
    ``hit_spans`` holds the contiguous ranges of hits (zero-based, end exclusive), and ``item_ids``
    the sorted ids of the matched items, as strings. Items with no words match nothing, duplicate
    items count once, and a null item id becomes an empty string.

    A null or empty text is never contaminated, nor is any text if the benchmark is empty. Duplicate
    rows and null ids are handled like any other row. Long texts are not truncated, other columns
    are ignored, and empty input returns no rows.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(_MIXED_CASE_WORD_PATTERN)).cast(
        "long"
    )
    word_counts = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    hit_words = F.coalesce("hit_words", F.array())
    return lookup_join(
        word_counts, _find_hits(docs, benchmark, config), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        _consecutive_spans(hit_words).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.size(hit_words) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag as contaminated."""
    keyed_docs = docs.select(row_struct(), document_key().alias("key"))
    hits = _find_hits(docs, benchmark, config).select("key")
    return lookup_join(keyed_docs, hits, "key", "left_anti").select("row.*")


def _normalized_words() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(NORMALIZED_WORD_PATTERN), 0)


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return ``key, hit_words, item_ids`` for each contaminated document."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = with_column_once(
        benchmark.select(item_id, "text"), "words", _normalized_words()
    )
    items = items.withColumn(
        "length", F.least(F.size("words"), F.lit(config.window_words))
    )
    items = items.withColumn("k", F.least("length", F.lit(config.gram_words))).filter(
        "k > 0"
    )
    texts = with_column_once(
        docs.select(document_key().alias("key"), "text"), "words", _normalized_words()
    )

    # The winnowing guarantee must hold for the shortest window. Items shorter than one n-gram use
    # their own length as k, so there are at most ``gram_words`` searches.
    min_length_by_k = items.groupBy("k").agg(F.min("length")).collect() or [(1, 1)]
    match_dfs = [
        _find_window_matches(
            texts, items.filter(F.col("k") == k), k, length - k + 1, config
        )
        for k, length in min_length_by_k
    ]
    hit_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    return materialize(
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(hit_positions)))
            ).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _find_window_matches(
    texts: DataFrame, items: DataFrame, k: int, w: int, config: WinnowingConfig
) -> DataFrame:
    """Return ``key, start, length, item_id`` for each occurrence of an item window in ``texts``."""
    fingerprint = F.shiftright("least", 32).alias("fingerprint")
    position = F.col("least").bitwiseAND(0x7FFFFFFF).cast("int")
    windows = materialize(
        _winnow(items, k, w)
        .select(
            "item_id", "words", "length", F.posexplode("minima").alias("start", "least")
        )
        .filter(F.col("start") + F.col("length") <= F.size("words"))
        .select(
            "item_id",
            "length",
            fingerprint,
            (position - F.col("start")).alias("words_before"),
            _window_text("words", F.col("start")),
        )
        .distinct()
    )
    # Many windows may share a fingerprint, but they have few distinct (offset, length) pairs.
    extensions = windows.select("fingerprint", "words_before", "length").distinct()
    (index_bytes,) = windows.agg(
        F.sum(F.octet_length("window") + _INDEX_ROW_BYTES)
    ).first()
    windows = windows.select("window", "length", "item_id")

    def join_index(df: DataFrame, index: DataFrame, *keys: str) -> DataFrame:
        if (index_bytes or 0) <= config.broadcast_bytes:
            return df.join(F.broadcast(index), list(keys))
        return lookup_join(df, index, keys)

    context_start = F.greatest(position - (w - 1), F.lit(0))
    context = F.slice("words", context_start + 1, w - 1 + config.window_words)
    return (
        _winnow(texts, k, w)
        .select("key", "words", F.explode(F.array_distinct("minima")).alias("least"))
        .select("key", "least", fingerprint, context.alias("context"))
        .transform(join_index, extensions, "fingerprint")
        .withColumn("start", position - F.col("words_before"))
        .filter(F.col("start") >= 0)
        .select(
            "key",
            "start",
            "length",
            _window_text("context", F.col("start") - context_start),
        )
        .transform(join_index, windows, "window", "length")
        .drop("window")
    )


def _winnow(df: DataFrame, k: int, w: int) -> DataFrame:
    """Add ``minima``: the minimum hash and its position for every ``w`` consecutive k-grams.

    Both are packed into a long, with the hash in the upper 32 bits and the position in the lower
    32, so ties resolve to the leftmost position.
    """

    def map_sliding(column: str, size: int, combine: Callable[..., Column]) -> Column:
        def combine_window(first: Column, i: Column) -> Column:
            return combine(
                [first, *(F.get(column, i + offset) for offset in range(1, size))], i
            )

        n_windows = F.greatest(F.size(column) - (size - 1), F.lit(0))
        return F.transform(F.slice(column, 1, n_windows), combine_window)

    grams = map_sliding(
        "words", k, lambda gram, i: F.shiftleft(F.xxhash64(*gram), 32).bitwiseOR(i)
    )
    minima = map_sliding(
        "grams", w, lambda hashes, _: F.least(*hashes) if w > 1 else hashes[0]
    )
    return with_column_once(with_column_once(df, "grams", grams), "minima", minima)


def _window_text(words_col: str, start: Column) -> Column:
    return F.concat_ws(" ", F.slice(words_col, start + 1, F.col("length"))).alias(
        "window"
    )


def _consecutive_spans(positions: Column) -> Column:
    """Return ``(start, end)`` for each run of consecutive values in sorted ``positions``."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
