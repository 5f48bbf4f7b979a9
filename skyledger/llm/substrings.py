"""Substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A word window can only repeat if all shorter windows inside it do. The search therefore starts from
all short windows, keeps the repeated ones, and extends only those to twice the length, until no
candidates remain. A longer window's hash (its ``name``) is derived from the hashes of its halves,
so only the first level reads text.

Each level takes two shuffles of packed entries: by name, to find repeated windows, and by
document, to co-locate adjacent windows. The full set of windows is over twice the size of the text,
so a large shuffle is split into parts, and each part is deleted from disk before the next starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import runs, splitmix64, stable_argsort
from skyledger.llm.buckets import (
    LARGE_ROW_PARQUET_OPTIONS,
    Buckets,
    Entries,
    choose_bucket_count,
    select,
)
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.words import (
    SMALL_BATCH_CONF,
    TokenizedTexts,
    as_bytes,
    apply_text_udf,
    split_batches,
)
from skyledger.operators.sieve import split_by_bloom_filter
from skyledger.operators.skew import fits_broadcast, lookup_join, with_presence
from skyledger.session import changed_settings
from skyledger.storage.scratch import ScratchDir, materialize

# A window starts at word offset ``at`` in the document ``(doc, variant)``; ``name`` is its hash.
_POSITION_DTYPES = {"doc": np.int64, "variant": np.uint64, "at": np.int32}
_WINDOW_DTYPES = {"name": np.uint64, "state": np.uint8, **_POSITION_DTYPES}
_UNDECIDED, _REPEATED, _REPEATS_AN_EARLIER = range(3)

_REPORT_SCHEMA = "report struct<doc long, variant long, span_starts array<int>, span_ends array<int>>"
_REPORT_PART_ID = -1
_BYTES_PER_WORD = 6
# Number of parts for a level with one window per word. At the first level, each part rereads the text.
_NUM_SHUFFLE_PARTS = 3


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = 20, longest_window: float = float("inf")
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    Words are delimited by ASCII whitespace. Earlier means in a smaller ``doc_id``, or at a lower
    offset in the same document, and windows are matched against the original input. Rows with the
    same id and text count as one document. Different texts sharing an id are ordered by hash.

    Returns, per input row: ``doc_id, n_words, n_removed, kept_text`` (words joined by spaces),
    ``removed_spans`` (zero-based word offsets, end exclusive) and ``longest_repeat``. The latter is
    the longest window, of length ``window_words`` times a power of two, that also occurs elsewhere,
    or 0 if there is none. It distinguishes boilerplate from copied pages. ``longest_window`` stops
    the doubling early, which only caps ``longest_repeat``.

    Windows are compared by 64-bit hash and must match at every intermediate level.

    Null text is treated as empty, null ids sort last, and each duplicate row gets an output row.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = _with_document_keys(docs)
    with changed_settings(docs.sparkSession, SMALL_BATCH_CONF):
        reports = list(
            _run_prefix_doubling(texts, window_words, max(longest_window, window_words))
        )
    repeats = materialize(
        reduce(DataFrame.union, reports)
        .groupBy("doc", "variant")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("longest_repeat", "span_starts", "span_ends")
            )
        )
    )
    spans = F.arrays_zip("span_starts", "span_ends").cast(
        "array<struct<start: int, end: int>>"
    )
    joined = _join_repeat_spans(texts, repeats).withColumn(
        "removed_spans", F.coalesce(spans, F.array())
    )
    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()}
    )
    cleaned = apply_text_udf(
        _remove_spans, result_type, F.col("text"), F.col("removed_spans")
    )
    return joined.withColumn("cut", cleaned).select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        F.col("cut.kept").cast("string").alias("kept_text"),
        "removed_spans",
        F.coalesce("longest_repeat", F.lit(0)).cast("long").alias("longest_repeat"),
    )


def _with_document_keys(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, doc, variant``. Unique ids get variant 0, which takes no space packed."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc")
    texts = docs.select("doc_id", text_or_empty().alias("text"), doc)
    duplicate_ids = materialize(texts.groupBy("doc").count().filter(F.col("count") > 1))
    variant = F.when(F.col("is_shared"), F.xxhash64("text")).otherwise(0)
    return with_presence(texts, duplicate_ids, "doc", "is_shared").withColumn(
        "variant", variant
    )


def _join_repeat_spans(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Left-join ``repeats`` onto ``texts``. Most texts without repeats bypass the shuffle."""
    if fits_broadcast(repeats):
        return lookup_join(texts, repeats, ["doc", "variant"], "left")
    candidates, unmatched = split_by_bloom_filter(
        texts, repeats, "doc", ScratchDir(texts.sparkSession)
    )
    joined = lookup_join(candidates, repeats, ["doc", "variant"], "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


@dataclass(frozen=True)
class _ShufflePlan:
    """A shuffle into ``buckets``, split into ``parts``. Windows with the same ``key`` share a part."""

    buckets: Buckets
    parts: int
    key: Callable[[Entries], np.ndarray]

    @property
    def schema(self) -> str:
        """The schema of packed rows."""
        return f"{self.buckets.schema}, part long"

    def pack(self, windows: Entries, only_part: int | None = None) -> pa.Table:
        """Pack ``windows`` into rows for all parts, or just for ``only_part`` if given."""
        part_ids = (self.key(windows) >> 32) % self.parts
        tables = []
        for part in range(self.parts) if only_part is None else [only_part]:
            rows = self.buckets.pack(select(windows, np.flatnonzero(part_ids == part)))
            tables.append(_with_part_column(rows, part))
        return pa.concat_tables(tables)

    def drain(self, staged: DataFrame, scratch: ScratchDir) -> Iterator[DataFrame]:
        """Yield each part of ``staged``, deleting it from ``scratch`` when the next is requested."""
        for part in range(self.parts):
            yield staged.filter(F.col("part") == part)
            scratch.drop_part(part)
        scratch.clear()

    def apply(
        self,
        parts: Iterable[DataFrame],
        func: Callable[[Entries], pa.Table],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Lazily apply ``func`` to the buckets of each part."""
        return (self.buckets.apply(rows, func, schema) for rows in parts)


def _with_part_column(rows: pa.Table, part: int) -> pa.Table:
    return rows.append_column("part", pa.array(np.full(len(rows), part, np.int64)))


def _run_prefix_doubling(
    texts: DataFrame, window_words: int, max_length: float
) -> Iterator[DataFrame]:
    """Yield the documents that contain repeats at each doubling level from ``window_words`` up."""
    spark = texts.sparkSession
    length = window_words
    while length % 2 == 0 and length >= 8:
        length //= 2
    n_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD

    def plan_shuffle(windows: int, route, key) -> _ShufflePlan:
        waves = (
            choose_bucket_count(spark, windows) // spark.sparkContext.defaultParallelism
        )
        parts = max(
            min(math.ceil(_NUM_SHUFFLE_PARTS * windows / max(n_words, 1)), waves), 1
        )
        return _ShufflePlan(
            Buckets(
                choose_bucket_count(spark, windows // parts), _WINDOW_DTYPES, route
            ),
            parts,
            key,
        )

    by_name = plan_shuffle(n_words, _resolve_and_route, itemgetter("name"))
    # Routing depends on which windows a task processes together. Sort the rows so that a retried
    # task batches the same windows.
    sorted_texts = texts.select("doc", "variant", "text").sortWithinPartitions(
        "doc", "variant"
    )
    candidates = [
        sorted_texts.mapInArrow(
            partial(_build_initial_windows, by_name, part, length), by_name.schema
        )
        for part in range(by_name.parts)
    ]
    n_windows = n_words
    with ScratchDir(spark) as repeated_scratch, ScratchDir(spark) as candidate_scratch:
        while True:
            by_document = plan_shuffle(n_windows, _document_hashes, _document_hashes)
            part_dfs = by_name.apply(
                candidates, partial(_pack_resolved_windows, by_document), by_name.schema
            )
            repeated_df = repeated_scratch.hold_parts(
                part_dfs, **LARGE_ROW_PARQUET_OPTIONS
            )
            repeated_parts = by_document.drain(repeated_df, repeated_scratch)

            n_windows = repeated_df.agg(F.sum("n_entries")).first()[0] or 0
            by_name = plan_shuffle(n_windows, _resolve_and_route, itemgetter("name"))
            extend = partial(_extend_windows, by_name, length, length == window_words)
            part_dfs = by_document.apply(
                repeated_parts, extend, f"{by_name.schema}, {_REPORT_SCHEMA}"
            )
            level_df = candidate_scratch.hold_parts(
                part_dfs, **LARGE_ROW_PARQUET_OPTIONS
            )

            if length >= window_words or not n_windows:
                report = level_df.filter(F.col("part") == _REPORT_PART_ID).select(
                    "report.*"
                )
                yield materialize(report.withColumn("longest_repeat", F.lit(length)))
            length *= 2
            if not n_windows or length > max_length:
                return
            candidates = by_name.drain(level_df, candidate_scratch)


def _build_initial_windows(
    by_name: _ShufflePlan, part: int, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches(batches):
        batch = rows.take(runs(rows["doc"].to_numpy(), rows["variant"].to_numpy())[0])
        ngrams = TokenizedTexts(as_bytes(batch["text"])).windows(length)
        windows = {
            name: batch[name].to_numpy()[ngrams.texts] for name in ("doc", "variant")
        }
        windows |= {"at": ngrams.positions, "name": ngrams.hashes}
        yield from by_name.pack(_init_window_state(windows), part).to_batches()


def _init_window_state(windows: Entries) -> Entries:
    typed = {
        name: column.astype(_WINDOW_DTYPES[name], copy=False)
        for name, column in windows.items()
    }
    return typed | {"state": np.full(len(windows["name"]), _UNDECIDED, np.uint8)}


def _resolve_states(windows: Entries) -> None:
    """Update ``state`` in place to mark first and later occurrences of repeats within ``windows``."""
    order = stable_argsort(windows["name"])
    _, sizes = runs(windows["name"][order])
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_first = np.ones(len(order), bool)
    for name, dtype in _POSITION_DTYPES.items():
        values = np.where(is_first, windows[name][order], np.iinfo(dtype).max)
        is_first &= values == np.minimum.reduceat(values, starts)[group_ids]
    is_repeated = ~np.logical_and.reduceat(is_first, starts)[group_ids]
    states = np.where(is_first, is_repeated * _REPEATED, _REPEATS_AN_EARLIER)
    windows["state"][order] = np.maximum(windows["state"][order], states)


def _resolve_and_route(windows: Entries) -> np.ndarray:
    """Resolve states and return routing keys.

    To avoid hot keys, only a task's first occurrence of a window is routed by its hash. Later
    occurrences are already known to be duplicates and are routed by document.
    """
    _resolve_states(windows)
    is_duplicate = windows["state"] == _REPEATS_AN_EARLIER
    return np.where(is_duplicate, _document_hashes(windows), windows["name"])


def _document_hashes(windows: Entries) -> np.ndarray:
    starts, sizes = runs(windows["doc"], windows["variant"])
    return np.repeat(
        splitmix64(windows["doc"][starts]) + windows["variant"][starts], sizes
    )


def _pack_resolved_windows(by_document: _ShufflePlan, windows: Entries) -> pa.Table:
    _resolve_states(windows)
    return by_document.pack(
        select(windows, np.flatnonzero(windows["state"] != _UNDECIDED))
    )


def _extend_windows(
    by_name: _ShufflePlan, length: int, with_spans: bool, windows: Entries
) -> pa.Table:
    """Return packed candidate windows of twice ``length``, followed by one report row per document."""
    starts, sizes = runs(windows["doc"], windows["variant"])
    _, doc_indices = np.unique(
        _document_hashes(select(windows, starts)), return_inverse=True
    )
    stride = int(windows["at"].max()) + 2 * length
    offsets = np.repeat(doc_indices, sizes) * stride + windows["at"]
    order = stable_argsort(offsets)
    # Deduplicate, since duplicate input rows emit the same windows again.
    order = order[runs(offsets[order])[0]]
    windows, offsets = select(windows, order), offsets[order]

    # A doubled window is a candidate only if every window from its left half to its right half repeats.
    left = np.flatnonzero(offsets[length:] - offsets[:-length] == length)
    doubled = {name: windows[name][left] for name in _POSITION_DTYPES}
    doubled["name"] = splitmix64(windows["name"][left]) + windows["name"][left + length]
    removed = offsets[(windows["state"] == _REPEATS_AN_EARLIER) & with_spans]
    report = _with_part_column(
        _build_span_report(windows, removed, length, stride), _REPORT_PART_ID
    )
    return pa.concat_tables(
        [by_name.pack(_init_window_state(doubled)), report], promote_options="default"
    )


def _build_span_report(
    windows: Entries, removed: np.ndarray, length: int, stride: int
) -> pa.Table:
    """Merge the windows at the ``removed`` offsets into spans per document. ``windows`` must be sorted."""
    doc_starts, _ = runs(windows["doc"], windows["variant"])
    is_span_start = np.diff(removed, prepend=-stride) > length
    starts = removed[is_span_start]
    ends = removed[np.roll(is_span_start, -1)] + length
    bounds = np.searchsorted(starts, np.arange(len(doc_starts) + 1) * stride).astype(
        np.int32
    )
    fields = {
        name: windows[name][doc_starts].view(np.int64) for name in ("doc", "variant")
    }
    for name, offsets in (("span_starts", starts), ("span_ends", ends)):
        fields[name] = pa.ListArray.from_arrays(
            bounds, (offsets % stride).astype(np.int32)
        )
    return pa.table({"report": pa.record_batch(fields).to_struct_array()})


def _remove_spans(
    texts: pa.Array, removed_spans: pa.Array
) -> list[tuple[int, int, bytes]]:
    results = []
    for text, spans in zip(as_bytes(texts), removed_spans.to_pylist()):
        words, kept_words, prev_end = text.split(), [], 0
        for span in spans:
            kept_words += words[prev_end : span["start"]]
            prev_end = span["end"]
        kept_words += words[prev_end:]
        results.append(
            (len(words), len(words) - len(kept_words), b" ".join(kept_words))
        )
    return results
