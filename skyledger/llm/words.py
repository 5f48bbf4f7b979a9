"""Vectorized word splitting and hashing, in batches of a few megabytes of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    runs,
    splitmix64,
    start_offsets,
)

_SLICE_BYTES = 3 << 20
# Cap the Arrow batch size so neither the JVM nor Python buffers much more text than is being processed.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    return zip(*runs(start_offsets(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices of a few megabytes of ``text``, which must not be null."""
    for batch in batches:
        for start, size in _slice_bounds(batch["text"]):
            yield batch.slice(start, size)


def apply_text_udf(
    func: Callable[..., pa.Array | list],
    return_type: pa.DataType,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to small slices of a non-null ``text`` and any ``extra_cols``."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(c.slice(*bounds) for c in columns))
            for bounds in _slice_bounds(columns[0])
        )
        return pa.concat_arrays([pa.array(result, return_type) for result in results])

    return F.arrow_udf(apply_in_slices, from_arrow_type(return_type))(text, *extra_cols)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span of ``data``, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return splitmix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, sizes[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, start_offsets(n_tail_chunks))
    return hashes


@dataclass(frozen=True)
class WordWindows:
    """Word n-grams as parallel arrays: hash, text index, and starting word offset within that text."""

    hashes: np.ndarray
    texts: np.ndarray
    positions: np.ndarray


class TokenizedTexts:
    """The words of several texts, split on ASCII whitespace and stored in flat arrays.

    ``starts`` and ``sizes`` locate each word in the byte buffer ``data``; ``counts`` is words per text.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.sizes = boundaries[1::2] - self.starts
        self.hashes = hash_spans(self.data, self.starts, self.sizes)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, length: int, keep_short: bool = False) -> WordWindows:
        """Return all sliding windows of ``length`` words.

        With ``keep_short``, a text that has words but fewer than ``length`` yields a single window.
        """
        padding = length - 1
        padded = np.zeros(len(self.hashes) + padding * len(self.counts), np.uint64)
        text_starts = start_offsets(self.counts + padding)
        padded[concat_ranges(text_starts, self.counts)] = self.hashes
        rolling_hashes = padded[: len(padded) - padding].copy()
        for offset in range(1, length):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        counts = np.maximum(self.counts - padding, (self.counts > 0) & keep_short)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(0, counts)
        return WordWindows(
            rolling_hashes[text_starts[text_indices] + positions],
            text_indices,
            positions,
        )
