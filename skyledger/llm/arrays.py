"""NumPy helpers shared by the operators' executor-side code."""

from __future__ import annotations

import numpy as np
import zstandard

# 2**64 divided by the golden ratio: multiplying by it spreads small integers across all 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits += GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers, several times faster than NumPy's.

    Only NumPy's plain sort is vectorized, so each key's high bits are packed with its index and
    sorted that way first. A merge sort, which is fast on nearly sorted input, finishes the ordering.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.astype(np.uint64) << (64 - int(keys.max(initial=1)).bit_length())
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


class ColumnCodec:
    """Zstandard codec for integer arrays.

    Unsigned arrays are assumed to be hashes and are compressed as is. Signed arrays are assumed to
    be mostly ascending, and are delta-encoded and byte-shuffled first.
    """

    def __init__(self) -> None:
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, column: np.ndarray) -> bytes:
        """Compress ``column`` to bytes."""
        if column.dtype.kind == "i":
            deltas = column.copy()
            deltas[1:] -= column[:-1]
            column = deltas.view(np.uint8).reshape(-1, column.itemsize).T
        return self._compressor.compress(column.tobytes())

    def unpack(self, packed: bytes, dtype: type[np.integer]) -> np.ndarray:
        """Decompress the output of ``pack`` into an array of ``dtype``."""
        raw = np.frombuffer(self._decompressor.decompress(packed), np.uint8)
        if np.dtype(dtype).kind != "i":
            return raw.view(dtype)
        byte_planes = raw.reshape(np.dtype(dtype).itemsize, -1)
        return np.stack(byte_planes, axis=1).view(dtype).cumsum(dtype=dtype)
