"""A context-mixing range coder for blocks of token ids.

Each block starts from a fresh model and has a checksum, so it can be decoded and verified
independently::

    id count (2 bytes) | alphabet bytes (2) | CRC-32 of the ids (4) | alphabet | payload

The alphabet lists the block's distinct ids. The probability of the next id is a weighted sum of
three predictions: how often each id has occurred (order 0), what last followed the previous id
(order 1), and what last followed the previous two (order 2). The weights adapt to their hit rates.

Coding is sequential within a block, so it is vectorized across blocks, one per array element.
All values are integers below 2**53 and exact as floats, so decoding is platform independent.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

from skyledger.llm.arrays import ColumnCodec, concat_ranges, start_offsets

BLOCK_IDS = 2048
BLOCKS_AT_ONCE = 4096

_HEADER_FORMAT = "<HHI"
_RADIX = 1 << 24
_PAIR_SLOTS = 1024
_PAIR_HASH_MULTIPLIER = 633
# Keeps the sum of two weights and a block's counts below 2**16.
_MAX_WEIGHT = 30_000
# Weights are learned per context: whether orders 1 and 2 agree, and whether order 2 predicted
# the previous symbol.
_NUM_CONTEXTS = 4


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum verification."""


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """Split ``ids`` into blocks of ``BLOCK_IDS`` and encode each. The last may be shorter."""
    blocks = [ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)]
    return [
        encoded for batch in _batch_blocks(blocks) for encoded in _encode_batch(batch)
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any sequence of ``blocks`` into one array of little-endian 32-bit ids."""
    ids = np.empty(len(blocks) * BLOCK_IDS, "<u4")
    offset = 0
    for decoded in chain.from_iterable(map(_decode_batch, _batch_blocks(blocks))):
        ids[offset : offset + len(decoded)] = decoded
        offset += len(decoded)
    return ids[:offset]


def _batch_blocks(blocks: Sequence) -> list[Sequence]:
    return [
        blocks[i : i + BLOCKS_AT_ONCE] for i in range(0, len(blocks), BLOCKS_AT_ONCE)
    ]


def _transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for i in range(0, len(matrix), 32):
        result[:, i : i + 32] = matrix[i : i + 32].T
    return result


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def _encode_batch(blocks: Sequence[np.ndarray]) -> list[bytes]:
    codec = ColumnCodec()
    headers = []
    alphabet_sizes = []
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.uint16)
    id_to_symbol = np.empty(max(int(ids.max()) for ids in blocks) + 1, np.uint16)
    for row, ids in zip(symbols, blocks):
        sorted_ids = np.sort(ids.astype(np.int32))
        alphabet = np.append(
            sorted_ids[:-1][sorted_ids[:-1] != sorted_ids[1:]], sorted_ids[-1]
        )
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        row[: len(ids)] = id_to_symbol.take(ids)
        packed = codec.pack(alphabet)
        headers.append(
            struct.pack(_HEADER_FORMAT, len(ids), len(packed), _checksum(ids)) + packed
        )
        alphabet_sizes.append(len(alphabet))

    symbols = _transpose(symbols)
    encoder = _RangeEncoder(len(blocks))
    model = _AdaptiveModel(np.array(alphabet_sizes))
    for row in symbols:
        total = model.predict()
        encoder.narrow(*model.learn(row), total)
    return [header + payload for header, payload in zip(headers, encoder.finish())]


def _decode_batch(blocks: Sequence[bytes]) -> Iterator[np.ndarray]:
    codec = ColumnCodec()
    lengths, checksums, alphabets, payloads = zip(
        *(_parse_block(block, codec) for block in blocks)
    )
    model = _AdaptiveModel(np.array([len(alphabet) for alphabet in alphabets]))
    decoder = _RangeDecoder(payloads)
    symbols = np.empty((max(lengths), len(blocks)), np.uint16)
    for row in symbols:
        row[:] = model.symbol_at(decoder.point(model.predict()))
        decoder.narrow(*model.learn(row))

    for alphabet, row, length, checksum in zip(
        alphabets, _transpose(symbols), lengths, checksums
    ):
        ids = alphabet.take(row[:length])
        if _checksum(ids) != checksum:
            raise CorruptBlockError("the ids of a block do not match its checksum")
        yield ids


def _parse_block(
    block: bytes, codec: ColumnCodec
) -> tuple[int, int, np.ndarray, bytes]:
    try:
        length, alphabet_bytes, checksum = struct.unpack_from(_HEADER_FORMAT, block)
        payload_start = struct.calcsize(_HEADER_FORMAT) + alphabet_bytes
        alphabet = codec.unpack(
            block[struct.calcsize(_HEADER_FORMAT) : payload_start], np.int32
        )
    except (struct.error, zstandard.ZstdError, ValueError) as error:
        raise CorruptBlockError("the head of a block is unreadable") from error
    if (
        length > BLOCK_IDS
        or len(block) <= payload_start
        or (len(block) - payload_start) % 3
    ):
        raise CorruptBlockError("a block has an impossible length")
    return length, checksum, alphabet, block[payload_start:]


class _AdaptiveModel:
    """Adaptive models for a batch of blocks. A symbol is an id's rank in its block's alphabet.

    A symbol's frequency is its count plus the weight of each order that predicts it. Predictions
    are updated after every symbol, while counts and weights are updated at increasing intervals.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        block_indices = np.arange(len(alphabet_sizes))
        self._alphabet_sizes = alphabet_sizes
        self._first_symbol = start_offsets(alphabet_sizes)
        # Store each symbol's fields contiguously so that one memory access fetches them all.
        fields = np.zeros((alphabet_sizes.sum(), 4), np.uint16)
        self._records = fields.view(np.uint64).ravel()
        self._counts_below, self._counts, self._after_one, pair_hashes = fields.T
        self._counts[:] = 1
        pair_hashes[:] = concat_ranges(0, alphabet_sizes) * _PAIR_HASH_MULTIPLIER
        self._after_two = np.zeros(len(block_indices) * _PAIR_SLOTS, np.uint16)
        self._first_pair_slot = self._pair_slot = block_indices * _PAIR_SLOTS
        self._first_situation = (block_indices * _NUM_CONTEXTS).astype(np.uint16)
        self._outcome_counts = np.zeros(
            (len(block_indices) * _NUM_CONTEXTS, 4), np.int64
        )
        self._last_index = self._first_symbol
        # The first row is for order 1, the second for order 2.
        self._predicted, self._was_right = np.zeros(
            (2, 2, len(block_indices)), np.uint16
        )
        self._last_hash = np.zeros(len(block_indices), np.uint16)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._reweigh()

    def predict(self) -> np.ndarray:
        """Select the weights for each block's next symbol and return the total frequency."""
        if len(self._recent) >= 40 + self._steps:
            self._count_recent()
            self._reweigh()
        (pred1, pred2), order2_hit = self._predicted, self._was_right[1]
        self._situation = (
            self._first_situation + order2_hit + order2_hit + (pred1 == pred2)
        )
        self._weights = self._all_weights.take(self._situation, axis=1)
        return self._count_total + self._weights[0] + self._weights[1]

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose frequency interval contains ``cum_freq``.

        The value lies past neither, the first or both of the predicted symbols' weights. Each case
        yields a candidate from the counts alone, and comparing the candidates with the predictions
        selects the right one.
        """
        if self._symbol_by_count is None:
            deltas = np.zeros(self._count_total.sum(), np.int16)
            deltas[self._all_counts_below] = 1
            deltas[self._first_count] = np.append(0, 1 - self._alphabet_sizes[:-1])
            self._symbol_by_count = deltas.cumsum(dtype=np.int16).view(np.uint16)

        def lookup_symbol(weight: np.ndarray | None = None) -> np.ndarray:
            cum_count = (
                cum_freq if weight is None else np.maximum(cum_freq, weight) - weight
            )
            clamped_count = np.minimum(cum_count, self._last_count)
            return self._symbol_by_count.take(self._first_count + clamped_count)

        (pred1, pred2), (weight1, weight2) = self._predicted, self._weights
        first_weight = weight2 + (weight1 - weight2) * (pred1 < pred2)
        symbol = np.maximum(np.maximum(pred1, pred2), lookup_symbol(weight1 + weight2))
        symbol = np.maximum(
            np.minimum(pred1, pred2), np.minimum(symbol, lookup_symbol(first_weight))
        )
        return np.minimum(symbol, lookup_symbol())

    def learn(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update each block's model and return the symbol's pre-update interval start and size."""
        self._after_one[self._last_index] = symbol
        self._after_two[self._pair_slot] = symbol
        self._last_index = self._first_symbol + symbol
        fields = self._records.take(self._last_index).view(np.uint16)

        self._was_right = (self._predicted == symbol).astype(np.uint16)
        lower_weights = self._weights * (self._predicted < symbol)
        hit_weights = self._weights * self._was_right
        outcome = (
            4 * self._situation
            + self._was_right[0]
            + self._was_right[1]
            + self._was_right[1]
        )
        self._recent.append((symbol, outcome))

        self._pair_slot = self._first_pair_slot + (
            (self._last_hash + symbol) & (_PAIR_SLOTS - 1)
        )
        self._predicted[0], self._last_hash = fields[2::4], fields[3::4]
        self._predicted[1] = self._after_two.take(self._pair_slot)
        return (
            lower_weights[0] + lower_weights[1] + fields[0::4],
            hit_weights[0] + hit_weights[1] + fields[1::4],
        )

    def _count_recent(self) -> None:
        symbols, outcomes = map(np.array, zip(*self._recent))
        for i in range(0, symbols.shape[1], 128):
            offsets = self._first_symbol[i : i + 128]
            counts = np.bincount(
                (symbols[:, i : i + 128] + (offsets - offsets[0])).ravel()
            )
            self._counts[offsets[0] : offsets[0] + len(counts)] += counts.astype(
                np.uint16
            )
        self._outcome_counts //= 2
        new_outcome_counts = np.bincount(
            outcomes.ravel(), minlength=self._outcome_counts.size
        )
        self._outcome_counts += new_outcome_counts.reshape(-1, 4)
        self._steps += len(self._recent)
        self._recent.clear()

    def _reweigh(self) -> None:
        totals = self._alphabet_sizes + self._steps
        self._first_count, self._count_total = start_offsets(totals), totals.astype(
            np.uint16
        )
        self._last_count = self._count_total - 1
        self._all_counts_below = start_offsets(self._counts.astype(np.intp))
        block_offsets = np.repeat(self._first_count, self._alphabet_sizes)
        self._counts_below[:] = self._all_counts_below - block_offsets
        self._symbol_by_count = None

        # An order's weight is the total count times the ratio of its hits to the cases where both
        # orders missed, smoothed with a prior of 0.25 hits and 4 misses.
        both_missed, *sole_hits, both_hit = self._outcome_counts.T
        scaled_hits = np.repeat(totals, _NUM_CONTEXTS) * (
            4 * np.array(sole_hits) + 2 * both_hit + 1
        )
        self._all_weights = np.minimum(
            scaled_hits // (4 * both_missed + 16), _MAX_WEIGHT
        ).astype(np.uint16)


class _RangeEncoder:
    """Vectorized range encoder that holds two 24-bit digits per block.

    It renormalizes by emitting a digit whenever a range falls below ``_RADIX``.
    """

    def __init__(self, blocks: int):
        self._low = np.zeros(blocks)
        self._range = np.full(blocks, float(_RADIX * _RADIX))
        self._output: list[tuple[np.ndarray, np.ndarray]] = []

    def narrow(self, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        """Narrow each range to a symbol's frequency interval."""
        unit = np.floor(self._range / total)
        self._low += unit * start
        self._range = unit * size
        to_renormalize = (self._range < _RADIX).nonzero()[0]
        self._range[to_renormalize] *= _RADIX
        self._put_digit(to_renormalize)

    def finish(self) -> list[bytes]:
        """Flush the remaining digits, propagate carries and return each block's payload."""
        for _ in range(2):
            self._put_digit(np.arange(len(self._low)))
        block_indices, digits = map(np.concatenate, zip(*self._output))
        self._output.clear()
        digits = digits[np.argsort(block_indices, kind="stable")]
        carry_indices = np.flatnonzero(digits >= _RADIX)
        while len(carry_indices):
            digits[carry_indices] -= _RADIX
            digits[carry_indices - 1] += 1
            carry_indices = carry_indices[digits[carry_indices - 1] >= _RADIX] - 1
        buffer = digits.view([("digit", "V3"), ("zero", "V1")])["digit"].tobytes()
        ends = (3 * np.cumsum(np.bincount(block_indices))).tolist()
        return [buffer[start:end] for start, end in zip([0, *ends], ends)]

    def _put_digit(self, blocks: np.ndarray) -> None:
        low = self._low[blocks] / _RADIX
        digits = np.floor(low)
        self._low[blocks] = (low - digits) * (_RADIX * _RADIX)
        self._output.append((blocks.astype(np.uint16), digits.astype("<u4")))


class _RangeDecoder:
    """Decoder for ``_RangeEncoder``. A corrupt payload yields wrong symbols only in its block."""

    def __init__(self, payloads: Sequence[bytes]):
        buffer = b"".join([*payloads, b"\0"])
        self._digits = np.ndarray(len(buffer) // 3, "<u4", buffer, strides=(3,)) & (
            _RADIX - 1
        )
        self._next = start_offsets(
            np.array([len(payload) // 3 for payload in payloads])
        )
        self._range = np.ones(len(payloads))
        self._above_low = np.zeros(len(payloads))
        for _ in range(2):
            self._take_digit(np.arange(len(payloads)))

    def point(self, total: np.ndarray) -> np.ndarray:
        """Return each block's code value as a cumulative frequency out of ``total``."""
        self._unit = np.floor(self._range / total)
        self._above_low = np.minimum(self._above_low, self._range)
        return (self._above_low / self._unit).astype(np.uint16)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each range to the decoded symbol's frequency interval."""
        self._above_low -= self._unit * start
        self._range = self._unit * size
        self._take_digit((self._range < _RADIX).nonzero()[0])

    def _take_digit(self, blocks: np.ndarray) -> None:
        positions = self._next[blocks]
        digits = self._digits.take(positions, mode="clip")
        self._above_low[blocks] = self._above_low[blocks] * _RADIX + digits
        self._range[blocks] *= _RADIX
        self._next[blocks] = positions + 1
