"""Bloom filter pre-filtering, so that a join does not shuffle rows that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.storage.scratch import ScratchDir

# Four 64-bit words per block give one byte per key and a false positive rate of about 3%.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 32
_MOST_BLOCKS = 1 << 20


def split_by_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    scratch: ScratchDir,
    lookup_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``lookup`` and non-matches, without shuffling them.

    ``lookup`` should be cheap to read, and ``key`` must have the same type on both sides. Only a
    Bloom filter of at most 32 MB is broadcast. False positives increase as the filter saturates,
    but there are no false negatives. Pass ``lookup_count`` to avoid counting the lookup rows.
    """
    lookup_count = lookup.count() if lookup_count is None else lookup_count
    num_blocks = min(lookup_count // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
    block_index = F.pmod(F.xxhash64(key), F.lit(num_blocks))
    masks = {
        f"_word_{word_index}": _bit_mask(key, word_index)
        for word_index in range(_WORDS_PER_BLOCK)
    }
    words = (F.bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_filter = F.broadcast(
        scratch.hold(lookup.groupBy(block_index.alias("_block")).agg(*words))
    )
    bit_checks = (F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    join_conditions = [block_index == F.col("_block"), *bit_checks]
    return rows.join(bloom_filter, join_conditions, "left_semi"), rows.join(
        bloom_filter, join_conditions, "left_anti"
    )


def _bit_mask(key: str, word_index: int) -> Column:
    position = F.pmod(F.xxhash64(key, F.lit(word_index)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
