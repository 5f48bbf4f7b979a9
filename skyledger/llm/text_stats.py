"""Per-text statistics used by quality rules and labellers."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from skyledger.llm.arrays import runs, splitmix64, stable_argsort, start_offsets
from skyledger.llm.words import TokenizedTexts, as_bytes, apply_text_udf

# Maps each statistic to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
    "n_sentence_marks": ".?!",
}
_SPACE_BYTES = list(string.whitespace.encode())
_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_REPEAT_WINDOW = 3

STAT_NAMES = (
    *(
        "n_words",
        "word_chars",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
        "n_echo_words",
    ),
    *_CHARACTER_CLASSES,
)


def text_stats(text: Column) -> Column:
    """Return a struct of ``STAT_NAMES`` for a non-null text. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_echo_words``: words equal to the preceding word.
    """

    def compute_stats_struct(texts: pa.Array) -> pa.Array:
        encoded = as_bytes(texts)
        stats = compute_stats(encoded, TokenizedTexts(encoded))
        return pa.StructArray.from_arrays(
            [stats[name] for name in STAT_NAMES], STAT_NAMES
        )

    return apply_text_udf(
        compute_stats_struct,
        pa.struct([(name, pa.int64()) for name in STAT_NAMES]),
        text,
    )


def compute_stats(texts: list[bytes], words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute each statistic in ``STAT_NAMES`` for ``texts``, given their tokenized ``words``."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    n_excluded_bytes = byte_counts[:, _SPACE_BYTES + _CONTINUATION_BYTES].sum(axis=1)
    return {
        "n_words": words.counts,
        "word_chars": byte_counts.sum(axis=1) - n_excluded_bytes,
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_echo_words": _count_duplicate_words(words),
        **{
            name: byte_counts[:, list(c.encode())].sum(axis=1)
            for name, c in _CHARACTER_CLASSES.items()
        },
    }


def _count_duplicate_words(words: TokenizedTexts) -> np.ndarray:
    text_indices = words.texts()
    run_starts, _ = runs(words.hashes, text_indices)
    return words.counts - np.bincount(
        text_indices[run_starts], minlength=len(words.counts)
    )


def _count_repeated_ngram_words(words: TokenizedTexts) -> np.ndarray:
    windows = words.windows(_REPEAT_WINDOW)
    salted_hashes = (
        windows.hashes + splitmix64(np.arange(len(words.counts)))[windows.texts]
    )
    order = stable_argsort(salted_hashes)
    _, occurrences = runs(salted_hashes[order])
    repeated = order[np.repeat(occurrences > 1, occurrences)]
    ngram_starts = (
        start_offsets(words.counts)[windows.texts[repeated]]
        + windows.positions[repeated]
    )
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[ngram_starts + offset] = True
    return np.bincount(words.texts()[is_covered], minlength=len(words.counts))
