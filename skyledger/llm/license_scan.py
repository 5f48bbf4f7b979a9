"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle at least
one seed is left unchanged, so a single exact search for all seeds finds every candidate. The
``regex`` library's fuzzy matching then verifies only those candidates.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skyledger.llm.corpus import NORMALIZED_WORD_PATTERN, text_or_empty
from skyledger.llm.words import as_bytes, apply_text_udf


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` of lowercase, single-spaced words that identifies the license ``label``."""

    label: str
    phrase: str


# Phrases typically used to refer to each license. The first three are the most common.
COMMON_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *COMMON_NOTICES,
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("apache-1", "apache license version 1"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("mpl", "under the mpl license"),
    Notice("cc-by", "creative commons attribution 4 0"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("public-domain", "released into the public domain"),
    Notice("all-rights-reserved", "all rights reserved"),
)

_WORD_PATTERN = re.compile(NORMALIZED_WORD_PATTERN)
_SEPARATORS_AS_SPACES = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
)
_LOCATION_FIELDS = dict.fromkeys(
    ["edits", "first_word", "last_word", "start", "end"], pa.int64()
)
_HIT_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "score": pa.float64(),
        **_LOCATION_FIELDS,
    }
)


def find_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, characters_per_edit: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``notices`` (the license notice matches) for each row.

    Texts are compared as words after lowercasing A-Z and removing ASCII punctuation. A match may
    differ from its notice by one edit per ``characters_per_edit`` characters of the phrase.

    Each match has ``label``, ``phrase``, ``edits``, ``score`` (1 minus the edits per character),
    ``first_word`` and ``last_word`` (zero-based), and ``start`` and ``end`` (code point offsets, end
    exclusive). When matches overlap, those with the fewest edits are kept, so exact matches are
    never dropped.

    A null or empty text has no words. Duplicate rows and null ids are handled like any other row.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    matcher = _NoticeMatcher(notices, characters_per_edit)
    return_type = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_HIT_TYPE)})
    scan_result = apply_text_udf(
        lambda texts: list(map(matcher, as_bytes(texts))), return_type, text_or_empty()
    )
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice], characters_per_edit: int):
        self._seeds = ahocorasick.Automaton()
        for notice in notices:
            max_edits = len(notice.phrase) // characters_per_edit
            boundaries = [
                len(notice.phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seed = notice.phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, max_edits, end)]
                )
        self._seeds.make_automaton()

    def __call__(self, text: bytes) -> tuple[int, list[dict]]:
        lowered = text.lower()
        words = lowered.translate(_SEPARATORS_AS_SPACES).split()
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = {
            (notice, max_edits, end_index + 1 - seed_end)
            for end_index, seed_entries in self._seeds.iter(normalized)
            for notice, max_edits, seed_end in seed_entries
        }
        matches = {
            _verify_candidate(normalized, *candidate) for candidate in candidates
        } - {None}
        return len(words), (
            _select_best_hits(_locate_matches(matches, lowered)) if matches else []
        )


def _verify_candidate(
    normalized: str, notice: Notice, max_edits: int, offset: int
) -> tuple | None:
    """Return ``(notice, edits, start, end)`` for the best match near ``offset``, or None."""
    phrase = re.escape(notice.phrase)
    for edits in range(max_edits + 1):
        start = max(offset - edits - 1, 0)
        window = normalized[start : offset + len(notice.phrase) + edits + 1]
        if match := regex.search(f" ((?:{phrase}){{e<={edits}}}) ", window):
            return notice, edits, start + match.start(1), start + match.end(1)
    return None


def _locate_matches(matches: set[tuple], lowered: bytes) -> list[dict]:
    """Map match offsets in the normalized text to word indices and offsets in the original text."""
    spans = [
        word.span() for word in _WORD_PATTERN.finditer(lowered.decode(errors="replace"))
    ]
    word_ends = list(accumulate(end - start + 1 for start, end in spans))
    hits = []
    for notice, edits, start, end in matches:
        first = bisect_right(word_ends, start)
        last = bisect_right(word_ends, end - 1)
        location = zip(
            _LOCATION_FIELDS, (edits, first, last, spans[first][0], spans[last][1])
        )
        hits.append(vars(notice) | dict(location, score=1 - edits / len(notice.phrase)))
    return hits


def _select_best_hits(hits: list[dict]) -> list[dict]:
    best_hits, edits_by_word = [], {}
    for hit in sorted(hits, key=lambda hit: hit["edits"]):
        word_indices = range(hit["first_word"], hit["last_word"] + 1)
        if all(
            edits_by_word.get(i, hit["edits"]) == hit["edits"] for i in word_indices
        ):
            edits_by_word.update(dict.fromkeys(word_indices, hit["edits"]))
            best_hits.append(hit)
    return sorted(best_hits, key=lambda hit: (hit["start"], hit["end"], hit["phrase"]))
