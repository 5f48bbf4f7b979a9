"""Encode texts with the ``tokenizers`` library, caching token ids per word."""

from __future__ import annotations

import codecs
import json
import re
import string
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.arrays import concat_ranges, start_offsets
from skyledger.llm.words import hash_spans

_CACHE_SLOTS = 1 << 22
_CACHED_IDS = 8 << 20
_PIECE_BATCH_SIZE = 4096
# A word of ASCII and Latin-1 letters, which the pre-tokenizer never splits.
_SIMPLE_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+")


def _is_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits text only on the byte-level regex and its added tokens."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or model.get("dropout")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not re.fullmatch("[!-~]+", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _byte_level_alphabet() -> str:
    """Map each byte to a character: itself if printable, otherwise the next substitute above U+00FF."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 0xFF)
    )
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


class TextEncoder:
    """Encodes texts using a JSON tokenizer ``definition``, without adding special tokens.

    For byte-level tokenizers, texts are split into roughly word-sized pieces, whose token ids are
    stored in a fixed-size cache keyed by 64-bit hash. Other tokenizers encode whole texts uncached.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_byte_level(config)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        punctuation = set(string.punctuation).difference(*added_tokens)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        # Non-ASCII whitespace in UTF-8 starts with C2, E1, E2 or E3.
        ambiguous_bytes = {
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(token.encode()[0] for token in added_tokens),
        }
        self._starts_word = bytes(
            byte > 0x20 and byte not in ambiguous_bytes for byte in range(256)
        )
        self._has_added_words = any(token.isalpha() for token in added_tokens)
        self._model = self._tokenizer.model
        self._characters = _byte_level_alphabet()
        self._ids = np.empty(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._ids_used = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 ``texts`` and the token count per text."""
        joined = b"".join(texts)
        if not (self._can_cut and joined):
            ids_per_text = [self._tokenize(text) for text in texts]
            return np.fromiter(chain(*ids_per_text), self._ids.dtype), np.array(
                [len(ids) for ids in ids_per_text]
            )
        text_bounds = np.cumsum([0, *map(len, texts)])
        bounds = self._cuts(joined, text_bounds)
        starts, counts = self._look_up(joined, bounds).T
        token_offsets = np.concatenate([[0], np.cumsum(counts)])[
            np.searchsorted(bounds, text_bounds)
        ]
        return self._ids.take(concat_ranges(starts, counts)), np.diff(token_offsets)

    def _cuts(self, text: bytes, text_bounds: np.ndarray) -> np.ndarray:
        """Return ``text_bounds`` plus offsets where the pre-tokenizer splits regardless of context.

        These are before a space that precedes a word, on both sides of a line feed that precedes a
        word, and between a Latin-1 letter and a punctuation mark.
        """
        data = np.frombuffer(text, np.uint8)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
        starts_word = np.frombuffer(text.translate(self._starts_word), bool).copy()
        starts_word[text_bounds[text_bounds < len(data)]] = False
        ends_line = (data[:-1] == 0x0A) & starts_word[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = ends_line | ((data[:-1] == 0x20) & starts_word[1:])
        is_punctuation = np.frombuffer(text.translate(self._is_mark), bool)
        is_boundary[1:-1] |= ends_line | (is_letter[:-1] & is_punctuation[1:])
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, text: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return the cache offset and token count of each piece between ``bounds``, filling misses."""
        if self._ids_used + len(text) > len(self._ids):
            self._ids, self._ids_used = (
                np.empty(_CACHED_IDS + len(text), self._ids.dtype),
                0,
            )
            self._slots = np.zeros((_CACHE_SLOTS, 2), np.uint64)

        hashes = hash_spans(np.frombuffer(text, np.uint8), bounds[:-1], np.diff(bounds))
        slots = (hashes & (_CACHE_SLOTS - 1)).view(np.int64)
        cached = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(cached[:, 0] != hashes)
        new_hashes, first_indices, inverse = np.unique(hashes[misses], True, True)
        new_indices = misses[first_indices]
        pieces = [
            text[a:b]
            for a, b in zip(
                bounds[new_indices].tolist(), bounds[new_indices + 1].tolist()
            )
        ]
        entries = np.column_stack([new_hashes, self._store(pieces).view(np.uint64)])
        cached[misses] = entries[inverse]
        unique_slots, entry_indices = np.unique(slots[new_indices], return_index=True)
        self._slots[unique_slots] = entries[entry_indices]
        return cached.view(np.int32)[:, 2:]

    def _store(self, pieces: list[bytes]) -> np.ndarray:
        spans = np.empty((len(pieces), 2), np.int32)
        for offset in range(0, len(pieces), _PIECE_BATCH_SIZE):
            ids = [
                self._tokenize(piece)
                for piece in pieces[offset : offset + _PIECE_BATCH_SIZE]
            ]
            counts = np.fromiter(map(len, ids), np.int32)
            start, self._ids_used = self._ids_used, self._ids_used + counts.sum()
            self._ids[start : self._ids_used] = np.fromiter(
                chain(*ids), self._ids.dtype
            )
            spans[offset : offset + len(ids)] = np.column_stack(
                [start + start_offsets(counts), counts]
            )
        return spans

    def _tokenize(self, piece: bytes) -> list[int]:
        if (
            self._can_cut
            and not self._has_added_words
            and _SIMPLE_WORD_PATTERN.fullmatch(piece)
        ):
            word, _ = codecs.charmap_decode(piece, "strict", self._characters)
            return [token.id for token in self._model.tokenize(word)]
        return self._tokenizer.encode(
            piece.decode(errors="replace"), add_special_tokens=False
        ).ids
