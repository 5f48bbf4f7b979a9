"""Detect credentials in text, including under arbitrarily nested escapes, base64 and compression.

The layers of a text are processed breadth-first. Each layer is scanned, and anything that can be
decoded from it is queued, until no new layers appear. Each layer maps its byte offsets to its
parent's, so every finding is reported at its position in the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.words import as_bytes, apply_text_udf

# Maps each kind of secret to its regex and the minimum length of the capture group.
SECRET_PATTERNS = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 16),
    "hex": (rb"([0-9a-f]{32,})", 32),
}
UNDECODED_KIND = "unopened"

# Single-character escapes and obfuscations. A plus sign decodes to a space only next to an escaped
# ":" or "=", since elsewhere it may be base64. The last alternatives match full-width forms, NUL
# (as in UTF-16), zero-width characters, and line breaks in wrapped base64.
_ESCAPE_PATTERN = re.compile(
    rb"""
      \+ (?P<space> (?<=%3[AaDd]\+) \+* | \+{0,7} (?=%3[AaDd]))
    | % (?P<nested_space> (?<=253[AaDd]%) (?:25)* 2[Bb] | (?:25)* 2[Bb] (?=%(?:25)+3[AaDd]))
    | % (?:25)* (?P<url>[0-9A-Fa-f]{2})
    | \\ (?P<unicode>u[0-9A-Fa-f]{4} | x[0-9A-Fa-f]{2} | U000[0-9A-Fa-f]{5})
    | \\ (?P<quoted>["'/\\nr])
    | & (?:amp;)* (?P<named>quot | apos | colon | equals | plus | sol | percnt | bsol) ;
    | & (?:amp;)* \# (?P<entity>[0-9]{1,6} | [xX][0-9A-Fa-f]{1,5}) ;
    | \xEF (?P<full_width>\xBC[\x81-\xBF] | \xBD[\x80-\x9E])
    | \x00 | \xE2\x80[\x8B-\x8D] | \xE2\x81\xA0 | \xEF\xBB\xBF
    | \n (?<=[A-Za-z0-9+/]{60}\n) | \r\n (?<=[A-Za-z0-9+/]{60}\r\n)
    """,
    re.VERBOSE,
)
# The shortest secret, "token=" plus eight characters, encodes to 19 base64 characters.
_BASE64_PATTERN = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{19,}")
_COMPRESSION_MAGIC_PATTERN = re.compile(
    rb"\x1F(?P<gzip>\x8B\x08) | \x78(?P<zlib>[\x01\x5E\x9C\xDA]) | \x28(?P<zstd>\xB5\x2F\xFD)"
    rb"| B(?P<bzip2>Zh[1-9]1AY) | \xFD(?P<xz>7zXZ\x00)",
    re.VERBOSE,
)
_DECOMPRESSORS: dict[str, Callable[[memoryview, int], bytes]] = {
    "gzip": lambda data, max_bytes: zlib.decompressobj(31).decompress(data, max_bytes),
    "zlib": lambda data, max_bytes: zlib.decompressobj().decompress(data, max_bytes),
    "zstd": lambda data, max_bytes: zstandard.ZstdDecompressor()
    .stream_reader(data)
    .read(max_bytes),
    "bzip2": lambda data, max_bytes: bz2.BZ2Decompressor().decompress(data, max_bytes),
    "xz": lambda data, max_bytes: lzma.LZMADecompressor().decompress(data, max_bytes),
}
_DECODE_BUDGET_PER_BYTE = 64

_SECRET_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "via": "string"}
)

Span = tuple[int, int]


def find_secrets(docs: DataFrame, base_budget_bytes: int = 32 << 20) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end, via)``.

    Spans are end-exclusive code point offsets, sorted by start and then in ``SECRET_PATTERNS``
    order. ``via`` lists the decodings from outermost to innermost, e.g. ``base64/gzip``, and is
    empty for plaintext secrets. A secret in a compressed stream gets the span of the whole stream.

    A text's decoded layers are limited to 64 times its size plus ``base_budget_bytes``. Content
    over this budget, such as a decompression bomb, is not assumed to be clean: its span is
    reported with the kind ``unopened``.

    Null or empty text has no secrets. Duplicate rows and null ids are processed like any other
    row. Long texts are not truncated, extra columns are ignored, and empty input produces no rows.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [scan_text(text, base_budget_bytes) for text in as_bytes(texts)]

    secrets = apply_text_udf(scan_batch, pa.list_(_SECRET_TYPE), text_or_empty())
    return docs.select("doc_id", secrets.alias("secrets"))


@dataclass(frozen=True)
class _LayerOrigin:
    """Records how a layer was decoded from its parent. The original text has no parent."""

    decoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None
    parent: _LayerOrigin | None = None

    def trace(self, start: int, end: int) -> tuple[Span, str]:
        """Map a span of this layer to the original text, and return it with the decoding path."""
        origin, decodings = self, []
        while origin.parent:
            start, end = origin.to_parent(start, end)
            decodings.append(origin.decoding)
            origin = origin.parent
        return (start, end), "/".join(reversed(decodings))


def scan_text(text: bytes, base_budget_bytes: int) -> list[tuple[str, int, int, str]]:
    """Return the secrets in one UTF-8 text. See ``find_secrets`` for the format."""
    findings: dict[tuple[str, Span], str] = {}
    seen: set[tuple[bytes, Span]] = set()
    budget = base_budget_bytes + _DECODE_BUDGET_PER_BYTE * len(text)
    worklist = deque([(text, _LayerOrigin())])
    while worklist:
        layer, origin = worklist.popleft()
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for match in re.finditer(pattern, layer):
                if len(match[1]) >= min_length:
                    span, via = origin.trace(*match.span())
                    findings.setdefault((kind, span), via)

        for decoding, child, to_parent in _decode_layers(layer, lambda: budget + 1):
            child_origin = _LayerOrigin(decoding, to_parent, origin)
            span, via = child_origin.trace(0, len(child))
            # Identical content at the same span means a cycle or another path to a visited layer.
            dedup_key = (hashlib.blake2b(child).digest(), span)
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child) > budget:
                findings.setdefault((UNDECODED_KIND, span), via)
            worklist.append((child[:budget], child_origin))
            budget = max(budget - len(child), 0)
    return _to_code_point_spans(text, findings) if findings else []


def _to_code_point_spans(
    text: bytes, findings: dict[tuple[str, Span], str]
) -> list[tuple]:
    character_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    secrets = [
        (kind, *np.searchsorted(character_starts, span).tolist(), via)
        for (kind, span), via in findings.items()
    ]
    return sorted(
        secrets,
        key=lambda s: (s[1], [*SECRET_PATTERNS, UNDECODED_KIND].index(s[0]), s[2]),
    )


def _decode_layers(
    layer: bytes, get_max_bytes: Callable[[], int]
) -> Iterator[tuple[str, bytes, Callable]]:
    """Yield ``(decoding, content, to_parent)`` for each non-empty direct child of ``layer``."""
    if escapes := list(_ESCAPE_PATTERN.finditer(layer)):
        unescaped, to_parent = _unescape(layer, escapes)
        if unescaped:
            yield "escapes", unescaped, to_parent

    for match in _BASE64_PATTERN.finditer(layer):
        # Unrelated characters may precede the data, so try all four alignments.
        for start in range(match.start(), match.start() + 4):
            encoded = layer[start : match.end()]
            decoded = base64.urlsafe_b64decode(encoded + b"A" * (-len(encoded) % 4))
            yield "base64", decoded[: len(encoded) * 3 // 4], partial(
                _base64_span, start
            )

    for header in _COMPRESSION_MAGIC_PATTERN.finditer(layer):
        stream = memoryview(layer)[header.start() :]
        try:
            content = _DECOMPRESSORS[header.lastgroup](stream, get_max_bytes())
        except (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
            continue
        if content:
            yield header.lastgroup, content, lambda *_, start=header.start(): (
                start,
                len(layer),
            )


def _base64_span(first_digit: int, start: int, end: int) -> Span:
    return first_digit + start * 4 // 3, first_digit + (end * 4 + 2) // 3


def _unescape(
    layer: bytes, escapes: list[re.Match]
) -> tuple[bytes, Callable[[int, int], Span]]:
    """Return the unescaped ``layer`` and a function that maps its spans back to the input.

    The text around each escape is preserved so that partially escaped secrets are detected.
    """
    unescaped, starts, ends = bytearray(), [0], [0]
    spans = [(0, 0), *(escape.span() for escape in escapes)]
    for escape, (_, prev_end) in zip(escapes, spans):
        unescaped += layer[prev_end : escape.start()]
        starts.append(len(unescaped))
        unescaped += _decode_escape(escape)
        ends.append(len(unescaped))
    unescaped += layer[spans[-1][1] :]

    def to_source_span(offset: int) -> Span:
        escape_index = bisect_right(starts, offset) - 1
        source_offset = spans[escape_index][1] + offset - ends[escape_index]
        return (
            spans[escape_index]
            if offset < ends[escape_index]
            else (source_offset, source_offset + 1)
        )

    return bytes(unescaped), lambda start, end: (
        to_source_span(start)[0],
        to_source_span(end - 1)[1],
    )


def _decode_escape(escape: re.Match) -> bytes:
    if not escape.lastgroup:
        return b""
    code = escape[escape.lastgroup]
    match escape.lastgroup:
        case "url":
            return bytes([int(code, 16)])
        case "space" | "nested_space":
            return b" "
        case "quoted":
            return {b"n": b"\n", b"r": b"\r"}.get(code, code)
        case "named":
            return html.unescape(f"&{code.decode()};").encode()
        case "full_width":
            return bytes([ord(escape[0].decode()) - 0xFEE0])
        case _:
            return chr(int(code) if code.isdigit() else int(code[1:], 16)).encode(
                errors="replace"
            )
