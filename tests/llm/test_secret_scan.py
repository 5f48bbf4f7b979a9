"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import html
import json
import lzma
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import secret_scan
from skyledger.llm.secret_scan import find_secrets
from tests.llm.corpora import documents, edge_case_rows

SECRET = "password=made-up-value"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
COMPRESSORS = {
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "zstd": zstandard.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
}
ENCODERS = [
    base64.b64encode,
    base64.urlsafe_b64encode,
    base64.encodebytes,
    lambda data: quote(data, safe="").encode(),
    lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    *(
        lambda data, compress=compress: base64.b64encode(compress(data))
        for compress in COMPRESSORS.values()
    ),
]


def scan(text: str, byte_budget: int = 1 << 22) -> list[tuple]:
    return secret_scan.scan_text(text.encode(), byte_budget)


def test_reports_code_point_offsets_for_plaintext_secrets():
    assert scan(f"é😀 API_KEY': '{'a1' * 16}' {ACCESS_KEY}") == [
        ("assign", 3, 46, ""),
        ("hex", 14, 46, ""),
        ("access", 48, 68, ""),
    ]


def test_short_matches_are_dropped_but_still_consume_input():
    assert (
        scan(f"token=1234567 {ACCESS_KEY[:15]} {'f' * 31} token=secret: long-enough")
        == []
    )


@pytest.mark.parametrize(
    "hidden",
    [
        "password%3Dmade-up-value",
        "%2570assword%25253Dmade-up-valu%65",
        "pass\\u0077ord\\x3dmade-up-value",
        "password&amp;#x3D;made-up-value",
        "ｐａｓｓｗｏｒｄ＝made-up-value",
        "pass​word=made-up-value",
    ],
)
def test_reports_exact_span_for_partially_escaped_secret(hidden):
    assert scan(f"é%20 {hidden} %41") == [("assign", 5, 5 + len(hidden), "escapes")]


@pytest.mark.parametrize("outer", [str, json.dumps, html.escape, quote_plus])
@pytest.mark.parametrize("inner", [json.dumps, html.escape, quote_plus])
def test_finds_assignment_in_json_strings_html_and_form_data(inner, outer):
    text = outer(inner('{"password": "made-up-value"}'))
    ((kind, start, end, _),) = scan(text)
    assert (kind, start, end) == (
        "assign",
        text.index("password"),
        text.index("value") + 5,
    )


def test_finds_escaped_and_line_wrapped_base64_secrets_in_json():
    escaped = "".join(f"\\u{ord(char):04x}" for char in SECRET)
    # The secret spans the first line break in the base64 output.
    wrapped = base64.encodebytes(f"{'? ' * 24}{SECRET}".encode()).decode()
    for encoded in (escaped, wrapped):
        assert [kind for kind, *_ in scan(json.dumps(encoded).replace("/", r"\/"))] == [
            "assign"
        ]


def test_long_runs_of_escape_characters_produce_no_findings():
    assert scan("\\" * 200_000 + " " + "+" * 200_000) == []


@pytest.mark.parametrize("prefix", ["", "/", "x/", "/x/"])
def test_base64_span_maps_to_encoded_secret_at_any_alignment(prefix):
    encoded = base64.b64encode(f"hello {ACCESS_KEY}0 and more".encode()).decode()
    assert scan(prefix + encoded) == [
        ("access", len(prefix) + 8, len(prefix) + 36, "base64")
    ]


@pytest.mark.parametrize("name", COMPRESSORS)
def test_finds_secrets_in_compressed_streams(name):
    encoded = base64.b64encode(COMPRESSORS[name](f"{SECRET} ".encode() * 50)).decode()
    assert ("assign", 2, 2 + len(encoded.rstrip("=")), f"base64/{name}") in scan(
        f"a {encoded} b"
    )


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.sampled_from(ENCODERS), max_size=4))
def test_decodes_nested_encodings_and_reports_spans_within_outer_layer(encoders):
    data = SECRET.encode()
    for encode in encoders:
        data = encode(data)
    findings = scan(f"é, {data.decode()}, z")
    assert "assign" in [kind for kind, *_ in findings]
    assert all(3 <= start < end <= 3 + len(data) for _, start, end, _ in findings)


def test_reports_each_occurrence_of_encoded_secret_once():
    encoded = base64.b64encode(SECRET.encode()).decode()
    assert [start for _, start, *_ in scan(f"{encoded} %20 {encoded}")] == [
        0,
        len(encoded) + 5,
    ]


def test_terminates_on_stream_that_decompresses_to_itself(monkeypatch):
    monkeypatch.setitem(secret_scan._DECOMPRESSORS, "zlib", lambda data, _: bytes(data))
    assert {(kind, via) for kind, _, _, via in scan(f"x^ {SECRET}")} == {
        ("assign", ""),
        ("assign", "zlib"),
    }


def test_flags_decompression_bomb_and_still_reports_plaintext_secrets():
    bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 20_000_000))).decode()
    assert [kind for kind, *_ in scan(f"{bomb} {SECRET}", 100_000)] == [
        "unopened",
        "assign",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), (1, "word " * 100_000 + SECRET)]
    results = find_secrets(documents(spark, rows)).collect()
    assert [row.doc_id for row in results] == [row[0] for row in rows]
    assert [tuple(s) for row in results for s in row.secrets] == [
        ("assign", 500_000, 500_022, "")
    ]
    assert find_secrets(documents(spark, [])).collect() == []
