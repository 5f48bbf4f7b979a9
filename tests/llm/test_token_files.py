from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm import range_coder, tokenizing
from skyledger.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_ids,
)
from skyledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import documents, edge_case_rows, generate_text

RNG = np.random.default_rng(0)
STREAMS = {
    "empty": np.arange(0),
    "single": np.array([7]),
    "constant": np.full(3 * BLOCK_IDS, 50_256),
    "distinct": np.arange(2 * BLOCK_IDS + 1) * 61,
    "coin": RNG.integers(0, 2, 5 * BLOCK_IDS - 1),
    "zipf": RNG.zipf(1.2, 200 * BLOCK_IDS + 17) % 250_000,
}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bits_per_id(ids) -> float:
    return 8 * sum(map(len, encode_ids(np.array(ids)))) / len(ids)


@pytest.mark.parametrize("name", STREAMS)
def test_encode_decode_round_trip(name):
    assert decode_blocks(encode_ids(STREAMS[name])).tolist() == STREAMS[name].tolist()


def test_blocks_encode_and_decode_independently(monkeypatch):
    ids = STREAMS["zipf"][: 5 * BLOCK_IDS + 9]
    blocks = encode_ids(ids)
    monkeypatch.setattr(range_coder, "BLOCKS_AT_ONCE", 2)
    assert encode_ids(ids[3 * BLOCK_IDS : 4 * BLOCK_IDS]) == [blocks[3]]
    decoded = decode_blocks([blocks[3], blocks[0], blocks[5]])
    assert decoded.tolist() == [
        *ids[3 * BLOCK_IDS : 4 * BLOCK_IDS],
        *ids[:BLOCK_IDS],
        *ids[-9:],
    ]


def test_each_context_order_improves_compression():
    assert bits_per_id(RNG.choice(16, BLOCK_IDS, p=[0.85] + [0.01] * 15)) < 2.2
    assert bits_per_id([n % 16 for n in range(BLOCK_IDS)]) < 0.5
    # Each of 0, 1 and 2 can be followed by all three, so predicting the next ID needs order-2 context.
    assert bits_per_id([0, 0, 1, 0, 2, 1, 1, 2, 2] * 227) < 0.4


def test_detects_corrupt_blocks():
    valid_block, block = encode_ids(STREAMS["zipf"][: BLOCK_IDS + 300])
    # Deliberately corrupt the block's length, checksum, alphabet or encoded data, or truncate it.
    offsets = (0, 5, 9, 40, len(block) - 150)
    bit_flipped = [
        block[:offset] + bytes([block[offset] ^ 0x10]) + block[offset + 1 :]
        for offset in offsets
    ]
    for corrupt_block in (*bit_flipped, block[:-150], block[:5]):
        with pytest.raises(CorruptBlockError):
            decode_blocks([valid_block, corrupt_block])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 20_000)
    fragments = [*" " * 4, *"\n\t.,'#|<a7Zéß×😀  　\u0085\x1c\x00", "'s", "'ll", "the"]
    fragments += ["<|endoftext|>", "\n\n", "÷", "\xa0\xa0", "é"]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(0)
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    for _ in range(60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_token_files_contain_all_documents_in_order(spark, as_if_huge, tmp_path):
    rows = [
        (i * 37 % 101 - 50, generate_text(i, i)) for i in range(101)
    ] + edge_case_rows()
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows), path, tokenizer_file(), frame_ids=3000)
    results = read_token_files(spark, path).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in results
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in rows
    )
    sorted_doc_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.doc_id for row in results] == sorted_doc_ids
    assert [row.start for row in results] == [
        0,
        *(row.start + row.n_tokens for row in results[:-1]),
    ]

    files = sorted(Path(path).glob("part-*"))
    frames = [
        frame for file in files for frame in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(frames) > len(files) > 1 and sum(frames, []) == sorted_doc_ids


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), tokenizer_file())
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
