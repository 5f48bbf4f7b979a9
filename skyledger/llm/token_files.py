"""Read and write the corpus as a single stream of token ids, stored in range-coded blocks.

Each shard is one Parquet file, so Spark handles commits and recovers from executor loss. Shards are
ordered by ``doc_id``. Each row is a frame of whole documents, holding a few million token ids:

- ``shard`` and ``first_id``: the shard, and the frame's token offset within it.
- ``n_ids``, ``doc_ids`` and ``lengths``: the frame's token count, its documents, and their token counts.
- ``blocks``: the token ids in ``range_coder`` format. Token ``n`` is in block ``n // BLOCK_IDS``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.buckets import LARGE_ROW_PARQUET_OPTIONS
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.offsets import partition_by_range, compute_partition_offsets
from skyledger.llm.range_coder import (
    BLOCK_IDS,
    BLOCKS_AT_ONCE,
    decode_blocks,
    encode_ids,
)
from skyledger.llm.tokenizing import TextEncoder
from skyledger.llm.words import SMALL_BATCH_CONF, as_bytes, split_batches
from skyledger.session import changed_settings

_FRAME_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "first_id": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)

_Document = tuple[int, int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    frame_ids: int = BLOCK_IDS * BLOCKS_AT_ONCE,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to the new directory ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Every row is a document,
    including duplicates, and an empty document is just ``eos_id``. Rows sharing a ``doc_id`` are
    ordered by text hash. A frame holds at most ``frame_ids`` tokens, or a single longer document.

    Null text is treated as empty, and null ids sort last. Long texts are not truncated, other
    columns are ignored, and empty input produces files with no frames.
    """
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves its cache.
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    eos_dtype = np.min_scalar_type(eos_id)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Document]:
        for batch in split_batches(batches):
            if "ready" not in encoder_bc.value:
                encoder_bc.value["ready"] = TextEncoder(encoder_bc.value["definition"])
            ids, counts = encoder_bc.value["ready"].encode(as_bytes(batch["text"]))
            ids = ids.astype(np.promote_types(ids.dtype, eos_dtype), copy=False)
            ids_per_doc = np.split(
                np.insert(ids, np.cumsum(counts), eos_id), np.cumsum(counts + 1)[:-1]
            )
            yield from zip(
                batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), ids_per_doc
            )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for frame in _group_into_frames(tokenize_batches(batches), frame_ids):
            shards, doc_ids, ids_per_doc = zip(*frame)
            lengths = [len(ids) for ids in ids_per_doc]
            blocks = encode_ids(np.concatenate(ids_per_doc))
            row = (shards[0], token_offset, sum(lengths), doc_ids, lengths, blocks)
            yield pa.record_batch([[value] for value in row], schema=_FRAME_SCHEMA)
            token_offset += sum(lengths)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sharded = partition_by_range(
        texts, [F.asc_nulls_last("doc_id"), "text_hash"], "shard"
    )
    frames = sharded.mapInArrow(encode_shard, from_arrow_schema(_FRAME_SCHEMA))
    try:
        with changed_settings(docs.sparkSession, SMALL_BATCH_CONF):
            frames.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    finally:
        encoder_bc.destroy()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files into one row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's global token offset. ``ids`` is binary, with four little-endian
    bytes per token. A checksum mismatch in any block fails the job.
    """
    frames = spark.read.schema(from_arrow_schema(_FRAME_SCHEMA)).parquet(path)
    with_offsets = frames.join(
        compute_partition_offsets(frames, "shard", shard_start=F.col("n_ids")), "shard"
    )
    return with_offsets.mapInArrow(
        _read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _group_into_frames(
    documents: Iterable[_Document], frame_ids: int
) -> Iterator[list[_Document]]:
    frame, size = [], 0
    for shard, doc_id, ids in documents:
        if frame and size + len(ids) > frame_ids:
            yield frame
            frame, size = [], 0
        frame.append((shard, doc_id, ids))
        size += len(ids)
    if frame:
        yield frame


def _read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            (frame,) = batch.slice(index, 1).to_pylist()
            ids = decode_blocks(frame["blocks"])
            lengths = np.array(frame["lengths"])
            offsets = np.append(0, np.cumsum(lengths))
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": frame["shard_start"] + frame["first_id"] + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )
