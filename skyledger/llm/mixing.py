"""Mix sources to target weights using Sainte-Lague apportionment, in pure Spark SQL.

The mix consists of blocks with a fixed word count, each a "seat" in the apportionment: every
source's target is divided by 1, 3, 5, ..., and the highest quotients are allocated a block. Shards
are filled in allocation order, so each has integer quotas close to the target proportions. Block
contents are assigned afterwards: a source's documents are concatenated in a seeded order, once per
epoch, and its n-th seat maps to the n-th block of that sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    document_key,
    text_or_empty,
    row_struct,
)
from skyledger.llm.offsets import with_offsets
from skyledger.operators.skew import lookup_join
from skyledger.storage.scratch import materialize

_QUOTIENTS_PER_BATCH = 2000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` are assigned round-robin to the sources, sorted by code point with nulls last.
    The total target is ``volume`` times the corpus word count, with each source capped at
    ``max_epochs`` epochs. The block size is ``max_block_words``, reduced if necessary so that the
    average source is allocated ``min_blocks_per_source`` blocks.
    """

    weights: Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: int = 2
    max_block_words: int = 256
    min_blocks_per_source: int = 1000
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights) <= 0 or self.max_epochs < 1:
            raise ValueError("weights must be positive, and max_epochs at least 1")


@dataclass(frozen=True)
class MixPlan:
    """The document layout and block allocation of a mix.

    ``documents`` has one row per input row, identified by ``number``, with its ``key``, ``source``
    and ``size`` and its source's ``source_size`` and ``target``. ``seats`` maps each allocated
    ``block`` of a source to a ``shard`` and a ``slot`` within that shard.
    """

    documents: DataFrame
    seats: DataFrame
    block_words: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Return the block count per shard and source: ``shard, source, n_blocks``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("n_blocks"))

    def pieces(self) -> DataFrame:
        """Return the document slices that fill each block.

        Output columns: ``shard, slot, number, doc_id, epoch, first_word, n_words``.
        """
        start = F.col("start") + F.col("epoch") * F.col("source_size")
        end = start + F.col("size")
        blocks = F.sequence(
            _int_div(start, self.block_words), _int_div(end - 1, self.block_words)
        )
        slice_start = F.greatest(start, F.col("block") * self.block_words)
        slice_end = F.least(end, (F.col("block") + 1) * self.block_words)
        return (
            self.documents.filter("size > 0")
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
            )
            .withColumn("block", F.explode(blocks))
            .withColumns(
                {"first_word": slice_start - start, "n_words": slice_end - slice_start}
            )
            .join(self.seats.drop("source"), ["source_number", "block"])
            .select(
                "shard",
                "slot",
                "number",
                "key.doc_id",
                "epoch",
                "first_word",
                "n_words",
            )
        )

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled across all epochs."""
        word_counts = (
            self.pieces().groupBy("number").agg(F.sum("n_words").alias("taken"))
        )
        return self.documents.join(word_counts, "number", "left").fillna({"taken": 0})


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Build a deterministic mix plan for ``docs``, which must also have a ``source`` column.

    Sizes are counts of words delimited by ASCII whitespace. A null source is treated as its own
    source, duplicate rows count as separate documents, and documents without words are never
    sampled. Ties between quotients are broken by source order.

    Null text is treated as empty, and null ids are preserved. Long texts are not truncated, extra
    columns are ignored, and empty input produces no rows.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WHITESPACE_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(docs.select(document_key().alias("key"), "source", size))
    source_order = F.asc_nulls_last("source")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_offsets(
        sources,
        [source_order],
        source_number=F.lit(1),
        source_start=F.col("source_size"),
    )
    sources = _with_targets(materialize(sources), config)

    mean_target, total_target = (
        sources.agg(F.avg("target"), F.sum("target")).fillna(0).first()
    )
    block_words_limit = int(mean_target / config.min_blocks_per_source + 1e-6)
    block_words = max(min(block_words_limit, config.max_block_words), 1)
    num_blocks = int(total_target / block_words + 0.501)
    allocations = _apportion_blocks(
        sources, num_blocks, block_words, config.blocks_per_shard
    )

    seeded_order = [source_order, F.xxhash64(F.lit(config.seed), "key"), "key"]
    doc_offsets = with_offsets(
        doc_sizes, seeded_order, number=F.lit(1), start=F.col("size")
    )
    # Wrap the join key in a struct for null-safe equality, so the null source also matches.
    doc_offsets, sources, doc_sizes = (
        df.withColumn("origin", F.struct("source"))
        for df in (doc_offsets, sources, doc_sizes)
    )
    documents = lookup_join(
        doc_offsets, sources.drop("source"), "origin", drawn_from=doc_sizes
    )
    documents = documents.withColumn("start", F.col("start") - F.col("source_start"))
    return MixPlan(
        documents.drop("origin", "source_start"),
        allocations,
        block_words,
        config.max_epochs,
    )


def resample_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as the mix samples it.

    Texts are never split: the document in which a source's last block ends gets one more copy if
    at least half of it is sampled. Rows with the same id, text and source are all represented by
    one of them.
    """
    num_copies = _int_div(2 * F.col("taken") + F.col("size"), 2 * F.col("size"))
    sampled = plan_mix(docs, config).taken().filter("taken > 0")
    copies = sampled.select(
        F.explode(F.array_repeat(F.struct("key", "source"), num_copies.cast("int")))
    )
    join_key = F.struct(document_key().alias("key"), "source").alias("identity")
    unique_docs = docs.select(join_key, row_struct()).dropDuplicates(["identity"])
    return lookup_join(
        materialize(copies.toDF("identity")), unique_docs, "identity"
    ).select("row.*")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, each source's weighted share, redistributing the excess of capped sources."""
    weights = F.array(*(F.lit(float(weight)) for weight in config.weights))
    weight = F.get(weights, (F.col("source_number") % len(config.weights)).cast("int"))
    capacity = config.max_epochs * F.col("source_size")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= words_per_weight * weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, words_per_weight * weight)
            )
        words_per_weight = (
            config.volume * total_words - capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped


def _apportion_blocks(
    sources: DataFrame, num_blocks: int, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate ``num_blocks`` blocks by highest quotient, excluding any entirely past a target."""
    last_block = F.ceil(F.col("target") / block_words) - 1
    batches = F.sequence(F.lit(0), last_block, F.lit(_QUOTIENTS_PER_BATCH))
    blocks = F.sequence(
        "batch", F.least(F.col("batch") + _QUOTIENTS_PER_BATCH - 1, last_block)
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    candidates = (
        sources.filter("target > 0")
        .withColumn("batch", F.explode(batches))
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source", "batch"
        )
        .withColumn("block", F.explode(blocks))
        .select("source", "source_number", "block", quotient.alias("quotient"))
    )
    ranked = with_offsets(
        candidates, [F.desc("quotient"), "source_number"], seat=F.lit(1)
    )
    shard = _int_div(F.col("seat"), blocks_per_shard)
    slot = F.col("seat") % blocks_per_shard
    return ranked.filter(F.col("seat") < num_blocks).select(
        "source", "source_number", "block", shard.alias("shard"), slot.alias("slot")
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
