"""Similarity self-join on a sparse binary matrix, using a blocked product with tile pruning.

Each row has a ``node`` id, the ``size`` of its shingle set, the ``shingles`` it shares with other
rows (rarest first), the number of ``copies`` it represents, and an ``anchor``: a blocking key that
similar rows tend to share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tiles import LINKED_ROWS_SCHEMA, multiply_tile
from skyledger.operators.skew import lookup_join
from skyledger.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and block size limits.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. A matrix block is limited to roughly ``block_rows`` rows or
    ``block_entries`` entries.
    """

    shingle_words: int = 5
    percent: int = 80
    block_rows: int = 1000
    block_entries: int = 300_000

    def blocks_needed(self) -> Column:
        """Return an aggregate expression for the number of blocks that a group of rows needs."""
        row_cost = F.greatest(
            F.col("size"), F.lit(self.block_entries // self.block_rows)
        )
        return F.ceil(F.sum(row_cost) / self.block_entries).alias("needed")


def link_similar_rows(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node, root, links`` for each row that has a match. A node may appear more than once.

    A node's ``links`` sum to the total ``copies`` of its neighbors. Two nodes are in the same
    connected component if and only if a chain of shared roots connects them.
    """
    hot_anchors = _find_hot_anchors(rows, config)
    if hot_anchors.isEmpty():
        return _multiply_tiles(
            _assign_blocks(rows, hot_anchors, config), config.percent
        )

    rows = materialize(_with_cliques(rows, hot_anchors, config.percent))
    non_members = rows.filter("clique IS NULL")
    members = rows.filter("clique IS NOT NULL")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("total"),
        config.blocks_needed(),
    )
    members = lookup_join(members, materialize(cliques), "clique")
    intra_clique_links = members.select(
        "node", "root", (F.col("total") - F.col("copies")).alias("links")
    )
    blocked = _assign_blocks(
        non_members, _find_hot_anchors(non_members, config), config
    ).unionByName(
        members.withColumn("block", F.xxhash64("clique", _share())),
        allowMissingColumns=True,
    )
    return _multiply_tiles(blocked, config.percent).union(intra_clique_links)


def _find_hot_anchors(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the anchors whose rows exceed one block, with the block count in ``needed``."""
    return materialize(
        rows.groupBy("anchor").agg(config.blocks_needed()).filter("needed > 1")
    )


def _with_cliques(rows: DataFrame, hot_anchors: DataFrame, percent: int) -> DataFrame:
    """Add a ``clique`` id that is shared only by rows guaranteed to match one another.

    A hot anchor's core is the set of shingles present in most of its rows. If two rows are missing
    m1 and m2 of the c core shingles and have e1 and e2 extra shingles, their intersection is at
    least c - m1 - m2 and their union is at most c + e1 + e2. Rows that each use at most half of the
    slack allowed by the threshold therefore need no pairwise comparison.
    """
    hot_rows = lookup_join(rows, hot_anchors, "anchor", "left_semi")
    anchor_sizes = materialize(
        hot_rows.groupBy("anchor").agg(F.count("*").alias("crowd"))
    )
    anchor_shingles = hot_rows.select("anchor", F.explode("shingles").alias("shingle"))
    cores = materialize(
        lookup_join(
            anchor_shingles.groupBy("anchor", "shingle").count(),
            anchor_sizes,
            "anchor",
            drawn_from=rows,
        )
        .filter(2 * F.col("count") > F.col("crowd"))
        .groupBy(F.col("anchor").alias("clique"), "crowd")
        .agg(F.collect_list("shingle").alias("core"))
    )
    # A near duplicate whose edit removed the hot anchor is anchored on another core shingle instead.
    anchor_to_clique = cores.select(
        "clique", "crowd", F.explode("core").alias("anchor")
    ).groupBy("anchor")
    anchor_to_clique = materialize(
        anchor_to_clique.agg(
            F.max(F.struct("crowd", "clique"))["clique"].alias("clique")
        )
    )
    joined = lookup_join(
        lookup_join(rows, anchor_to_clique, "anchor", "left"), cores, "clique", "left"
    )

    core_size = F.array_size("core").cast("long")
    core_overlap = F.array_size(F.array_intersect("core", "shingles"))
    slack_used = 100 * (core_size - core_overlap) + percent * (
        F.col("size") - core_overlap
    )
    clique = F.when(2 * slack_used <= (100 - percent) * core_size, F.col("clique"))
    return joined.select(*rows.columns, clique.alias("clique"))


def _share() -> Column:
    return F.pmod(F.xxhash64("node"), F.coalesce("needed", F.lit(1)))


def _assign_blocks(
    rows: DataFrame, hot_anchors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add a ``block`` id by hashing the anchor, salting hot anchors across ``needed`` blocks."""
    (num_blocks,) = rows.agg(config.blocks_needed()).first()
    block = F.pmod(F.hash("anchor") + _share(), num_blocks or 1)
    joined = lookup_join(rows, hot_anchors, "anchor", "left")
    return joined.withColumns({"block": block, "clique": F.lit(None).cast("long")})


def _prefix_length(numerator: int, denominator: int) -> Column:
    """Return the prefix length for prefix filtering.

    Any row that shares this fraction of a row's shingles must share at least one in the prefix.
    """
    ceil_dividend = F.col("size") * numerator + denominator - 1
    min_overlap = F.call_function("div", ceil_dividend, F.lit(denominator))
    return (F.size("shingles") - min_overlap + 1).cast("int")


def _multiply_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Replicate each row to the tiles in which it may have a match, then multiply each tile."""
    tiled = rows.join(_find_candidate_blocks(rows, percent), "node").select(
        F.least("block", "partner").alias("upper"),
        F.greatest("block", "partner").alias("lower"),
        (F.col("block") >= F.col("partner")).alias("is_right"),
        *("node", "size", "copies", "shingles"),
    )
    return tiled.groupBy("upper", "lower").applyInArrow(
        lambda tile: multiply_tile(tile, percent), LINKED_ROWS_SCHEMA
    )


def _find_candidate_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Pair each ``node`` with every ``partner`` block that passes the prefix and size filters."""
    # The smaller row of a pair must share a larger fraction of its shingles, so its prefix is shorter.
    prefix = F.slice("shingles", 1, _prefix_length(percent, 100)).alias("prefix")
    short_prefix_length = _prefix_length(2 * percent, 100 + percent).alias("short")
    inverted_index = materialize(
        rows.select("block", "clique", "node", "size", short_prefix_length, prefix)
        .select("*", F.posexplode("prefix").alias("nth", "shingle"))
        .groupBy(
            "shingle", "block", "clique", F.coalesce("clique", "block").alias("party")
        )
        .agg(
            F.collect_list("node").alias("nodes"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.bool_or(F.col("nth") < F.col("short")).alias("leads"),
        )
    )
    # All blocks of a clique share one ``party`` join key, so intra-clique pairs are never generated.
    candidates = (
        inverted_index.drop("party")
        .join(inverted_index.select("shingle", "party").distinct(), "shingle")
        .filter(~F.col("clique").eqNullSafe(F.col("party")))
    )
    can_match = (
        (F.col("own.leads") | F.col("other.leads"))
        & (100 * F.col("own.largest") >= percent * F.col("other.smallest"))
        & (100 * F.col("other.largest") >= percent * F.col("own.smallest"))
        & ((F.col("own.block") != F.col("other.block")) | (F.size("own.nodes") > 1))
    )
    return (
        candidates.alias("own")
        .join(inverted_index.alias("other"), ["shingle", "party"])
        .filter(can_match)
        .groupBy("own.block", F.col("other.block").alias("partner"))
        .agg(F.array_distinct(F.flatten(F.collect_set("own.nodes"))).alias("nodes"))
        .select("partner", F.explode("nodes").alias("node"))
    )
