"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import lookup_join
from skyledger.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges ``(a, b)``; returns ``(node, component)``.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours.
    This shrinks the graph by a constant factor, so even a long chain takes O(log n) iterations.
    Nodes that have only self-loops are excluded.
    """
    edges = edges.select("a", "b")
    edges = _deduplicate_edges(edges.union(edges.select("b", "a")))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        seed = len(mappings)
        representative = F.least(_priority("a", seed), F.min(_priority("b", seed)))[
            "node"
        ]
        mapping = materialize(
            edges.groupBy("a").agg(representative).toDF("node", "component")
        )
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = materialize(_relabel_nodes(mappings.pop(), "component", labels))
    return labels.select("node", "component")


def _priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("hash"), F.col(node_col).alias("node")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("a") != F.col("b")).distinct())


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
