"""Compute one tile of a sparse binary matrix times its transpose, row by row (Gustavson's algorithm)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import concat_ranges, stable_argsort, start_offsets

LINKED_ROWS_SCHEMA = "node long, root long, links long"

# A column is stored densely if it is set in at least 1 / _DENSE_THRESHOLD of the rows.
_DENSE_THRESHOLD = 16


class _TransposedTile:
    """Inverted index of a tile's right-hand rows: posting lists, plus byte vectors for dense columns."""

    def __init__(self, columns: np.ndarray, lengths: np.ndarray, n_columns: int):
        rows = np.repeat(np.arange(len(lengths)), lengths)
        self._counts = np.bincount(columns, minlength=n_columns)
        self._starts = start_offsets(self._counts)
        self._rows = rows[stable_argsort(columns)]
        self._is_dense = self._counts * _DENSE_THRESHOLD >= len(lengths)
        self._dense_number = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._is_dense.sum(), len(lengths)), np.uint8)
        dense_mask = self._is_dense[columns]
        self._dense[self._dense_number[columns[dense_mask]], rows[dense_mask]] = 1

    def overlaps(self, columns: np.ndarray) -> np.ndarray:
        """Return the size of each row's intersection with ``columns``."""
        dense_mask = self._is_dense[columns]
        dense_counts = self._dense[self._dense_number[columns[dense_mask]]].sum(
            axis=0, dtype=np.int32
        )
        sparse_columns = columns[~dense_mask]
        rows = self._rows[
            concat_ranges(self._starts[sparse_columns], self._counts[sparse_columns])
        ]
        return dense_counts + np.bincount(rows, minlength=len(dense_counts))


def multiply_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Link the rows of a tile whose Jaccard similarity is at least ``threshold_percent``.

    Left rows are compared with ``is_right`` rows. If every row is ``is_right``, all pairs are compared.

    Each input row has a ``node`` id, its ``shingles``, the ``size`` of its full shingle set, and the
    number of documents it represents (``copies``). Each linked row is returned with ``links``, the
    number of documents it matches in this tile, and ``root``, the smallest node id in its connected
    component within the tile.
    """
    tile = tile.sort_by("is_right")
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "size", "copies")
    )
    lengths = pc.list_value_length(tile["shingles"]).to_numpy()
    shingles, columns = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    starts = start_offsets(lengths)
    first_right = len(nodes) - pc.sum(tile["is_right"]).as_py()
    right = _TransposedTile(
        columns[starts[first_right] :], lengths[first_right:], len(shingles)
    )

    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for row in range(first_right or len(nodes)):
        intersections = right.overlaps(
            columns[starts[row] : starts[row] + lengths[row]]
        )
        unions = sizes[row] + sizes[first_right:] - intersections
        matches = first_right + np.flatnonzero(
            100 * intersections >= threshold_percent * unions
        )
        matches = matches[matches > row]
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
        should_merge = np.zeros(len(nodes), bool)
        should_merge[roots[matches]] = True
        roots[should_merge[roots]] = roots[row]

    min_node = nodes.copy()
    np.minimum.at(min_node, roots, nodes)
    return pa.table({"node": nodes, "root": min_node[roots], "links": links}).filter(
        links > 0
    )
