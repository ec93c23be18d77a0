"""Compute the overlaps between two tiles (one block of ``A @ A.T``) and aggregate per document."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunelens.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_LINKS_SCHEMA = "doc_id long, root long, n_links long"

# Dense multiplication is cheaper for columns that contribute to more output cells than this.
_MAX_SPARSE_CELLS = 128
_DENSE_COLUMN_BATCH_SIZE = 2048


class _SparseMatrix(NamedTuple):
    """A binary matrix with ``height`` rows in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int


def find_block_links(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's component root (minimum id) and link count within this block.

    ``sets`` holds the ``doc_id``, ``tile``, ``size``, ``copies`` and ``shingles`` of one or two
    tiles. With two tiles, only cross-tile links count, so every link belongs to exactly one block.
    """
    sets = sets.sort_by("doc_id")
    ids, tiles, sizes, copies = (
        sets[name].to_numpy() for name in ("doc_id", "tile", "size", "copies")
    )
    hashes = np.frombuffer(b"".join(sets["shingles"].to_pylist()), np.uint64)
    hash_order = np.argsort(hashes)
    rows = np.repeat(np.arange(len(sets)), sizes)[hash_order]
    columns = lengths_to_offsets(np.diff(hashes[hash_order]) != 0)

    def build_tile_matrix(tile: int) -> tuple[np.ndarray, _SparseMatrix]:
        is_member = tiles == tile
        entry_mask = is_member[rows]
        row_in_tile = np.cumsum(is_member) - 1
        matrix = _SparseMatrix(
            row_in_tile[rows[entry_mask]], columns[entry_mask], int(is_member.sum())
        )
        return np.flatnonzero(is_member), matrix

    (left_indices, left), (right_indices, right) = build_tile_matrix(
        tiles.min()
    ), build_tile_matrix(tiles.max())
    overlaps = _sparse_product(left, right, int(columns[-1]) + 1)
    union_sizes = sizes[left_indices, None] + sizes[right_indices] - overlaps
    adjacency = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    if tiles.min() == tiles.max():
        adjacency = np.triu(adjacency, 1)
    left_matches, right_matches = np.nonzero(adjacency)
    sources = np.concatenate([left_indices[left_matches], right_indices[right_matches]])
    targets = np.concatenate([right_indices[right_matches], left_indices[left_matches]])

    n_links = np.bincount(sources, copies[targets], len(sets)).astype(np.int64)
    roots = _find_component_roots(len(sets), sources, targets)
    has_links = n_links > 0
    return pa.table(
        {
            "doc_id": ids[has_links],
            "root": ids[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _sparse_product(
    left: _SparseMatrix, right: _SparseMatrix, width: int
) -> np.ndarray:
    """Compute ``left @ right.T`` by counting the columns shared by each pair of rows."""
    left_counts = np.bincount(left.columns, minlength=width)
    right_counts = np.bincount(right.columns, minlength=width)
    is_dense = left_counts * right_counts > _MAX_SPARSE_CELLS

    repeats = np.where(is_dense, 0, right_counts)[left.columns]
    right_rows = right.rows[
        concat_ranges(lengths_to_offsets(right_counts)[left.columns], repeats)
    ]
    cell_indices = np.repeat(left.rows, repeats) * right.height + right_rows
    overlaps = np.bincount(cell_indices, minlength=left.height * right.height).reshape(
        left.height, -1
    )

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMN_BATCH_SIZE):
        column_batch = dense_columns[start : start + _DENSE_COLUMN_BATCH_SIZE]
        product = (
            _densify(left, left_counts, column_batch)
            @ _densify(right, right_counts, column_batch).T
        )
        overlaps += product.astype(np.int64)
    return overlaps


def _densify(
    sparse: _SparseMatrix, counts: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    dense = np.zeros((sparse.height, len(columns)), np.float32)
    rows = sparse.rows[
        concat_ranges(lengths_to_offsets(counts)[columns], counts[columns])
    ]
    dense[rows, np.repeat(np.arange(len(columns)), counts[columns])] = 1
    return dense


def _find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, using union-find with pointer jumping."""
    roots = np.arange(num_nodes)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
