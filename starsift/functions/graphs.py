"""Task-local algorithms on size-limited subgraphs that reduce the number of passes over the full graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def argsort_keys(keys: pa.ChunkedArray) -> np.ndarray:
    """Return the indices that sort keys in Spark's ascending order: structs field by field, strings by code point."""
    fields = pa.table({"key": keys}).flatten()
    return np.asarray(
        pc.sort_indices(fields, [(name, "ascending") for name in fields.column_names]),
        dtype=np.int64,
    )


def factorize_keys(keys: pa.ChunkedArray) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the distinct keys in ascending order, and each row's index into them."""
    order = argsort_keys(keys)
    is_new = np.arange(len(keys)) == 0
    for field in pa.table({"key": keys.take(order)}).flatten().columns:
        is_new[1:] |= np.asarray(pc.not_equal(field[1:], field[:-1]), dtype=bool)
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_new) - 1
    return keys.take(order[is_new]), codes


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges ``left``-``right`` and return each node's updated root (the smallest node in its component)."""
    while True:
        roots_differ = roots[left] != roots[right]
        if not roots_differ.any():
            return roots
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def links_to_roots(keys: pa.ChunkedArray, roots: np.ndarray) -> pa.Table:
    """Return a (key, neighbour) edge from each non-root node to its root."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"key": keys.take(non_roots), "neighbour": keys.take(roots[non_roots])}
    )


def contract_links(links: pa.Table) -> pa.Table:
    """Replace (key, neighbour) edges with one edge from each key to the smallest key in its connected component."""
    keys, nodes = factorize_keys(
        pa.chunked_array([*links["key"].chunks, *links["neighbour"].chunks])
    )
    return links_to_roots(
        keys,
        merge_components(
            np.arange(len(keys)), nodes[: len(links)], nodes[len(links) :]
        ),
    )


def cascade_node_removals(
    left: np.ndarray, right: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    """Return a mask of the nodes removed by iterative peeling.

    A node is removed, along with its edges, once it has lost more edges than its ``slack`` allows.
    """
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    targets = targets[np.argsort(sources)]
    degrees = np.bincount(sources, minlength=len(slack))
    starts = np.cumsum(degrees) - degrees
    slack, is_removed = slack.copy(), slack < 0
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        counts = degrees[frontier]
        adjacent = targets[
            np.repeat(starts[frontier] - (np.cumsum(counts) - counts), counts)
            + np.arange(counts.sum())
        ]
        np.subtract.at(slack, adjacent, 1)
        frontier = np.unique(adjacent[(slack[adjacent] < 0) & ~is_removed[adjacent]])
        is_removed[frontier] = True
    return is_removed
