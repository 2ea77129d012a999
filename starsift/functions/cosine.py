"""Cosine similarity within one tile: two bounded blocks of vectors that a task holds in memory.

A block is an Arrow table of ``key`` and ``vector``. Scores are computed a strip of queries at a time by matrix
multiplication, and only the wanted pairs leave the task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.functions.columns import RANKING_SCALE
from starsift.functions.graphs import argsort_keys, factorize_keys
from starsift.functions.matrices import (
    SparseRows,
    column_counts,
    list_lengths,
    sparse_strips,
)

STRIP_ROWS = 256

# Single precision is twice as fast. It holds whole numbers below the limit exactly, and a cosine within the error.
_SINGLE_LIMIT, _SINGLE_ERROR = 2**24, 1e-6

# Queries that fill less than this share of the dimensions are multiplied without being made dense.
_SPARSE_DENSITY_THRESHOLD = 1 / 30

# The rows, the columns and the cosines of some cells of a strip.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class SimilarityBatch(NamedTuple):
    """Dot products of queries with candidates, their squared lengths, and ``rough`` cosines to screen them by."""

    dots: np.ndarray
    row_squares: np.ndarray
    column_squares: np.ndarray
    rough: np.ndarray

    @classmethod
    def of(
        cls, dots: np.ndarray, row_squares: np.ndarray, column_squares: np.ndarray
    ) -> SimilarityBatch:
        """A zero vector is given length 1, so that it scores 0."""
        rows, columns = (
            np.where(squares > 0, squares, 1)
            for squares in (row_squares, column_squares)
        )
        rough = dots * (columns**-0.5).astype(dots.dtype)
        rough *= (rows**-0.5).astype(dots.dtype)[:, None]
        return cls(dots, rows, columns, rough)

    def of_rows(self, rows: np.ndarray) -> SimilarityBatch:
        return SimilarityBatch(
            self.dots[rows],
            self.row_squares[rows],
            self.column_squares,
            self.rough[rows],
        )

    def transposed(self) -> SimilarityBatch:
        return SimilarityBatch(
            self.dots.T,
            self.column_squares,
            self.row_squares,
            np.ascontiguousarray(self.rough.T),
        )

    def highest(self, k: int, only_positive: bool = False) -> Pairs:
        """The ``k`` best cells of each row in order, the earlier column first on a tie."""
        n_rows, n_columns = self.rough.shape
        # The k-th best of the maxima of a few groups of columns is a floor for the k-th best of all, and cheap.
        n_groups = min(16 * k, n_columns)
        k = min(k, n_columns)
        maxima = (
            self.rough[:, : n_columns - n_columns % n_groups]
            .reshape(n_rows, -1, n_groups)
            .max(axis=1)
        )
        floor = np.sort(maxima)[:, -k, None] - _SINGLE_ERROR
        if only_positive:
            floor = floor.clip(min=np.finfo(floor.dtype).tiny)
        return top_k_per_row_presorted(self.reaching(floor), k)

    def at_least(self, threshold: float) -> Pairs:
        rows, columns, scores = self.reaching(threshold - _SINGLE_ERROR)
        kept = np.rint(scores * RANKING_SCALE) >= np.rint(threshold * RANKING_SCALE)
        return rows[kept], columns[kept], scores[kept]

    def reaching(self, floor: np.ndarray | float) -> Pairs:
        rows, columns = np.divmod(
            np.flatnonzero(self.rough >= floor), self.rough.shape[1]
        )
        scores = self.dots[rows, columns] / np.sqrt(
            self.row_squares[rows] * self.column_squares[columns]
        )
        return rows, columns, scores.clip(-1, 1)


def top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int, only_positive: bool
) -> pa.Table:
    """Each query's ``k`` best (key, neighbour, similarity) pairs. Either block may be empty."""
    candidates = sort_by_key(candidates)
    return pairs_to_table(
        queries, candidates, [best_pairs(queries, candidates, k, only_positive)]
    )


def best_pairs(
    queries: pa.Table, candidates: pa.Table, k: int, only_positive: bool = False
) -> Pairs:
    """Each query's ``k`` best in order, as row numbers in the two blocks. The earlier candidate wins a tie."""
    kept = limit_duplicate_vectors(candidates, k)
    strips = select_pairs(
        queries,
        _take_rows(candidates, kept),
        lambda strip: strip.highest(k, only_positive),
    )
    rows, columns, scores = joined(strips)
    return rows, kept[columns], scores


def top_k_bidirectional(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Each row's ``k`` best (key, neighbour, similarity) in the other block, from one multiplication of the two."""
    left, right = sort_by_key(left), sort_by_key(right)
    left_may_win, right_may_win = (
        np.isin(np.arange(len(side)), limit_duplicate_vectors(side, k))
        for side in (left, right)
    )
    backward, floors, n_seen = joined([]), np.full(len(right), -2, np.float32), 0

    def choose(strip: SimilarityBatch) -> Pairs:
        """The best cells of the strip's rows. Its cells that reach their column's k-th best so far are noted too."""
        nonlocal backward, n_seen
        rivals = np.flatnonzero(left_may_win[n_seen : n_seen + len(strip.dots)])
        offered = strip if len(rivals) == len(strip.dots) else strip.of_rows(rivals)
        if n_seen == 0:
            columns, rows, scores = offered.transposed().highest(k)
        else:
            rows, columns, scores = offered.reaching(floors)
        merged = joined([backward, (columns, rivals[rows] + n_seen, scores)])
        by_column = np.argsort(merged[0], stable=True)
        backward = top_k_per_row_presorted(tuple(part[by_column] for part in merged), k)
        if len(backward[2]) == k * len(right):
            floors[:] = backward[2][k - 1 :: k] - _SINGLE_ERROR
        n_seen += len(strip.dots)
        strip.rough[:, ~right_may_win] = -2
        return strip.highest(min(k, right_may_win.sum()))

    forward = pairs_to_table(left, right, select_pairs(left, right, choose))
    return pa.concat_tables([forward, pairs_to_table(right, left, [backward])])


def neighbour_lists(block: pa.Table, k: int) -> pa.Table:
    """For each ``key`` of one block, ``found`` lists at least its ``k`` best other (neighbour, similarity) above 0."""
    block = sort_by_key(block)
    rows, columns, scores = best_pairs(block, block, k + 1, only_positive=True)
    others = rows != columns
    found = _to_neighbour_lists(
        len(block), rows[others], block["key"].take(columns[others]), scores[others]
    )
    return pa.table({"key": block["key"], "found": found})


def top_k_distinct(lists: pa.ListArray, k: int) -> pa.ListArray:
    """Cut each list of (neighbour, similarity), in which a neighbour may recur, to its ``k`` best in order."""
    neighbours, scores = lists.flatten().flatten()
    keys, columns = factorize_keys(pa.chunked_array([neighbours]))
    rows = np.repeat(np.arange(len(lists)), list_lengths(lists))
    _, once = np.unique(rows * len(keys) + columns, return_index=True)
    rows, columns, scores = top_k_per_row_presorted(
        (rows[once], columns[once], np.asarray(scores)[once]), k
    )
    return _to_neighbour_lists(len(lists), rows, keys.take(columns), scores)


def top_k_per_row_presorted(pairs: Pairs, k: int) -> Pairs:
    """Of pairs in row and column order, each row's ``k`` best in order of rank."""
    rows, columns, scores = pairs
    order = np.argsort(
        (rows << 32) - np.rint(scores * RANKING_SCALE).astype(np.int64), stable=True
    )
    kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[kept], columns[kept], scores[kept]


def top_k_per_row(pairs: Pairs, k: int) -> Pairs:
    """The same as ``first_of_each_row``, for distinct pairs in any order."""
    order = np.argsort(pairs[0] << 32 | pairs[1])
    return top_k_per_row_presorted(tuple(part[order] for part in pairs), k)


def limit_duplicate_vectors(block: pa.Table, k: int) -> np.ndarray:
    """The rows that can win a tie: the first ``k`` of each distinct vector."""
    copies: defaultdict[bytes, Iterator[int]] = defaultdict(count)
    rows = chain.from_iterable(
        strip.each() for strip in sparse_strips(block["vector"], STRIP_ROWS)
    )
    digests = (
        sha256(columns.tobytes() + values.tobytes()).digest()
        for columns, values in rows
    )
    return np.flatnonzero([next(copies[digest]) < k for digest in digests])


def pairs_to_table(
    queries: pa.Table, candidates: pa.Table, strips: Iterable[Pairs]
) -> pa.Table:
    rows, columns, scores = joined(strips)
    keys = queries["key"].take(rows)
    neighbours = candidates["key"].take(columns)
    return pa.table({"key": keys, "neighbour": neighbours, "similarity": scores})


def _to_neighbour_lists(
    n_rows: int, rows: np.ndarray, neighbours: pa.ChunkedArray, scores: np.ndarray
) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(
        [neighbours.combine_chunks(), scores], ["neighbour", "similarity"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32()), entries
    )


def joined(strips: Iterable[Pairs]) -> Pairs:
    nothing = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return tuple(map(np.concatenate, zip(nothing, *strips)))


def select_pairs(
    queries: pa.Table, candidates: pa.Table, choose: Callable[[SimilarityBatch], Pairs]
) -> Iterator[Pairs]:
    """The chosen pairs of two blocks, strip by strip, with row numbers in the blocks."""
    dimensions, matrix, squares = _to_column_matrix(candidates["vector"])
    starts = range(0, len(queries) if len(candidates) else 0, STRIP_ROWS)
    for start, sources in zip(starts, sparse_strips(queries["vector"], STRIP_ROWS)):
        dots = _exact_dot_products(sources.narrowed(dimensions), matrix)
        rows, columns, scores = choose(
            SimilarityBatch.of(dots, sources.squared_lengths(), squares)
        )
        yield rows + start, columns, scores


def _to_column_matrix(
    vectors: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dimensions in use, the vectors as the columns of a matrix over those, and their squared lengths."""
    strips = partial(sparse_strips, vectors, STRIP_ROWS)
    squares = []
    dimensions = np.flatnonzero(column_counts(strips()))
    are_counts = all(_are_counts(part.values) for part in strips())
    matrix = np.zeros(
        (len(dimensions), len(vectors)), np.float32 if are_counts else np.float64
    )
    for start, strip in zip(count(0, STRIP_ROWS), strips()):
        matrix[np.searchsorted(dimensions, strip.columns), start + strip.rows] = (
            strip.values
        )
        squares.append(strip.squared_lengths())
    return dimensions, matrix, np.concatenate(squares)


def _exact_dot_products(rows: SparseRows, matrix: np.ndarray) -> np.ndarray:
    """Multiply counts in single precision, and redo in double precision the few products too large for that."""
    if matrix.dtype == np.float64 or not _are_counts(rows.values):
        return multiply(rows, matrix.astype(np.float64, copy=False))
    dots = multiply(rows, matrix)
    if dots.max() >= _SINGLE_LIMIT:
        columns, large = (
            np.flatnonzero(dots.max(axis) >= _SINGLE_LIMIT) for axis in (0, 1)
        )
        dots, dense = dots.astype(np.float64), rows.dense(len(matrix))[large]
        for some in np.array_split(columns, len(columns) // STRIP_ROWS + 1):
            dots[np.ix_(large, some)] = dense @ matrix[:, some]
    return dots


def multiply(rows: SparseRows, matrix: np.ndarray) -> np.ndarray:
    """The product in the precision of the ``matrix``."""
    if len(rows.values) >= _SPARSE_DENSITY_THRESHOLD * rows.n_rows * len(matrix):
        return rows.dense(len(matrix)).astype(matrix.dtype) @ matrix
    dots = np.empty((rows.n_rows, matrix.shape[1]), matrix.dtype)
    for row, (columns, values) in zip(
        dots, rows._replace(values=rows.values.astype(matrix.dtype)).each()
    ):
        np.dot(values, matrix[columns], out=row)
    return dots


def _are_counts(values: np.ndarray) -> bool:
    return bool(np.all(values == np.rint(values).clip(0, _SINGLE_LIMIT)))


def sort_by_key(block: pa.Table) -> pa.Table:
    return _take_rows(block, argsort_keys(block["key"]))


def _take_rows(block: pa.Table, rows: np.ndarray) -> pa.Table:
    """Like ``take``, but a block is not copied if all its rows stay in their places."""
    return (
        block.combine_chunks()
        if np.array_equal(rows, np.arange(len(block)))
        else block.take(rows)
    )
