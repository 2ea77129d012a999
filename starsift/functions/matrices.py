"""Convert batches of vectors between Arrow and NumPy for tasks that need matrix arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.n_rows, width))
        matrix[self.rows, self.columns] = self.values
        return matrix

    def narrowed(self, columns: np.ndarray) -> SparseRows:
        """Return the submatrix for ``columns``, which must be in ascending order."""
        mask = np.isin(self.columns, columns)
        return SparseRows(
            self.n_rows,
            self.rows[mask],
            np.searchsorted(columns, self.columns[mask]),
            self.values[mask],
        )

    def strips(self, n_rows: int) -> Iterator[SparseRows]:
        """Yield batches of up to ``n_rows`` rows. An empty matrix yields one empty batch."""
        for start in range(0, max(1, self.n_rows), n_rows):
            entries = slice(*np.searchsorted(self.rows, [start, start + n_rows]))
            size = min(n_rows, self.n_rows - start)
            yield SparseRows(
                size,
                self.rows[entries] - start,
                self.columns[entries],
                self.values[entries],
            )

    def every(self, step: int) -> SparseRows:
        """Return the submatrix of rows whose index is a multiple of ``step``."""
        mask = self.rows % step == 0
        return SparseRows(
            -(-self.n_rows // step),
            self.rows[mask] // step,
            self.columns[mask],
            self.values[mask],
        )

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self.rows, self.values**2, self.n_rows)

    def unit(self) -> SparseRows:
        """L2-normalize each row, leaving zero rows unchanged."""
        norms = np.sqrt(self.squared_lengths())
        return self._replace(
            values=self.values / np.where(norms > 0, norms, 1)[self.rows]
        )

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the column indices and values of each row."""
        indptr = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).tolist()
        return (
            (self.columns[start:stop], self.values[start:stop])
            for start, stop in pairwise(indptr)
        )

    def largest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the column index and value of each row's largest stored entry, or -1 and -inf for empty rows."""
        columns = np.full(self.n_rows, -1)
        values = np.full(self.n_rows, -np.inf)
        np.maximum.at(values, self.rows, self.values)
        np.maximum.at(
            columns,
            self.rows,
            np.where(self.values == values[self.rows], self.columns, -1),
        )
        return columns, values

    def dot(self, directions: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of ``directions``."""
        products = (self.values * direction[self.columns] for direction in directions)
        return np.array(
            [np.bincount(self.rows, values, self.n_rows) for values in products],
            dtype=np.float64,
        ).T

    def weighted_sums(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Compute a weighted sum of the rows for each column of ``weights``."""
        products = (self.values * column[self.rows] for column in weights.T)
        return np.array(
            [np.bincount(self.columns, values, width) for values in products],
            dtype=np.float64,
        )


class LazyNormalizedRows(NamedTuple):
    """A lazy, L2-normalized view of Arrow ``vectors`` that materializes one batch of rows at a time."""

    vectors: pa.ChunkedArray

    @property
    def n_rows(self) -> int:
        return len(self.vectors)

    def strips(self, n_rows: int) -> Iterator[SparseRows]:
        return (batch.unit() for batch in sparse_strips(self.vectors, n_rows))

    def every(self, step: int) -> LazyNormalizedRows:
        return LazyNormalizedRows(self.vectors.take(np.arange(0, self.n_rows, step)))


def sparse_strips(vectors: pa.ChunkedArray, n_rows: int) -> Iterator[SparseRows]:
    """Lazily apply ``sparse_rows`` to batches of up to ``n_rows`` vectors. Empty input yields one empty batch."""
    return (
        sparse_rows(vectors.slice(start, n_rows))
        for start in range(0, max(1, len(vectors)), n_rows)
    )


def column_counts(batches: Iterable[SparseRows]) -> np.ndarray:
    """Count the stored entries in each column, up to the last non-empty column."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(batch.columns, minlength=len(total))
        counts[: len(total)] += total
        total = counts
    return total


def sparse_rows(vectors: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Convert MLlib-style structs of ``indices`` and ``values`` to ``SparseRows``. Null indices mark a dense vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    indices = pc.struct_field(vectors, "indices")
    values = pc.struct_field(vectors, "values")
    lengths = list_lengths(values)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    if indices.null_count:
        columns = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
        columns[np.asarray(indices.is_valid())[rows]] = np.asarray(indices.flatten())
    else:
        columns = np.array(indices.flatten(), dtype=np.int64)
    return SparseRows(
        len(vectors), rows, columns, np.asarray(values.flatten(), dtype=np.float64)
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def to_lists(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert each matrix row to an Arrow list, or null where ``null_mask`` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute a numerically stable row-wise log-softmax."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
