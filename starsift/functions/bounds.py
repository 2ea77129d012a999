"""Prune vector pairs with an upper bound on cosine similarity to reduce the number of exact dot products.

Terms are assigned to bands round-robin. Within a band, the dot product of two vectors is at most the product of their
norms, so the dot product of their *band norms* is an upper bound on their cosine similarity. Texts on different topics
have their weight in different bands, which keeps the bound low. Embeddings are dense, but concentrated along a few
principal axes; their bound is the dot product along those axes plus the product of the residual norms.

See ``starsift.functions.cosine`` for the block format.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from starsift.functions import cosine
from starsift.functions.columns import RANKING_SCALE
from starsift.functions.cosine import Pairs
from starsift.functions.graphs import links_to_roots, merge_components, factorize_keys
from starsift.functions.matrices import (
    SparseRows,
    LazyNormalizedRows,
    column_counts,
    sparse_rows,
    sparse_strips,
)

N_BANDS, N_AXES = 256, 127
# Safety margin that exceeds the float32 rounding error in a bound.
BOUND_TOLERANCE = 1e-4
# If a row's candidates exceed this fraction of a block, it is faster to score it against the entire block.
CROWDED_SHARE = 1 / 50
# Number of rows sampled to evaluate a bound before applying it to a block.
N_PROBES = 32
# Maximum number of pairs whose keys are materialized at once. Keys may be long, and two blocks can yield millions
# of pairs.
PAIRS_PER_BATCH = 1 << 15
# Number of rows whose candidate pairs are enumerated at once. Until a row is known to exceed the candidate limit,
# it may pair with every other row.
_LISTED_ROWS = 32

# Callback that receives the number of exact dot products computed.
CounterCallback = Callable[[int], None]


def no_tally(n_products: int) -> None:
    """No-op counter callback for searches that do not collect metrics."""


def frequency_ranks(doc_freqs: np.ndarray) -> np.ndarray:
    """Rank terms by ascending document frequency. Terms are assigned to bands in this order."""
    return np.argsort(doc_freqs, stable=True).argsort()


def band_lengths(
    unit_vectors: SparseRows | LazyNormalizedRows, ranks: np.ndarray
) -> np.ndarray:
    """Return the per-band L2 norms of each unit vector."""

    def compute_norms(batch: SparseRows) -> np.ndarray:
        flat_indices = batch.rows * N_BANDS + ranks[batch.columns] % N_BANDS
        return np.sqrt(
            np.bincount(flat_indices, batch.values**2, batch.n_rows * N_BANDS)
        ).astype(np.float32)

    return np.concatenate(
        list(map(compute_norms, unit_vectors.strips(cosine.STRIP_ROWS)))
    ).reshape(-1, N_BANDS)


def axes_and_residuals(
    blocks: list[SparseRows | LazyNormalizedRows], width: int
) -> list[np.ndarray]:
    """Project blocks of unit vectors onto their approximate principal axes and append the residual norms.

    Only one batch of rows is densified at a time.
    """
    omega = np.random.default_rng(0).standard_normal((width, N_AXES))
    range_sketch = np.zeros((width, N_AXES))
    for block in blocks:
        for batch in block.every(block.n_rows // (8 * N_AXES) + 1).strips(
            cosine.STRIP_ROWS
        ):
            sample = batch.dense(width)
            range_sketch += sample.T @ (sample @ omega)
    axes = np.linalg.qr(range_sketch).Q

    def project_batch(batch: SparseRows) -> np.ndarray:
        coords = batch.dense(width) @ axes
        return np.column_stack(
            [coords, np.sqrt((1 - np.vecdot(coords, coords)).clip(min=0))]
        ).astype(np.float32)

    return [
        np.vstack(list(map(project_batch, block.strips(cosine.STRIP_ROWS))))
        for block in blocks
    ]


def search_block(
    block: pa.Table, k: int, tally: CounterCallback = no_tally
) -> tuple[pa.Table, pa.Table]:
    """Return the nearest-neighbour pairs within a block, and the block with a ``floor`` column appended.

    The (key, neighbour, similarity) pairs include at least the top ``k`` per row. ``floor`` is the row's k-th best
    score, a lower bound on the scores of its true neighbours, or -1 if the block is too small to provide one.
    """
    block = cosine.sort_by_key(block)
    rows, columns, scores = cosine.best_pairs(block, block, k + 1)
    tally(len(block) ** 2)
    floors = scores[k :: k + 1] if len(block) > k else np.full(len(block), -1.0)
    not_self = rows != columns
    pairs = cosine.pairs_to_table(
        block, block, [(rows[not_self], columns[not_self], scores[not_self])]
    )
    return pairs, block.append_column("floor", pa.array(floors))


def improving_pairs(
    left: pa.Table, right: pa.Table, k: int, tally: CounterCallback = no_tally
) -> pa.Table:
    """Return each row's top ``k`` matches in the other block, filtered to scores at or above the row's ``floor``.

    Both blocks must come from ``search_block``. If the bound prunes too few pairs, a single full matrix multiplication
    covers both directions and all ``k`` matches are returned unfiltered.
    """
    forward, backward = _prune_candidates(
        left, right, left["floor"].to_numpy(), right["floor"].to_numpy()
    )
    if forward.is_crowded.sum() * len(right) + backward.is_crowded.sum() * len(
        left
    ) > len(left) * len(right):
        tally(len(left) * len(right))
        del forward, backward
        return cosine.top_k_bidirectional(left, right, k)
    return pa.concat_tables(
        side.best_from_floor(k, tally) for side in (forward, backward)
    )


class IncrementalTopKSearch:
    """Compare blocks from ``search_block`` pairwise, raising a row's floor once it has ``k`` better neighbours.

    A row with a loose initial floor therefore emits few pairs overall, rather than ``k`` for every block compared.
    """

    def __init__(self, k: int, tally: CounterCallback = no_tally):
        self._k, self._tally = k, tally
        self._best_scores: dict[int, np.ndarray] = {}

    def meet(self, blocks: dict[int, pa.Table]) -> pa.Table:
        """Compare two blocks, keyed by id, and return the ``improving_pairs`` that may still be in the top ``k``."""
        for block_id, block in blocks.items():
            if block_id not in self._best_scores:
                self._best_scores[block_id] = (
                    block["floor"].to_numpy()[:, None].repeat(self._k, axis=1)
                )
        combined = pa.concat_tables(blocks.values())
        top_scores = np.vstack([self._best_scores[i] for i in blocks])
        n_left, _ = map(len, blocks.values())
        # Each block is sorted by key, so row indices break ties the same way as keys.
        indexed = pa.table(
            {
                "key": np.arange(len(combined)),
                "vector": combined["vector"],
                "floor": top_scores[:, 0],
            }
        )
        pairs = improving_pairs(
            indexed[:n_left], indexed[n_left:], self._k, self._tally
        ).sort_by("key")
        rows, columns, scores = (column.to_numpy() for column in pairs.columns)

        new_scores = np.full(top_scores.shape, -1.0)
        new_scores[rows, np.arange(len(rows)) - np.searchsorted(rows, rows)] = scores
        top_scores = np.sort(np.hstack([top_scores, new_scores]))[:, self._k :]
        self._best_scores.update(
            zip(blocks, (top_scores[:n_left].copy(), top_scores[n_left:].copy()))
        )
        mask = _meets_threshold(scores, top_scores[rows, 0])
        return cosine.pairs_to_table(
            combined, combined, [(rows[mask], columns[mask], scores[mask])]
        )


def improving_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates, filtered to scores at or above the query's ``floor``."""
    candidate_set, _ = _prune_candidates(
        queries, cosine.sort_by_key(candidates), queries["floor"].to_numpy(), None
    )
    return candidate_set.best_from_floor(k, no_tally)


def pairs_in_tile(
    left: pa.Table, right: pa.Table, threshold: float, tally: CounterCallback = no_tally
) -> pa.Table:
    """Return the (key, neighbour, similarity) pairs that meet ``threshold``. A self-join returns each pair once."""
    return cosine.pairs_to_table(
        left, right, _pairs_above_threshold(left, right, threshold, tally)
    )


def pairs_in_pieces(
    left: pa.Table, right: pa.Table, threshold: float, tally: CounterCallback = no_tally
) -> Iterator[pa.Table]:
    """Yield the result of ``pairs_in_tile`` in small batches, so memory use is independent of the pair count."""
    for pairs in _pairs_above_threshold(left, right, threshold, tally):
        for start in range(0, len(pairs[0]), PAIRS_PER_BATCH):
            yield cosine.pairs_to_table(
                left,
                right,
                [tuple(array[start : start + PAIRS_PER_BATCH] for array in pairs)],
            )


def link_tile(
    left: pa.Table, right: pa.Table, threshold: float, tally: CounterCallback = no_tally
) -> pa.Table:
    """Return at most one (key, neighbour) edge per row, preserving the connected components of ``pairs_in_tile``."""
    keys, nodes = factorize_keys(pa.concat_tables([left, right])["key"])
    roots = np.arange(len(keys))
    for rows, columns, _ in _pairs_above_threshold(left, right, threshold, tally):
        roots = merge_components(roots, nodes[rows], nodes[len(left) + columns])
    return links_to_roots(keys, roots)


def _pairs_above_threshold(
    left: pa.Table, right: pa.Table, threshold: float, tally: CounterCallback
) -> Iterator[Pairs]:
    candidate_set, _ = _prune_candidates(
        left, right, np.full(len(left), threshold), None
    )
    for rows, columns, scores in candidate_set.pairs_that_may_reach(threshold, tally):
        mask = _meets_threshold(scores, threshold) & (
            (rows < columns) | (left is not right)
        )
        yield rows[mask], columns[mask], scores[mask]


def _meets_threshold(scores: np.ndarray, thresholds: np.ndarray | float) -> np.ndarray:
    return np.rint(scores * RANKING_SCALE) >= np.rint(thresholds * RANKING_SCALE)


class _CandidateSet:
    """The candidates whose upper bound meets each query's floor.

    Queries that exceed the candidate limit are flagged by ``is_crowded`` and fall back to brute-force scoring.
    """

    def __init__(self, queries: pa.Table, candidates: pa.Table, floors: np.ndarray):
        self.queries = queries
        self.candidates = candidates
        self.floors = (floors - BOUND_TOLERANCE).astype(np.float32)
        self._room = np.full(len(queries), int(CROWDED_SHARE * len(candidates)))
        self._listed = [np.empty(0, np.int64)]

    @property
    def is_crowded(self) -> np.ndarray:
        return self._room < 0

    def add(self, rows: np.ndarray, columns: np.ndarray) -> None:
        self._room -= np.bincount(rows, minlength=len(self._room))
        self.floors[self.is_crowded] = np.inf
        self._listed.append((rows << 32 | columns)[~self.is_crowded[rows]])

    def listed_pairs(self, tally: CounterCallback) -> Pairs:
        """Return the scored pairs for rows within the candidate limit, sorted by row and column."""
        packed_pairs = np.sort(np.concatenate(self._listed))
        packed_pairs = packed_pairs[~self.is_crowded[packed_pairs >> 32]]
        rows = packed_pairs >> 32
        columns = packed_pairs & 0xFFFFFFFF
        tally(len(packed_pairs))
        return (
            rows,
            columns,
            _pair_cosines(
                self.queries["vector"], self.candidates["vector"], rows, columns
            ),
        )

    def best_from_floor(self, k: int, tally: CounterCallback) -> pa.Table:
        """Return each query's top ``k`` matches that meet its floor. Candidates must be sorted by key."""
        top_pairs = [cosine.top_k_per_row_presorted(self.listed_pairs(tally), k)]
        if len(fallback_rows := np.flatnonzero(self.is_crowded)):
            tally(len(fallback_rows) * len(self.candidates))
            rows, columns, scores = cosine.best_pairs(
                self.queries.take(fallback_rows), self.candidates, k
            )
            top_pairs.append((fallback_rows[rows], columns, scores))
        rows, columns, scores = cosine.joined(top_pairs)
        mask = _meets_threshold(scores, self.queries["floor"].to_numpy()[rows])
        return cosine.pairs_to_table(
            self.queries, self.candidates, [(rows[mask], columns[mask], scores[mask])]
        )

    def pairs_that_may_reach(
        self, threshold: float, tally: CounterCallback
    ) -> Iterator[Pairs]:
        yield self.listed_pairs(tally)
        if len(fallback_rows := np.flatnonzero(self.is_crowded)):
            tally(len(fallback_rows) * len(self.candidates))
            batches = cosine.select_pairs(
                self.queries.take(fallback_rows),
                self.candidates,
                lambda batch: batch.at_least(threshold),
            )
            yield from (
                (fallback_rows[rows], columns, scores)
                for rows, columns, scores in batches
            )


def _prune_candidates(
    left: pa.Table,
    right: pa.Table,
    left_floors: np.ndarray,
    right_floors: np.ndarray | None,
) -> tuple[_CandidateSet, _CandidateSet | None]:
    """Build a candidate set for each block that has floors, using a single multiplication of their sketches.

    In a self-join (``left is right``), a row's candidates may omit earlier rows.
    """
    left_sketches, right_sketches = _build_sketches(
        [LazyNormalizedRows(block["vector"]) for block in (left, right)], left_floors
    )
    forward = _CandidateSet(left, right, left_floors)
    backward = (
        None if right_floors is None else _CandidateSet(right, left, right_floors)
    )
    for start in range(0, len(left) if len(right) else 0, cosine.STRIP_ROWS):
        column_offset = start if left is right else 0
        batch_bounds = (
            left_sketches[start : start + cosine.STRIP_ROWS]
            @ right_sketches[column_offset:].T
        )
        for row_offset in range(start, start + len(batch_bounds), _LISTED_ROWS):
            bounds = batch_bounds[row_offset - start :][:_LISTED_ROWS]
            floors = forward.floors[row_offset : row_offset + len(bounds), None]
            rows, columns = np.divmod(
                np.flatnonzero(bounds >= floors), len(right) - column_offset
            )
            forward.add(rows + row_offset, columns + column_offset)
            if backward:
                rows, columns = np.divmod(
                    np.flatnonzero(bounds >= backward.floors), len(right)
                )
                backward.add(columns, rows + row_offset)
    return forward, backward


def _build_sketches(
    blocks: list[SparseRows | LazyNormalizedRows], floors: np.ndarray
) -> list[np.ndarray]:
    """Build low-dimensional sketches of two blocks of unit vectors, using the method that prunes more at ``floors``.

    The dot product of two sketches is an upper bound on the cosine similarity of the original vectors.
    """
    ranks = frequency_ranks(
        column_counts(
            chain.from_iterable(block.strips(cosine.STRIP_ROWS) for block in blocks)
        )
    )
    if len(ranks) <= N_BANDS:
        sides = (block.strips(cosine.STRIP_ROWS) for block in blocks)
        return [
            np.vstack([batch.dense(len(ranks)).astype(np.float32) for batch in side])
            for side in sides
        ]
    probes = np.arange(0, len(floors), len(floors) // N_PROBES + 1)

    def count_fallback_rows(sketches: list[np.ndarray]) -> int:
        left, right = sketches
        return np.sum(
            (left[probes] @ right.T >= floors[probes, None]).sum(axis=1)
            > CROWDED_SHARE * len(right)
        )

    band_sketches = [band_lengths(block, ranks) for block in blocks]
    if count_fallback_rows(band_sketches) <= len(probes) / 2:
        return band_sketches
    return min(
        band_sketches, axes_and_residuals(blocks, len(ranks)), key=count_fallback_rows
    )


def _pair_cosines(
    queries: pa.ChunkedArray,
    candidates: pa.ChunkedArray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute exact cosine similarities for the given pairs, which must be sorted by row. Zero vectors score 0."""
    left = partial(sparse_strips, queries, cosine.STRIP_ROWS)
    right = sparse_rows(candidates)
    dots = np.zeros(len(rows))
    width = max(batch.columns.max(initial=0) for batch in chain(left(), [right])) + 1
    row_nnz = np.bincount(right.rows, minlength=right.n_rows)
    starts = np.cumsum(row_nnz) - row_nnz
    weights = np.zeros(width)
    nonempty = np.flatnonzero(row_nnz[columns])
    indptr = np.searchsorted(rows[nonempty], np.arange(len(queries) + 1)).tolist()
    for (terms, values), (start, stop) in zip(
        chain.from_iterable(batch.each() for batch in left()), pairwise(indptr)
    ):
        if start < stop:
            candidate_rows = columns[nonempty[start:stop]]
            sizes = row_nnz[candidate_rows]
            offsets = sizes.cumsum() - sizes
            idx = (starts[candidate_rows] - offsets).repeat(sizes) + np.arange(
                offsets[-1] + sizes[-1]
            )
            weights[terms] = values
            dots[nonempty[start:stop]] = np.add.reduceat(
                weights[right.columns[idx]] * right.values[idx], offsets
            )
            weights[terms] = 0
    sides = left(), right.strips(cosine.STRIP_ROWS)
    left_sq_norms, right_sq_norms = (
        np.concatenate([batch.squared_lengths() for batch in side]) for side in sides
    )
    sq_norm_products = left_sq_norms[rows] * right_sq_norms[columns]
    return (dots / np.sqrt(np.where(sq_norm_products > 0, sq_norm_products, 1))).clip(
        -1, 1
    )
