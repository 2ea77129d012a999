"""Inverted index postings: compact vector summaries used to generate candidates for a similarity join.

Prefix filtering indexes a vector under its rarest terms, until the norm of the remaining terms falls below the
threshold. Any two vectors that meet the threshold are then both indexed under their rarest shared term (Anastasiu and
Karypis, ICDE 2014). At that term, their cosine similarity has two upper bounds: the product of their weights plus the
product of their residuals (the norms of their more frequent terms), and the dot product of their band norms, which a
posting stores rounded up to one byte each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.functions import bounds, cosine
from starsift.functions.matrices import sparse_rows, to_lists

SUMMARY_TYPE = (
    "struct<terms: array<struct<term: int, weight: float, residual: float>>, "
    "filled_bands: array<tinyint>, band_lengths: array<tinyint>>"
)
_QUANTIZATION_LEVELS = 255


def summarise(vectors: pa.Array, ranks: np.ndarray, threshold: float) -> pa.StructArray:
    """Return each vector's prefix ``terms``, a bitmap of its non-empty bands, and their quantized norms."""
    unit = sparse_rows(vectors).unit()
    order = np.argsort(unit.rows << 32 | ranks[unit.columns])
    terms = unit.columns[order]
    weights = unit.values[order]
    cumulative_squares = np.cumsum(weights**2)
    row_ends = np.searchsorted(unit.rows, unit.rows, side="right") - 1
    residuals = np.sqrt(cumulative_squares[row_ends] - cumulative_squares)
    in_prefix = (np.hypot(weights, residuals) >= threshold - bounds.BOUND_TOLERANCE) & (
        weights != 0
    )
    fields = [
        terms.astype(np.int32),
        weights.astype(np.float32),
        residuals.astype(np.float32),
    ]
    prefix = pa.StructArray.from_arrays(
        [field[in_prefix] for field in fields], ["term", "weight", "residual"]
    )

    levels = np.ceil(
        bounds.band_lengths(unit, ranks).clip(max=1) * _QUANTIZATION_LEVELS
    ).astype(np.uint8)
    is_filled = levels > 0
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(
                np.searchsorted(unit.rows[in_prefix], np.arange(unit.n_rows + 1)),
                prefix,
            ),
            to_lists(np.packbits(is_filled, axis=1).view(np.int8)),
            pa.ListArray.from_arrays(
                np.r_[0, is_filled.sum(axis=1).cumsum()],
                levels[is_filled].view(np.int8),
            ),
        ],
        ["terms", "filled_bands", "band_lengths"],
    )


def find_candidate_cells(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Return the (row, host) pairs where the row has a candidate match in the lower-numbered cell ``host``.

    Compares two blocks of one posting list. Both are sorted by ``reach``, the suffix norm starting at this term, so
    each row can skip the leading rows of the other block.
    """
    is_self_join = left is right
    (left, left_bands), (right, right_bands) = _unpack_postings(left), _unpack_postings(
        right
    )
    cutoff = threshold - bounds.BOUND_TOLERANCE
    offsets = np.searchsorted(
        right["reach"], cutoff / left["reach"].clip(min=bounds.BOUND_TOLERANCE)
    )
    if is_self_join:
        offsets = np.maximum(offsets, np.arange(len(offsets)) + 1)

    # One flag per (row, cell) deduplicates multiple candidate matches in the same cell.
    cells, cell_indices = np.unique(
        np.r_[left["cell"], right["cell"]], return_inverse=True
    )
    candidate_mask = np.zeros((len(cell_indices), len(cells)), bool)
    for start in range(0, len(offsets), cosine.STRIP_ROWS):
        strip = slice(start, start + cosine.STRIP_ROWS)
        if (offset := offsets[strip].min()) < len(right_bands):
            pairs = np.flatnonzero(left_bands[strip] @ right_bands[offset:].T >= cutoff)
            for batch in np.split(
                pairs, range(bounds.PAIRS_PER_BATCH, len(pairs), bounds.PAIRS_PER_BATCH)
            ):
                rows, columns = np.add(
                    np.divmod(batch, len(right_bands) - offset), [[start], [offset]]
                )
                upper_bound = sum(
                    left[name][rows] * right[name][columns]
                    for name in ("weight", "residual")
                )
                left_cells = cell_indices[rows]
                right_cells = cell_indices[len(offsets) + columns]
                probe_rows = np.where(
                    left_cells > right_cells, rows, len(offsets) + columns
                )
                is_candidate = (left_cells != right_cells) & (upper_bound >= cutoff)
                candidate_mask[
                    probe_rows[is_candidate],
                    np.minimum(left_cells, right_cells)[is_candidate],
                ] = True
    probe_rows, target_cells = np.nonzero(candidate_mask)
    return pa.table(
        {
            "row": np.r_[left["row"], right["row"]][probe_rows],
            "host": cells[target_cells],
        }
    )


def _unpack_postings(postings: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return a block's scalar columns and its matrix of band norms, both sorted by ``reach``."""
    columns = {
        name: postings[name].to_numpy()
        for name in ("row", "cell", "weight", "residual")
    }
    columns["reach"] = np.hypot(columns["weight"], columns["residual"])
    bitmap, levels = (
        pc.list_flatten(postings[name]).to_numpy()
        for name in ("filled_bands", "band_lengths")
    )
    band_norms = np.zeros((len(postings), bounds.N_BANDS), np.float32)
    is_filled = (
        np.unpackbits(bitmap.view(np.uint8)).view(bool).reshape(band_norms.shape)
    )
    band_norms[is_filled] = levels.view(np.uint8) / np.float32(_QUANTIZATION_LEVELS)
    order = np.argsort(columns["reach"])
    return {name: values[order] for name, values in columns.items()}, band_norms[order]
